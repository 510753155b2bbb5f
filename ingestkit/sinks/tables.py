"""Parquet tables with declared schemas: append, read back and keyed upsert."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.session import shared_dir


#: Folders of the markers that name valid attempts and versions; readers of the data pass over them.
VALID, VERSIONS = "_valid", "_versions"
#: Parts of a merged table, unless its first merge says otherwise.
PARTS = 16


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` (by name, with casts), every column nullable."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: T.StructType, mode: str = "append",
                partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``, creating it when missing."""
    if not path:
        raise ValueError("a table path is required")
    writer = conform(df, nullable(schema)).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(nullable(schema)) if schema is not None else spark.read
    return reader.parquet(path)


def create_daily_table(spark: SparkSession, name: str, schema: T.StructType | str,
                       location: str | None = None) -> None:
    """Create the catalog table ``name``, stored by ``day``, unless it exists."""
    if isinstance(schema, T.StructType):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = f"LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, day date) USING parquet PARTITIONED BY (day) {place}")


def replace_day(df: DataFrame, name: str, day: dt.date) -> None:
    """Make ``df`` the rows of ``day`` in the catalog table ``name``; other days stay as they are."""
    spark = df.sparkSession
    rows = df.select(*(F.col(c) for c in spark.table(name).columns if c != "day"))
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE'{day}') SELECT * FROM {{rows}}", rows=rows)


def _written(spark: SparkSession, folders: str, schema: str) -> DataFrame | None:
    """Marker rows under ``folders`` (a path or pattern), or None if there are no such folders."""
    try:
        return spark.read.schema(schema).json(folders)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed(spark: SparkSession, folder: str) -> bool:
    """True when an attempt to write ``folder`` has finished and left its marker."""
    marker = _written(spark, f"{folder}/{VALID}", "attempt string")
    return marker is not None and not marker.isEmpty()


def write_once(df: DataFrame, folder: str, fmt: str = "parquet",
               partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``folder`` unless an earlier attempt already did; True if rows were written.

    Each attempt has a folder of its own (``attempt=<id>``). A marker of one row, hence one
    file that appears as a whole, is written last and names the valid attempt. An attempt
    that stopped half-way stays behind without a marker; ``read_once`` passes over it, and
    nothing has to be removed.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex[:12]
    if committed(spark, folder):
        # A stateful stream repeats a micro-batch to restore its state: its rows must be worked out.
        df.write.format("noop").mode("overwrite").save()
        return False
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{folder}/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").json(f"{folder}/{VALID}")
    return True


def read_once(spark: SparkSession, path: str, schema: T.StructType, part: str | None = None) -> DataFrame:
    """The rows that ``write_once`` finished writing to the folders in ``path``, or to ``part`` of them."""
    valid = _written(spark, f"{path}/{part or '*'}/{VALID}", "attempt string")
    if valid is None:
        return spark.createDataFrame([], nullable(schema))
    named = T.StructType([*nullable(schema).fields, T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(named).parquet(f"{path}/{part}" if part else path)
    return rows.join(valid, "attempt", "left_semi").select(*schema.fieldNames())


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of each part of a merged table (and their number), if it exists."""
    merged = _written(spark, f"{path}/{VERSIONS}", "version long, part int, parts int")
    return None if merged is None else merged.groupBy("part").agg(
        F.max("version").alias("version"), F.max("parts").alias("parts"))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest finished merge into the table at ``path``, if any."""
    versions = _versions(spark, path)
    return None if versions is None else versions.agg(F.max("version")).first()[0]


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that ``upsert_table`` writes: the newest version of each part."""
    versions = _versions(spark, path)
    if versions is None:
        return spark.createDataFrame([], nullable(schema))
    placed = nullable(schema).add("version", T.LongType()).add("part", T.IntegerType())
    return spark.read.schema(placed).parquet(path).join(
        versions.select("version", "part"), ["version", "part"], "left_semi").select(*schema.fieldNames())


def newest_days(stored: Column, incoming: Column) -> Column:
    """Totals by day from both maps; a day that comes again replaces what was stored of it."""
    old = F.map_filter(stored, lambda day, _: ~F.map_contains_key(incoming, day))
    return F.coalesce(F.map_concat(old, incoming), incoming, stored)


def upsert_table(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
                 keys: Sequence[str], order_by: Sequence[str],
                 combine: Mapping[str, Callable[[Column, Column], Column]] | None = None,
                 parts: int = PARTS) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, one row for each of ``keys``; return it.

    The row with the greatest ``order_by`` values wins and, on a tie, an incoming one, so
    merging the same input twice changes nothing. Columns in ``combine`` are worked out from
    the stored and the incoming value instead. The table is split into ``parts`` by a hash of
    the keys (fixed by its first merge), and a merge writes new versions of those parts that
    it changes. A marker written last makes them valid together: readers and later merges
    pass over a merge that stopped half-way. Old versions stay until the owner expires them.
    One merge runs at a time.
    """
    combine, versions, last = combine or {}, _versions(spark, path), None
    if versions is not None:
        known = versions.agg(F.max("version").alias("version"), F.max("parts").alias("parts")).first()
        last, parts = known["version"], known["parts"] or parts
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
    rows = conform(updates, nullable(schema)).select("*", part, F.lit(1).alias("_incoming"))
    if last is not None:
        shared_dir(spark)
        rows = rows.checkpoint()  # read for the changed parts and for their rows
        stored = read_merged(spark, path, schema).select("*", part, F.lit(0).alias("_incoming"))
        rows = rows.unionByName(stored.join(rows.select("part").distinct(), "part", "left_semi"))
    newest = [c for c in schema.fieldNames() if c not in (*keys, *combine)]
    value = lambda c, incoming: F.max_by(c, F.when(F.col("_incoming") == incoming, F.struct(*order_by, "_incoming")))
    merged = rows.groupBy("part", *keys).agg(
        F.max_by(F.struct(*newest), F.struct(*order_by, "_incoming")).alias("_newest"),
        *(join(value(c, 0), value(c, 1)).alias(c) for c, join in combine.items()))
    merged = merged.select("part", *keys, "_newest.*", *combine).select("part", *schema.fieldNames()).hint(
        "rebalance", "part")
    version = 0 if last is None else last + 1
    while True:
        try:
            merged.write.mode("errorifexists").partitionBy("part").parquet(f"{path}/version={version}")
            break
        except AnalysisException as taken:
            if taken.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1
    changed = spark.read.schema("part int").parquet(f"{path}/version={version}").distinct()
    changed.select(F.lit(version).alias("version"), "part", F.lit(parts).alias("parts")).coalesce(1).write.mode(
        "append").json(f"{path}/{VERSIONS}")
    return read_merged(spark, path, schema)
