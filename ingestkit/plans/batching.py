"""Story jobs: id-score lines, windowed and buffered batches for a model, snapshots.

Stories are read through SQL (``SELECT id, score FROM stories``) like a warehouse
query, formatted as ``id-score`` lines, grouped into batches of ten and scored by
a model, one result per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.records import format_line
from ingestkit.functions.timewindows import utc_day
from ingestkit.operators.batching import (
    batch_predict,
    buffer_batches,
    check_batch_size,
    numbered_batches,
    ordered_list,
)
from ingestkit.session import output_dir, own_part, run_dir
from ingestkit.sinks.tables import newest_days, upsert_table
from ingestkit.sinks.text import write_text
from ingestkit.sources.query import scan_query
from ingestkit.sources.tables import STORIES, read_table, register_views

STORY_QUERY = "SELECT id, score FROM stories"
TIMED_STORY_QUERY = "SELECT id, score, event_time FROM stories"
SHARDS = 8


def story_lines(spark: SparkSession, folder: str, query: str = STORY_QUERY) -> DataFrame:
    """Run ``query`` over the tables of ``folder``; add the ``id-score`` line of each row."""
    register_views(spark, folder, ["stories"])
    rows = scan_query(spark, query)
    return rows.withColumn("line", format_line(["id", "score"]))


def extract_story_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The sample batch job: one ``id-score`` line per story row, optionally written as text."""
    lines = story_lines(spark, folder).select("line")
    if path:
        write_text(lines, path, "line")
    return lines


def _windowed(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    lines = story_lines(spark, folder, TIMED_STORY_QUERY).where(F.col("event_time").isNotNull())
    w = F.window("event_time", f"{int(seconds)} seconds")
    return lines.withColumn("window_start", w.start).withColumn("window_end", w.end)


def window_collect_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each 10-second posting window's lines in one list, ordered by id then line."""
    rows = _windowed(spark, folder)
    return rows.groupBy("window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("id", "line", F.col("line").alias("v")))).alias("_s")
    ).select("window_start", "window_end", ordered_list("_s").alias("items"),
             F.size("_s").cast("bigint").alias("n"))


def window_batches(spark: SparkSession, folder: str, batch_size: int = 10,
                   shards: int | None = None) -> DataFrame:
    """Batches of ``batch_size`` lines per 10-second window (and shard), in id-then-line order."""
    check_batch_size(batch_size)
    rows = _windowed(spark, folder)
    keys = ["window_start", "window_end"]
    if shards:
        rows = rows.withColumn("shard", F.pmod("id", F.lit(shards)).cast("bigint"))
        keys.append("shard")
    return numbered_batches(rows, keys, ["id", "line"], "line", batch_size)


def predict_and_write(batches: DataFrame, path: str,
                      make_model: Callable | None = None) -> DataFrame:
    """Score each batch, write one text line per result to ``path`` and return this run's rows."""
    if not path:
        raise ValueError("an output path is required")
    scored = batch_predict(batches, make_model)
    spark = batches.sparkSession
    table = own_part(f"{path}/batches")
    scored.write.mode("append").parquet(table)
    stored = spark.read.parquet(table)
    write_text(stored, f"{path}/results", "result")
    return stored


def window_batch_predict(spark: SparkSession, folder: str, batch_size: int = 10,
                         make_model: Callable | None = None, path: str | None = None) -> DataFrame:
    """The windowed batching job: batches of ten per 10-second window, one result each.

    Results are added to the text files in ``path``/results (None: a folder of this run's own).
    """
    path = output_dir(spark, "window-batches", path)
    batches = window_batches(spark, folder, batch_size)
    out = predict_and_write(batches, path, make_model)
    return out.select("window_start", "window_end", "batch_no", "items", "result")


def window_batch_predict_sharded(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """As the windowed job, with each window split over ``id mod 8`` shards first."""
    batches = window_batches(spark, folder, batch_size, shards=SHARDS)
    out = predict_and_write(batches, run_dir(spark, "sharded-batches"))
    return out.select("window_start", "window_end", "shard", "batch_no", "items", "result")


def buffer_batch_predict(spark: SparkSession, folder: str, batch_size: int = 10,
                         make_model: Callable | None = None, path: str | None = None) -> DataFrame:
    """The buffering job: batches of at most ten lines per partition, no shuffle.

    Results are added to the text files in ``path``/results (None: a folder of this run's own).
    """
    path = output_dir(spark, "buffer-batches", path)
    check_batch_size(batch_size)
    batches = buffer_batches(story_lines(spark, folder), "line", batch_size)
    out = predict_and_write(batches, path, make_model)
    return out.select("items", "result")


def buffer_batches_repeatable(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """Repeatable buffering: fixed ``id mod 8`` shards and an id-then-line order."""
    rows = story_lines(spark, folder).withColumn("shard", F.pmod("id", F.lit(SHARDS)).cast("bigint"))
    batches = numbered_batches(rows, ["shard"], ["id", "line"], "line", batch_size)
    return batch_predict(batches).select("shard", "batch_no", "items", "result")


def item_summary_model() -> Callable[[list], str]:
    """An example caller model: summarises a batch of ``id-score`` lines.

    It stands for any model a caller loads once per task (weights, a client) and
    then calls once per batch.
    """

    def score(items: list) -> str:
        scores = []
        for item in items:
            tail = (item or "").rsplit("-", 1)[-1]
            if tail.lstrip("-").isdigit():
                scores.append(int(tail))
        best = max(scores) if scores else None
        return f"items={len(items)} scored={len(scores)} max_score={best}"

    return score


def window_batch_predict_model(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed job with a caller-supplied model loaded once per task."""
    return window_batch_predict(spark, folder, make_model=item_summary_model)


def buffer_batch_predict_model(spark: SparkSession, folder: str) -> DataFrame:
    """The buffering job with a caller-supplied model loaded once per task."""
    return buffer_batch_predict(spark, folder, make_model=item_summary_model)


def latest_snapshots(stories: DataFrame) -> DataFrame:
    """One row per story id: the latest snapshot, and how many snapshot rows it has."""
    cols = [f.name for f in STORIES.fields]
    return stories.groupBy("id").agg(
        F.max_by(F.struct(*cols), "snapshot_time").alias("_s"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(*[F.col(f"_s.{c}").alias(c) for c in cols], "snapshots")


def merge_snapshots(stories: DataFrame, path: str) -> DataFrame:
    """Merge exported ``stories`` into the table at ``path``, one row per id, and return it.

    The latest snapshot wins. ``snapshots`` counts an id's rows over all merges, by day of
    export, so that exporting or merging a day again doesn't count it twice.
    """
    days = stories.groupBy("id", utc_day(F.col("snapshot_time")).alias("day")).agg(
        F.max_by(F.struct(*STORIES.fieldNames()), "snapshot_time").alias("_s"), F.count("*").alias("n"))
    updates = days.groupBy("id").agg(
        F.max_by("_s", "_s.snapshot_time").alias("_s"),
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("snapshots_by_day"))
    schema = T.StructType(STORIES.fields + [
        T.StructField("snapshots_by_day", T.MapType(T.DateType(), T.LongType()))])
    table = upsert_table(stories.sparkSession, updates.select("_s.*", "snapshots_by_day"), path, schema,
                         keys=["id"], order_by=["snapshot_time"], combine={"snapshots_by_day": newest_days})
    total = F.aggregate(F.map_values("snapshots_by_day"), F.lit(0).cast("long"), lambda a, b: a + b)
    return table.withColumn("snapshots", total).drop("snapshots_by_day")


def stories_latest_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The current row of every story, merged into the table at ``path`` (None: a new one)."""
    path = output_dir(spark, "stories", path)
    return merge_snapshots(read_table(spark, folder, "stories"), path)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
# Times are turned into UTC wall-clock TIMESTAMPs so the session zone does not matter.

EXTRACT_STORY_LINES_SQL = """
SELECT CAST(id AS VARCHAR) || '-' || COALESCE(CAST(score AS VARCHAR), 'null') AS line
FROM stories
"""

_STORY_WINDOWS = """
SELECT id,
       CAST(id AS VARCHAR) || '-' || COALESCE(CAST(score AS VARCHAR), 'null') AS line,
       time_bucket(INTERVAL '10 seconds', timezone('UTC', event_time), TIMESTAMP '1970-01-01') AS window_start
FROM stories
WHERE event_time IS NOT NULL
"""

WINDOW_COLLECT_LINES_SQL = f"""
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end,
       list(line ORDER BY id, line) AS items, count(*) AS n
FROM ({_STORY_WINDOWS}) AS s
GROUP BY window_start
"""

WINDOW_BATCH_PREDICT_SQL = f"""
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end,
       CAST((i - 1) // 10 AS BIGINT) AS batch_no, list(line ORDER BY i) AS items, 'Results' AS result
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY id, line) AS i
      FROM ({_STORY_WINDOWS}) AS s) AS n
GROUP BY window_start, batch_no
"""

WINDOW_BATCH_PREDICT_SHARDED_SQL = f"""
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end, shard,
       CAST((i - 1) // 10 AS BIGINT) AS batch_no, list(line ORDER BY i) AS items, 'Results' AS result
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, shard ORDER BY id, line) AS i
      FROM (SELECT *, CAST(((id % 8) + 8) % 8 AS BIGINT) AS shard FROM ({_STORY_WINDOWS}) AS s) AS t) AS n
GROUP BY window_start, shard, batch_no
"""

BUFFER_BATCHES_REPEATABLE_SQL = """
SELECT shard, CAST((i - 1) // 10 AS BIGINT) AS batch_no, list(line ORDER BY i) AS items,
       'Results' AS result
FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY id, line) AS i
      FROM (SELECT id, CAST(((id % 8) + 8) % 8 AS BIGINT) AS shard,
                   CAST(id AS VARCHAR) || '-' || COALESCE(CAST(score AS VARCHAR), 'null') AS line
            FROM stories) AS s) AS n
GROUP BY shard, batch_no
"""

STORIES_LATEST_SNAPSHOT_SQL = """
SELECT id, "by", score, title, url, timezone('UTC', event_time) AS event_time, descendants, deleted,
       dead, timezone('UTC', snapshot_time) AS snapshot_time, snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_time DESC) AS r,
             count(*) OVER (PARTITION BY id) AS snapshots
      FROM stories) AS s
WHERE r = 1
"""
