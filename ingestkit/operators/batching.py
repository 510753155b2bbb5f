"""Batches of N rows for model calls, and one model call per batch.

Three ways to form batches:

* ``numbered_batches``: number rows within each group in a total order and group
  by ``row number div N``. No array ever holds more than N items, and the groups
  are spread by their keys. Batch jobs use it, and streams for windows that have closed.
* ``chunk``: cut an existing ordered array into consecutive slices of N.
* ``buffer_batches``: fill a buffer per partition and emit every N rows, with no
  shuffle at all; the tail of each partition's buffer is flushed as a short batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.sequences import join_null_safe
from ingestkit.session import shared_dir

STANDIN_RESULT = "Results"


def check_batch_size(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"batch_size must be a positive integer, got {n!r}")
    return n


def row_numbers(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                name: str = "_i") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``keys`` group in
    ``order_by`` order, without sorting any group in a single task.

    Rows are range-partitioned and sorted by ``keys`` then ``order_by``, so a large
    group spans several partitions. Each (partition, group) segment is counted; a
    running sum over the segments of a group, in partition order, gives each
    segment's offset, and a row's position is its segment offset plus its place in
    the segment. The segment table has at most one row per partition per group
    boundary, so it stays small next to the data. The sorted rows are checkpointed
    to the shared checkpoint folder (see ``ingestkit.session``).
    """
    cols = [*keys, *order_by]
    # No fixed count: adaptive execution sizes the ranges and only merges neighbours,
    # so partition order still follows the sort order.
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumns({
        "_part": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    })
    # Positions depend on where rows land, so both uses below must read one
    # materialised copy: a second evaluation could place rows differently.
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    segments = ranged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Rows whose keys are null form groups too.
    numbered = join_null_safe(ranged, segments.select(*keys, "_part", "_offset", "_first"), [*keys, "_part"])
    return numbered.withColumn(
        name, F.col("_offset") + F.col("_seq") - F.col("_first")
    ).drop("_part", "_seq", "_offset", "_first")


def numbered_batches(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     value: str, n: int) -> DataFrame:
    """``keys, batch_no, items``: consecutive batches of ``n`` values per group, in order.

    Only rows of one batch meet in one place, so no list holds more than ``n`` items
    and no group, however large, is sorted in one task.
    """
    check_batch_size(n)
    numbered = row_numbers(df, keys, order_by)
    batches = numbered.groupBy(*keys, F.floor(F.col("_i") / F.lit(n)).cast("bigint").alias("batch_no"))
    return batches.agg(
        F.sort_array(F.collect_list(F.struct(F.col("_i"), F.col(value).alias("v")))).alias("_s")
    ).select(*keys, "batch_no", F.transform("_s", lambda x: x["v"]).alias("items"))


def ordered_list(sorted_structs: Column, field: str = "v") -> Column:
    return F.transform(sorted_structs, lambda x: x[field])


def chunk(df: DataFrame, items: str, n: int, keep: Sequence[str] = ()) -> DataFrame:
    """``keep, batch_no, items``: slices of ``n`` consecutive items; an empty list gives none."""
    check_batch_size(n)
    starts = F.sequence(F.lit(1), F.size(items), F.lit(n))
    slices = F.when(F.size(items) > 0,
                    F.transform(starts, lambda s: F.slice(F.col(items), s, n)))
    return df.select(*keep, F.posexplode(slices).alias("batch_no", "_items")).select(
        *keep, F.col("batch_no").cast("bigint").alias("batch_no"), F.col("_items").alias("items"))


def buffer_batches(df: DataFrame, value: str, n: int) -> DataFrame:
    """``items``: every ``n`` rows of each partition, in arrival order, without a shuffle."""
    check_batch_size(n)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = pa.array([], pa.string())
        for batch in batches:
            values = pa.concat_arrays([carry, batch.column(0).cast(pa.string())])
            full = len(values) // n * n
            if full:
                offsets = pa.array(range(0, full + 1, n), pa.int32())
                items = pa.ListArray.from_arrays(offsets, values.slice(0, full))
                yield pa.RecordBatch.from_arrays([items], ["items"])
            carry = values.slice(full)
        if len(carry):
            items = pa.ListArray.from_arrays(pa.array([0, len(carry)], pa.int32()), carry)
            yield pa.RecordBatch.from_arrays([items], ["items"])

    return df.select(F.col(value).cast("string")).mapInArrow(cut, "items array<string>")


def standin_model() -> Callable[[list], str]:
    """The job's stand-in model: one fixed answer per batch."""
    return lambda items: STANDIN_RESULT


def _ship_by_value(fn: Callable) -> None:
    """Send models defined in this package to the executors by value, so the Python
    workers need not have the package installed."""
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def batch_predict(df: DataFrame, make_model: Callable[[], Callable[[list], str]] | None = None,
                  items: str = "items", result: str = "result") -> DataFrame:
    """Add one model result per batch row.

    ``make_model`` is called once per task on the executors and returns a callable
    taking a batch (a list of items) and returning its result string. Without it,
    the stand-in model's constant answer is added on the JVM side.
    """
    if make_model is None:
        return df.withColumn(result, F.lit(STANDIN_RESULT))
    _ship_by_value(make_model)
    @F.pandas_udf("string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = make_model()
        for column in batches:
            yield pd.Series([model(list(b)) for b in column], dtype=object)

    return df.withColumn(result, predict(F.col(items)))
