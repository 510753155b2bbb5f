"""Running aggregates along an order within groups, without a group in one task.

``prior_max`` gives, for each row, the largest value among rows of its group that
come strictly earlier in the order. Rows are range-partitioned and sorted by
(group, order), so a large group spans several partitions. Within a partition the
running maximum covers one segment of a group; a small table with one row per
(group, partition) carries the maxima of earlier segments forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import shared_dir


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, where null equals null; the columns come from ``left``."""
    named = right.select(*(F.col(c).alias(f"_on_{c}" if c in on else c) for c in right.columns))
    same = reduce(and_, (left[c].eqNullSafe(named[f"_on_{c}"]) for c in on))
    return left.join(named, same, how).drop(*(f"_on_{c}" for c in on))


def prior_max(df: DataFrame, keys: Sequence[str], order_by: str, value: str,
              name: str = "prior_max") -> DataFrame:
    """Add ``name``: max of ``value`` over rows of the same ``keys`` with a smaller ``order_by``.

    Rows sharing an ``order_by`` value do not see each other. Null when no row is earlier.
    """
    keys = list(keys)
    step = df.groupBy(*keys, order_by).agg(F.max(value).alias("_step_max"))
    ranged = step.repartitionByRange(*keys, order_by).withColumn("_part", F.spark_partition_id())
    # The partition id is a fact of placement, so later steps must read one copy.
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    in_segment = Window.partitionBy(*keys, "_part").orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_step_max").over(in_segment))
    segments = ranged.groupBy(*keys, "_part").agg(F.max("_step_max").alias("_seg_max"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = segments.select(*keys, "_part", F.max("_seg_max").over(earlier).alias("_carry"))
    steps = join_null_safe(local, carry, [*keys, "_part"]).select(
        *keys, order_by, F.greatest("_local", "_carry").alias(name))
    return join_null_safe(df, steps, [*keys, order_by])
