"""Counts and collections per epoch-aligned tumbling window, in batch or stream.

Counts use ``count_if`` over all rows rather than a filter followed by ``count``:
in a stream the watermark must follow every message, good or bad, and a filter
placed before the watermark would let only failures advance the clock. Windows
whose count is zero are dropped afterwards, so an empty window gives no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.timewindows import window_start_for


def window_count(df: DataFrame, time_col: str, seconds: int, where: Column | None = None,
                 keys: Sequence[str] = (), name: str = "error_count",
                 keep_zero: bool = False) -> DataFrame:
    """Rows (or rows matching ``where``) per ``keys`` and ``seconds``-long window of ``time_col``.

    The window is a ``F.window`` struct, so the aggregation also runs on a
    watermarked stream. Output: ``keys``, ``window_start``, ``window_end``, ``name``.
    """
    counted = F.count_if(where) if where is not None else F.count(F.lit(1))
    out = (
        df.groupBy(*keys, F.window(F.col(time_col), f"{int(seconds)} seconds").alias("window"))
        .agg(counted.alias(name))
        .select(*keys, F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), name)
    )
    return out if keep_zero else out.where(F.col(name) > 0)


def window_count_by_length(df: DataFrame, time_col: str, seconds_col: str, where: Column,
                           keys: Sequence[str], name: str = "error_count") -> DataFrame:
    """Like ``window_count`` when each row carries its own window length in ``seconds_col``."""
    start = window_start_for(F.col(time_col), F.col(seconds_col))
    return (
        df.where(where)
        .groupBy(*keys, seconds_col, start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias(name))
        .withColumn("window_end",
                    F.col("window_start") + F.make_dt_interval(secs=F.col(seconds_col)))
    )
