"""Merge back-to-back windows into incidents (gaps and islands), fully distributed.

A window starts an incident when no window ends where it starts; that test is an
equi-join. Each window then belongs to the latest incident start at or before it.
That running maximum is computed per UTC day, and a per-day summary (one row per
day, so bounded by the time span rather than the data) carries the latest start
into the following days for incidents that cross midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.timewindows import utc_day


def merge_adjacent(windows: DataFrame, count_col: str = "error_count") -> DataFrame:
    """Incidents from ``window_start, window_end, count_col`` rows (one row per window)."""
    w = windows.select("window_start", "window_end", count_col)
    ends = w.select(F.col("window_end").alias("_prev_end")).distinct()
    flagged = (
        w.join(ends, w.window_start == ends._prev_end, "left")
        .withColumn("_start", F.when(F.col("_prev_end").isNull(), F.col("window_start")))
        .withColumn("_day", utc_day(F.col("window_start")))
        .drop("_prev_end")
    )
    in_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local", F.max("_start").over(in_day))

    days = flagged.groupBy("_day").agg(F.max("_start").alias("_last"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("_day", F.max("_last").over(before).alias("_carry"))

    owned = flagged.join(carry, "_day").withColumn(
        "_incident", F.coalesce(F.col("_local"), F.col("_carry")))
    return owned.groupBy("_incident").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum(count_col).cast("bigint").alias("errors"),
        F.max(count_col).cast("bigint").alias("peak"),
    ).drop("_incident")
