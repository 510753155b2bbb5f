"""Replay a subscription in arrival order to see what a watermarked stream drops.

Rows arrive in micro-batches by receive time: batch k holds the rows of the k-th
epoch-aligned UTC minute that has rows. The watermark of batch k is the largest
publish time of all earlier batches minus the delay; the first batch has none. A
row is dropped as late when the end of its event-time window is at most its
batch's watermark, and a window is emitted by the first batch whose watermark
reaches its end.

The per-minute table has one row per minute with arrivals, so its size is set by
the time span, not by the data volume; the running maximum over it is the only
step that runs in one partition. Rows meet it through an equi-join on the minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.timewindows import bucket_start

MICROS = 1_000_000


def batch_watermarks(rows: DataFrame, arrival: str = "receive_time",
                     event: str = "publish_time") -> DataFrame:
    """One row per arrival minute: ``batch_start``, ``prior_max_us`` (largest event time of
    all earlier batches, in epoch microseconds; null for the first batch),
    ``first_event_us`` and ``last_event_us`` (over all rows)."""
    minutes = rows.groupBy(bucket_start(F.col(arrival), 60).alias("batch_start")).agg(
        F.max(F.unix_micros(event)).alias("_max"), F.min(F.unix_micros(event)).alias("_min"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return minutes.select(
        "batch_start",
        F.max("_max").over(earlier).alias("prior_max_us"),
        F.min("_min").over(everything).alias("first_event_us"),
        F.max("_max").over(everything).alias("last_event_us"),
    )


def with_slack(rows: DataFrame, marks: DataFrame, window_seconds: int = 10,
               arrival: str = "receive_time", event: str = "publish_time") -> DataFrame:
    """Add ``window_start``, ``batch_start`` and ``slack_us``: how far the batch's
    undelayed watermark lies past the row's window end. The row is dropped under
    delay ``d`` exactly when ``slack_us >= d`` (in microseconds)."""
    span = window_seconds * MICROS
    ev = F.unix_micros(F.col(event))
    start_us = ev - F.pmod(ev, F.lit(span))
    out = rows.withColumn("batch_start", bucket_start(F.col(arrival), 60)).withColumn(
        "window_start", F.timestamp_micros(start_us))
    out = out.join(marks, "batch_start")
    return out.withColumn("slack_us", F.col("prior_max_us") - (start_us + F.lit(span)))


def dropped(slack_rows: DataFrame, delay_seconds: int) -> DataFrame:
    return slack_rows.where(F.col("slack_us") >= F.lit(delay_seconds * MICROS))


def kept(slack_rows: DataFrame, delay_seconds: int) -> DataFrame:
    return slack_rows.where(
        F.col("slack_us").isNull() | (F.col("slack_us") < F.lit(delay_seconds * MICROS)))


def emission_batches(marks: DataFrame, delay_seconds: int, window_seconds: int = 10) -> DataFrame:
    """``window_end -> emitted_at``: the first batch whose watermark reaches each window end.

    The watermark only grows, so batch k newly closes the window ends in
    ``(watermark of batch k-1, watermark of batch k]``. Spelling out those ends
    gives one row per closed window, about (time span / window length) rows.
    """
    span = window_seconds * MICROS
    wm = F.col("prior_max_us") - F.lit(delay_seconds * MICROS)
    order = Window.orderBy("batch_start")
    m = marks.where(F.col("prior_max_us").isNotNull()).select(
        "batch_start", wm.alias("_wm"), "first_event_us")
    m = m.withColumn("_prev", F.lag("_wm").over(order))
    low = F.coalesce(F.col("_prev") + F.lit(1), F.col("first_event_us"))
    first_end = low + F.pmod(-low, F.lit(span))
    last_end = F.col("_wm") - F.pmod(F.col("_wm"), F.lit(span))
    m = m.where(last_end >= first_end).select(
        "batch_start",
        F.explode(F.sequence(first_end, last_end, F.lit(span))).alias("_end_us"))
    return m.select(F.timestamp_micros("_end_us").alias("window_end"),
                    F.col("batch_start").alias("emitted_at"))
