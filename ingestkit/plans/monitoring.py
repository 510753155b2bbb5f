"""Configured dead-letter jobs, their alerts, incidents and arrival-order replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.timewindows import utc_day
from ingestkit.operators import deadletter as dl
from ingestkit.operators import replay
from ingestkit.operators.alerts import ALERT_COLOR, ALERT_TITLE
from ingestkit.operators.incidents import merge_adjacent
from ingestkit.operators.windows import window_count_by_length
from ingestkit.plans.ingest import ALERTS_TABLE, classified_messages, error_counts
from ingestkit.session import run_dir, shared_dir
from ingestkit.sinks.tables import read_table as read_output
from ingestkit.sinks.tables import write_table
from ingestkit.sources.tables import read_table

JOB_ALERTS_TABLE = T.StructType([T.StructField("job_name", T.StringType())] + [
    f for f in ALERTS_TABLE.fields if f.name != "job_name"])

DELAYS = (0, 60, 600, 3600)


def job_alerts(classified: DataFrame, jobs: DataFrame) -> DataFrame:
    """Alerts of every configured job from one decode of all subscriptions.

    Failures are counted per (subscription, window length, window) first, so the
    job table (one row per job, small) is joined to counts rather than to rows, and
    a subscription with two jobs of the same window length is counted once.
    """
    lengths = jobs.select("subscription", "window_seconds").distinct()
    failures = classified.where(dl.error_class().isNotNull()).select("subscription", "publish_time")
    counts = window_count_by_length(
        failures.join(lengths, "subscription"), "publish_time", "window_seconds",
        F.lit(True), keys=["subscription"])
    return counts.join(jobs, ["subscription", "window_seconds"]).where(
        F.col("error_count") > F.col("max_errors")).select(
        "job_name", "window_start", "window_end",
        F.lit(ALERT_TITLE).alias("title"), F.lit(ALERT_COLOR).alias("color"),
        "channel", "max_errors", "error_count")


def ingest_all_jobs(classified: DataFrame, jobs: DataFrame, root: str) -> DataFrame:
    """Write each job's news and dead letters to its own tables and all alerts to one table.

    Tables are folders ``<root>/news/news_table=<name>`` and
    ``<root>/errors/errors_table=<name>``; each written in one partitioned pass. The
    rebalance hint lets adaptive execution give each table a few well-sized files,
    splitting a busy table over several tasks, instead of one file per task per table.
    """
    spark = classified.sparkSession
    news_targets = jobs.select("subscription", "news_table").distinct()
    error_targets = jobs.select("subscription", "errors_table").distinct()
    write_table(dl.decoded(classified).join(news_targets, "subscription").hint("rebalance", "news_table"),
                f"{root}/news",
                T.StructType(dl.NEWS_TABLE.fields + [T.StructField("news_table", T.StringType())]),
                partition_by=["news_table"])
    write_table(dl.error_records(classified).join(error_targets, "subscription")
                .hint("rebalance", "errors_table"), f"{root}/errors",
                T.StructType(dl.DEAD_LETTER_TABLE.fields
                             + [T.StructField("errors_table", T.StringType())]),
                partition_by=["errors_table"])
    write_table(job_alerts(classified, jobs), f"{root}/alerts", JOB_ALERTS_TABLE)
    return read_output(spark, f"{root}/alerts", JOB_ALERTS_TABLE)


def dead_letter_ingest_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run every configured job at once; return all jobs' alerts."""
    from pyspark import StorageLevel

    classified = classified_messages(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ingest_all_jobs(classified, read_table(spark, folder, "monitor_jobs"),
                               run_dir(spark, "per-job"))
    finally:
        classified.unpersist()


def alerts_per_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts each channel receives per UTC day when all configured jobs run."""
    alerts = job_alerts(classified_messages(spark, folder), read_table(spark, folder, "monitor_jobs"))
    return alerts.groupBy("channel", utc_day(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("job_name").alias("jobs"),
        F.sum("error_count").alias("errors"),
    )


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Back-to-back alert windows of the default job (10 s, limit 0) merged into incidents.

    The alert windows (one row per window, bounded by the time span) are materialised
    once, since the merge reads them three times and each read would decode again.
    """
    shared_dir(spark)
    windows = error_counts(classified_messages(spark, folder), 10).checkpoint(eager=True)
    return merge_adjacent(windows)


def _arrivals(spark: SparkSession, folder: str, columns=("message_id", "subscription")) -> DataFrame:
    """Narrow decoded arrivals, materialised once in the shared checkpoint folder.

    The replay reads them twice (per-minute watermarks and the rows themselves);
    reading a few narrow columns back is far cheaper than decoding every payload again.
    """
    shared_dir(spark)
    c = classified_messages(spark, folder).select(
        *columns, "publish_time", "receive_time", dl.error_class().alias("error_class"))
    return c.checkpoint(eager=True)


def _replayed(spark: SparkSession, folder: str) -> DataFrame:
    c = _arrivals(spark, folder)
    return replay.with_slack(c, replay.batch_watermarks(c))


def late_rows_dropped(spark: SparkSession, folder: str, delay_seconds: int = 60) -> DataFrame:
    """Rows an arrival-ordered stream with a one-minute delay would drop as late."""
    return replay.dropped(_replayed(spark, folder), delay_seconds).select(
        "message_id", "subscription", "publish_time", "receive_time", "window_start", "error_class")


def stream_alert_timeline(spark: SparkSession, folder: str, delay_seconds: int = 60) -> DataFrame:
    """When each 10-second failure window is emitted by an arrival-ordered stream."""
    c = _arrivals(spark, folder, columns=())
    marks = replay.batch_watermarks(c)
    rows = replay.kept(replay.with_slack(c, marks), delay_seconds)
    counts = rows.where(F.col("error_class").isNotNull()).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("error_count")).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))
    emitted = replay.emission_batches(marks, delay_seconds)
    return counts.join(emitted, "window_end").select(
        "window_start", "window_end", "error_count", "emitted_at")


def watermark_delay_tradeoff(spark: SparkSession, folder: str, delays=DELAYS) -> DataFrame:
    """Rows, failures and closed failure windows an arrival-ordered stream drops, per delay."""
    rows = _replayed(spark, folder)
    failed = F.col("error_class").isNotNull()

    def is_dropped(d):
        return F.col("slack_us") >= F.lit(d * replay.MICROS)

    drops = rows.agg(
        *[F.count_if(is_dropped(d)).alias(f"d{i}") for i, d in enumerate(delays)],
        *[F.count_if(is_dropped(d) & failed).alias(f"f{i}") for i, d in enumerate(delays)],
    )
    per_window = rows.where(failed).groupBy("window_start").agg(
        F.min(F.coalesce("slack_us", F.lit(-(2 ** 62)))).alias("_min_slack"),
        F.max("last_event_us").alias("_last"))
    end_us = F.unix_micros("window_start") + F.lit(10 * replay.MICROS)
    closed = per_window.agg(*[
        F.count_if((F.col("_min_slack") < F.lit(d * replay.MICROS))
                   & (end_us <= F.col("_last") - F.lit(d * replay.MICROS))).alias(f"c{i}")
        for i, d in enumerate(delays)])
    drops = drops.select(F.explode(F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("delay_seconds"),
                 F.col(f"d{i}").cast("bigint").alias("dropped"),
                 F.col(f"f{i}").cast("bigint").alias("dropped_failures"))
        for i, d in enumerate(delays)])).alias("r")).select("r.*")
    closed = closed.select(F.explode(F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("delay_seconds"),
                 F.col(f"c{i}").cast("bigint").alias("closed_windows"))
        for i, d in enumerate(delays)])).alias("r")).select("r.*")
    return drops.join(closed, "delay_seconds").select(
        "delay_seconds", "dropped", "dropped_failures", "closed_windows")
