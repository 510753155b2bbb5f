"""Every configured dead-letter job over one stream, each closing windows at its own pace.

A micro-batch is written to the tables of the jobs that read its subscriptions. A job's
windows close by the latest message of its own subscription, whatever others deliver: the
failures in those that have newly closed are then counted from the stored dead letters. So
nothing but tables is carried from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.timewindows import window_start_for
from ingestkit.operators import deadletter as dl
from ingestkit.operators.alerts import alert_records
from ingestkit.plans.monitoring import JOB_ALERTS_TABLE
from ingestkit.session import run_dir
from ingestkit.sinks.tables import conform, nullable, read_once, write_once
from ingestkit.sources.tables import read_table as read_input
from ingestkit.streaming.deadletter import message_stream
from ingestkit.streaming.runner import drain

DELAY_SECONDS = 60

_EPOCH = T.StructField("epoch", T.LongType())
NEWS_TARGETS = T.StructType(dl.NEWS_TABLE.fields + [T.StructField("news_table", T.StringType())])
ERROR_TARGETS = T.StructType(
    dl.DEAD_LETTER_TABLE.fields + [T.StructField("errors_table", T.StringType())])
PROGRESS = T.StructType([T.StructField("subscription", T.StringType()), T.StructField("latest", T.TimestampType()), _EPOCH])


def store_batch(batch: DataFrame, jobs: DataFrame, root: str, epoch: str) -> None:
    """Write each delivery to the tables of every job reading it, and each subscription's latest time."""
    # Decoded for each table: cheaper than a copy of all payloads.
    classified = dl.classify(batch)
    news = dl.decoded(classified).join(jobs.select("subscription", "news_table").distinct(), "subscription")
    write_once(conform(news.hint("rebalance", "news_table"), nullable(NEWS_TARGETS)), f"{root}/news/{epoch}",
               partition_by=["news_table"])
    errors = dl.error_records(classified).join(jobs.select("subscription", "errors_table").distinct(), "subscription")
    write_once(conform(errors.hint("rebalance", "errors_table"), nullable(ERROR_TARGETS)), f"{root}/errors/{epoch}",
               partition_by=["errors_table"])
    write_once(batch.groupBy("subscription").agg(F.max("publish_time").alias("latest")), f"{root}/progress/{epoch}")


def newly_closed(jobs: DataFrame, progress: DataFrame, epoch_id: int, delay_seconds: int) -> DataFrame:
    """``jobs`` that got on in this micro-batch, with the times up to which windows had and have closed."""
    latest = progress.where(F.col("epoch") <= epoch_id).groupBy("subscription").agg(
        F.max(F.when(F.col("epoch") < epoch_id, F.col("latest"))).alias("closed_before"),
        F.max("latest").alias("closed"))
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    return jobs.join(latest, "subscription").where("closed_before is null or closed_before < closed").withColumns(
        {c: F.col(c) - delay for c in ("closed_before", "closed")})


def closed_alerts(errors: DataFrame, jobs: DataFrame) -> DataFrame:
    """Alerts of the windows that ``newly_closed`` jobs have to report, from stored dead letters."""
    start = window_start_for(F.col("time_received"), F.col("window_seconds"))
    counts = errors.select("subscription", "errors_table", "time_received").join(
        jobs, ["subscription", "errors_table"]).groupBy(
        "job_name", "channel", "max_errors", "window_seconds", "closed_before", "closed", start.alias("window_start")
    ).agg(F.count("*").alias("error_count")).withColumn(
        "window_end", F.col("window_start") + F.make_dt_interval(secs=F.col("window_seconds")))
    due = counts.where("window_end <= closed and (closed_before is null or window_end > closed_before)")
    return alert_records(due.where("error_count > max_errors"), F.col("job_name"), F.col("channel"), F.col("max_errors"))


def run_jobs(messages: DataFrame, jobs: DataFrame, root: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Run all ``jobs`` over what the stream ``messages`` has now; return all alerts in ``root``.

    Running again with the same ``root`` goes on from its checkpoint. A micro-batch that is
    repeated after a crash finishes what it had not written. Failures that arrive after
    their window has closed are stored but raise no alert.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, epoch = batch.sparkSession, f"epoch={epoch_id}"
        store_batch(batch, jobs, root, epoch)
        stored = T.StructType([*ERROR_TARGETS.fields, _EPOCH])
        errors = read_once(spark, f"{root}/errors", stored).where(F.col("epoch") <= epoch_id)
        closing = newly_closed(jobs, read_once(spark, f"{root}/progress", PROGRESS), epoch_id, delay_seconds)
        write_once(conform(closed_alerts(errors, closing), nullable(JOB_ALERTS_TABLE)), f"{root}/alerts/{epoch}")

    drain(messages.writeStream.foreachBatch(write), f"{root}/_checkpoint")
    return read_once(messages.sparkSession, f"{root}/alerts", JOB_ALERTS_TABLE)


def dead_letter_ingest_per_job_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The configured jobs as streams: each job alerts on its own closed windows only."""
    alerts = run_jobs(message_stream(spark, folder), read_input(spark, folder, "monitor_jobs"),
                      run_dir(spark, "per-job-stream"))
    return alerts.select("job_name", "window_start", "window_end", "title", "color", "channel",
                         "max_errors", "error_count")
