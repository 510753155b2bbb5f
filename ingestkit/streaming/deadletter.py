"""The dead-letter ingestion job as a stream: a writer and a watermarked monitor.

One decoded stream feeds two queries, each with its own checkpoint. The writer is
stateless: ``foreachBatch`` writes both tables, so late rows are stored too. The monitor counts failures per event-time window with
``count_if`` over all rows (so every message advances the watermark), closes each
window once the watermark passes its end, and appends one alert per breach.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators import deadletter as dl
from ingestkit.operators.alerts import alert_records, breaches, notify_each
from ingestkit.operators.windows import window_count
from ingestkit.plans.ingest import ALERTS_TABLE, MESSAGE_COLUMNS
from ingestkit.session import run_dir
from ingestkit.sinks.tables import conform, nullable, read_once, write_once
from ingestkit.sources.streams import stream_table
from ingestkit.streaming.closing import write_owed_windows
from ingestkit.streaming.runner import append_parquet, drain_all, run_batches

log = logging.getLogger(__name__)

DEFAULT_DELAY = "60 seconds"


def message_stream(spark: SparkSession, folder: str, subscription: str | None = None) -> DataFrame:
    stream = stream_table(spark, folder, "broker_messages").select(*MESSAGE_COLUMNS)
    if subscription is not None:
        stream = stream.where(F.col("subscription") == subscription)
    return stream


def closed_error_counts(stream: DataFrame, delay: str = DEFAULT_DELAY, seconds: int = 10,
                        keys=()) -> DataFrame:
    """Failures per window, emitted once when the watermark (over all rows) closes it."""
    watched = dl.classify(stream.withWatermark("publish_time", delay))
    return window_count(watched, "publish_time", seconds, where=dl.error_class().isNotNull(),
                        keys=keys)


def store_batch(news_path: str, errors_path: str):
    """``foreachBatch`` writer storing a micro-batch's news rows and dead letters."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Decoded for each table: cheaper than a copy of all payloads.
        classified = dl.classify(batch)
        write_once(conform(dl.decoded(classified), nullable(dl.NEWS_TABLE)), f"{news_path}/epoch={epoch_id}")
        write_once(conform(dl.error_records(classified), nullable(dl.DEAD_LETTER_TABLE)),
                   f"{errors_path}/epoch={epoch_id}")

    return write


def store_alerts(alerts_path: str, notify=None):
    """``foreachBatch`` writer storing alerts, then sending them.

    A micro-batch that is repeated after a crash is sent again, as its alerts may not have
    been: receivers can tell repeats by job and window.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_once(conform(batch, nullable(ALERTS_TABLE)), f"{alerts_path}/epoch={epoch_id}")
        if notify is not None:
            notify_each(read_once(batch.sparkSession, alerts_path, ALERTS_TABLE, f"epoch={epoch_id}"), notify)

    return write


def ingest_stream(stream: DataFrame, root: str, job_name: str, channel: str | None = None,
                  window_seconds: int = 10, max_errors: int = 0, delay: str = DEFAULT_DELAY,
                  notify=None, stop_after: int | None = None) -> None:
    """Run the writer and the monitor over ``stream`` until the available input is done
    (or, with ``stop_after``, stop each query after that many micro-batches).

    Tables: ``root/news``, ``root/dead_letters``, ``root/alerts``; checkpoints under
    ``root/_checkpoints``. Rerunning with the same root resumes from the checkpoints.
    """
    if not job_name:
        raise ValueError("job_name is required")

    writer = (stream.writeStream.foreachBatch(store_batch(f"{root}/news", f"{root}/dead_letters")),
              f"{root}/_checkpoints/writer")
    def alerts(counts: DataFrame) -> DataFrame:
        return alert_records(breaches(counts, max_errors), job_name, channel, max_errors)

    store, checkpoint = store_alerts(f"{root}/alerts", notify), f"{root}/_checkpoints/monitor"
    counts = closed_error_counts(stream, delay, window_seconds)
    monitor = (alerts(counts).writeStream.outputMode("append").foreachBatch(store), checkpoint)
    if stop_after:
        for query, place in (writer, monitor):
            run_batches(query, place, stop_after)
    else:
        drain_all(writer, monitor)
        write_owed_windows(stream.sparkSession, checkpoint, lambda state: alerts(owed_counts(state)), store)


def owed_counts(state: DataFrame) -> DataFrame:
    """Failures per window from the state of ``closed_error_counts``."""
    keys = [c for c in state.columns if c not in ("window", "count")]
    return state.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        F.col("count").alias("error_count")).where("error_count > 0")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_once(spark, f"{root}/alerts", ALERTS_TABLE)


# ---------------------------------------------------------------- named jobs


def stream_error_counts_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming failures per 10-second window, each emitted once when closed."""
    root = run_dir(spark, "stream-error-counts")
    append_parquet(closed_error_counts(message_stream(spark, folder)), f"{root}/counts",
                   f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts").select("window_start", "window_end", "error_count")


def error_counts_by_subscription_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming failures per subscription and 10-second window under one shared watermark."""
    root = run_dir(spark, "stream-sub-counts")
    counts = closed_error_counts(message_stream(spark, folder), keys=("subscription",))
    append_parquet(counts, f"{root}/counts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts").select(
        "subscription", "window_start", "window_end", "error_count")


def dead_letter_ingest_stream(spark: SparkSession, folder: str, job_name: str = "dead-letter-ingest",
                              channel: str | None = "#alerts", notify=None) -> DataFrame:
    """The ingestion job as a checkpointed stream; returns the alerts of closed windows."""
    root = run_dir(spark, "dead-letter-stream")
    ingest_stream(message_stream(spark, folder), root, job_name, channel, notify=notify)
    return read_alerts(spark, root).select(*[f.name for f in ALERTS_TABLE.fields])


def dead_letter_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the streaming job after its first micro-batch, restart it from the same
    checkpoints, let it finish, and list where every delivery ended up."""
    root = run_dir(spark, "dead-letter-restart")
    ingest_stream(message_stream(spark, folder), root, "dead-letter-ingest", stop_after=1)
    ingest_stream(message_stream(spark, folder), root, "dead-letter-ingest")
    news = read_once(spark, f"{root}/news", dl.NEWS_TABLE).select(
        "message_id", "receive_time", F.lit("news").alias("destination"))
    dead = read_once(spark, f"{root}/dead_letters", dl.DEAD_LETTER_TABLE).select(
        "message_id", "receive_time", F.lit("dead_letters").alias("destination"))
    return news.unionByName(dead)
