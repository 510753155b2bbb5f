"""The dead-letter ingestion job in batch, and its building blocks as reports.

Decode every message, store good rows in the news table and failures in the
dead-letter table, count failures per event-time window and record an alert for
each window above the limit. Both table writes take every row, including rows in
windows that raise no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators import deadletter as dl
from ingestkit.operators.alerts import alert_records, breaches, notify_each
from ingestkit.operators.windows import window_count
from ingestkit.session import output_dir, own_part, run_dir
from ingestkit.sinks.tables import read_table, write_table
from ingestkit.sources.tables import read_table as read_input

# Columns of the alerts table.
ALERTS_TABLE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("max_errors", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)

# Only these columns of a delivery are needed to decode and route it.
MESSAGE_COLUMNS = ("message_id", "subscription", "publish_time", "receive_time", "payload")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of the deliveries needed to decode and route them."""
    return read_input(spark, folder, "broker_messages").select(*MESSAGE_COLUMNS)


def classified_messages(spark: SparkSession, folder: str) -> DataFrame:
    return dl.classify(messages(spark, folder))


def error_counts(classified: DataFrame, seconds: int = 10, keys=()) -> DataFrame:
    """Failures per ``seconds``-long window of publish time; empty windows give no row."""
    return window_count(classified, "publish_time", seconds, where=dl.error_class().isNotNull(),
                        keys=keys)


def _require(**values) -> None:
    for name, value in values.items():
        if not value:
            raise ValueError(f"{name} is required")


def ingest(messages_df: DataFrame, news_path: str, errors_path: str, alerts_path: str,
           job_name: str, channel: str | None = None, window_seconds: int = 10,
           max_errors: int = 0, notify=None) -> DataFrame:
    """Run the dead-letter ingestion job over a bounded ``messages_df``.

    Writes the news, dead-letter and alerts tables and returns the alerts of this run. Each
    run's dead letters and alerts are a part of their tables (column ``run``). ``notify`` (optional) is called on the
    executors with each of them as a dict; a
    failing call is logged and does not stop the job.
    """
    _require(news_path=news_path, errors_path=errors_path, alerts_path=alerts_path,
             job_name=job_name)
    if window_seconds < 1:
        raise ValueError("window_seconds must be at least 1")
    spark = messages_df.sparkSession
    classified = dl.classify(messages_df)
    write_table(dl.decoded(classified), news_path, dl.NEWS_TABLE)
    own_errors, own_alerts = own_part(errors_path), own_part(alerts_path)
    write_table(dl.error_records(classified), own_errors, dl.DEAD_LETTER_TABLE)
    # The stored dead letters are few and narrow; counting them spares a copy of all payloads.
    failures = read_table(spark, own_errors, dl.DEAD_LETTER_TABLE)
    counts = window_count(failures, "time_received", window_seconds)
    alerts = alert_records(breaches(counts, max_errors), job_name, channel, max_errors)
    write_table(alerts, own_alerts, ALERTS_TABLE)
    stored = read_table(spark, own_alerts, ALERTS_TABLE)
    notify_each(stored, notify)
    return stored


# ---------------------------------------------------------------- named jobs


def decode_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with its decode cause (null when it decodes as news)."""
    return dl.outcome(classified_messages(spark, folder))


def decoded_news(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Decode the good messages and append them to the news table at ``path``; return the table.

    The table is created if missing; without a ``path`` it is a new one.
    """
    path = output_dir(spark, "news", path)
    write_table(dl.decoded(classified_messages(spark, folder)), path, dl.NEWS_TABLE)
    return read_table(spark, path, dl.NEWS_TABLE).select(
        "message_id", "subscription", "event_time", "by", "score", "title")


def dead_letter_records(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append a dead-letter record per undecodable message to the table at ``path``; return it.

    The table is created if missing; without a ``path`` it is a new one.
    """
    path = output_dir(spark, "dead-letters", path)
    write_table(dl.error_records(classified_messages(spark, folder)), own_part(path), dl.DEAD_LETTER_TABLE)
    return read_table(spark, path, dl.DEAD_LETTER_TABLE).select(
        "message_id", "error_class", "error_msg", "error_stack", "msg", "time_received")


def error_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per 10-second event-time window."""
    return error_counts(classified_messages(spark, folder), 10)


def threshold_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """10-second windows with more than one failure, the limit the job is launched with."""
    return breaches(error_counts(classified_messages(spark, folder), 10), 1)


def hourly_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with more than one undecodable message, as alert rows."""
    counts = error_counts(classified_messages(spark, folder), 3600)
    return alert_records(breaches(counts, 1), max_errors=1).select(
        "window_start", "window_end", "title", "color", "max_errors", "error_count")


def dead_letter_ingest(spark: SparkSession, folder: str, job_name: str = "dead-letter-ingest",
                       channel: str | None = "#alerts", notify=None) -> DataFrame:
    """The whole job with its defaults (10-second windows, limit 0); returns the alerts."""
    root = run_dir(spark, "dead-letter-ingest")
    return ingest(messages(spark, folder), f"{root}/news", f"{root}/dead_letters",
                  f"{root}/alerts", job_name=job_name, channel=channel, notify=notify)


def window_message_and_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries and failures per 10-second window, side by side."""
    classified = classified_messages(spark, folder)
    w = F.window("publish_time", "10 seconds")
    return classified.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(dl.error_class().isNotNull()).alias("error_count"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "messages", "error_count")
