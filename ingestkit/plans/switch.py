"""The batch-or-stream job: one string pipeline fed by a SQL query or by a stream.

The mode is chosen once, before any work starts, and both sides give the same
``value STRING`` column, so the downstream code is shared. Every string is also
written to an audit dataset, and the number of strings is recorded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.session import run_dir
from ingestkit.sinks.tables import conform, read_once, write_once
from ingestkit.sources.query import read_source
from ingestkit.sources.streams import stream_messages, stream_path
from ingestkit.sources.tables import TEXT_FEED, read_table, register_views
from ingestkit.streaming.runner import append_parquet, drain

AUDITED = T.StructType([T.StructField("value", T.StringType())])
#: Rows of the table of counts beside an audit dataset: a run or micro-batch, and its strings.
AUDIT_COUNTS = T.StructType([T.StructField("part", T.StringType()), T.StructField("strings", T.LongType())])


def audit_tap(values: DataFrame, path: str, checkpoint: str | None = None) -> DataFrame:
    """Write every string to the audit dataset at ``path`` and return those of this run.

    A bounded input is written in one job, a stream through a checkpointed ``foreachBatch``
    writer. The number of strings of each is stored beside them, in ``path``-counts.
    """
    spark = values.sparkSession

    def write(rows: DataFrame, part: str) -> None:
        write_once(conform(rows, AUDITED), f"{path}/{part}")
        # Counted from the stored files, without reading their strings.
        strings = read_once(rows.sparkSession, path, AUDITED, part).agg(F.count("*").alias("strings"))
        write_once(strings.select(F.lit(part).alias("part"), "strings"), f"{path}-counts/{part}")

    if values.isStreaming:
        if not checkpoint:
            raise ValueError("a checkpoint location is required to audit a stream")
        drain(values.writeStream.foreachBatch(lambda rows, epoch: write(rows, f"epoch={epoch}")), checkpoint)
        return read_once(spark, path, AUDITED)
    run = f"run={uuid.uuid4().hex[:12]}"
    write(values, run)
    return read_once(spark, path, AUDITED, run)


def audit_counts(spark: SparkSession, path: str) -> DataFrame:
    """How many strings each run or micro-batch added to the audit dataset at ``path``."""
    return read_once(spark, f"{path}-counts", AUDIT_COUNTS)


def batch_or_stream(spark: SparkSession, bounded: bool, root: str, query: str | None = None,
                    source: dict | None = None) -> DataFrame:
    """Read strings from ``query`` (bounded) or ``source`` (unbounded) and audit them."""
    values = read_source(spark, bounded, query=query, source=source)
    return audit_tap(values, f"{root}/audit", f"{root}/_checkpoint")


def batch_or_stream_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded mode: each row of ``SELECT id, score FROM stories`` as one JSON string."""
    register_views(spark, folder, ["stories"])
    return batch_or_stream(spark, True, run_dir(spark, "bounded"),
                           query="SELECT id, score FROM stories")


def batch_or_stream_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Unbounded mode: the string feed read as a stream, every line audited unchanged."""
    source = {"format": "parquet", "path": stream_path(folder, "text_feed"), "schema": TEXT_FEED,
              "column": "line"}
    return batch_or_stream(spark, False, run_dir(spark, "unbounded"), source=source)


def stream_messages_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message subscription as a stream of raw payloads with their event time."""
    root = run_dir(spark, "stream-read")
    append_parquet(stream_messages(spark, folder), f"{root}/messages", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/messages").select("message_id", "payload", "event_time")


def feed_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, distinct lines and blank lines of the string feed per 10-second window."""
    feed = read_table(spark, folder, "text_feed")
    w = F.window("publish_time", "10 seconds")
    blank = F.btrim(F.col("line"), F.lit(" \t\r\n\f\u000b")) == ""
    return feed.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("line_id").alias("lines"),
        F.count_if(blank).alias("blank"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "deliveries", "lines", "blank")



# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

BATCH_OR_STREAM_BOUNDED_SQL = """
SELECT CAST(CASE WHEN score IS NULL THEN json_object('id', id)
                 ELSE json_object('id', id, 'score', score) END AS VARCHAR) AS value
FROM stories
"""

BATCH_OR_STREAM_UNBOUNDED_SQL = "SELECT line AS value FROM text_feed"

STREAM_MESSAGES_READ_SQL = """
SELECT message_id, payload, timezone('UTC', publish_time) AS event_time FROM broker_messages
"""

FEED_WINDOW_COUNTS_SQL = """
SELECT window_start, window_start + INTERVAL '10 seconds' AS window_end, count(*) AS deliveries,
       count(DISTINCT line_id) AS lines,
       count(*) FILTER (WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')
           AS blank
FROM (SELECT *, time_bucket(INTERVAL '10 seconds', timezone('UTC', publish_time),
                            TIMESTAMP '1970-01-01') AS window_start
      FROM text_feed) AS f
GROUP BY window_start
"""
