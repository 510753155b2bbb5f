"""Unbounded inputs: a table folder read as a stream of files, with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.sources.tables import SCHEMAS


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches the table only.

    A file source accepts the plain path of a folder but not that of a single file; given a
    pattern it reads both.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of ``folder`` with its declared schema, be it one file or many parts."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(folder, name))


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deliveries as a stream: payload bytes unchanged and their event time."""
    m = stream_table(spark, folder, "broker_messages")
    return m.select("message_id", "payload", F.col("publish_time").alias("event_time"))
