"""Declared schemas of the input tables and bounded readers for them.

Schemas are declared, never inferred, so a stream and a batch read of the same
folder see the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BROKER_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("receive_time", T.TimestampType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField(
            "attributes",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("payload", T.BinaryType()),
    ]
)

STORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("by", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("descendants", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("dead", T.BooleanType()),
        T.StructField("snapshot_time", T.TimestampType()),
    ]
)

TEXT_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("receive_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

MONITOR_JOBS = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("max_errors", T.LongType()),
        T.StructField("news_table", T.StringType()),
        T.StructField("errors_table", T.StringType()),
    ]
)

SCHEMAS = {
    "broker_messages": BROKER_MESSAGES,
    "stories": STORIES,
    "text_feed": TEXT_FEED,
    "monitor_jobs": MONITOR_JOBS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=None) -> None:
    """Register the tables of ``folder`` as temporary views for SQL queries."""
    for name in names or SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
