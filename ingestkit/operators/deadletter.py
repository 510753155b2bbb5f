"""Decode messages and route each one to the news rows or to a dead-letter record.

Every message lands in exactly one of the two outputs; a failure keeps its cause,
the original payload (as base64, so any byte sequence can be replayed) and its
event time, and processing continues past it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.decode import (
    EMPTY_PAYLOAD,
    INVALID_ENCODING,
    MALFORMED_JSON,
    NEWS_SCHEMA,
    NOT_AN_OBJECT,
    TYPE_MISMATCH,
    UNKNOWN_FIELD,
    decode_frame,
)

DECODE_COL = "_decode"

# Messages stored with each dead-letter cause.
ERROR_MESSAGES = {
    EMPTY_PAYLOAD: "payload is empty",
    INVALID_ENCODING: "payload is not UTF-8",
    MALFORMED_JSON: "payload is not valid JSON",
    NOT_AN_OBJECT: "payload is not a JSON object",
    UNKNOWN_FIELD: "unknown field: ",
    TYPE_MISMATCH: "bad value for field: ",
}

# Declared columns of the news table; all nullable. Provenance columns follow them.
NEWS_TABLE = T.StructType(
    [
        T.StructField("by", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("receive_time", T.TimestampType()),
    ]
)

# Declared columns of the dead-letter table; all nullable. Provenance columns follow them.
DEAD_LETTER_TABLE = T.StructType(
    [
        T.StructField("error_class", T.StringType()),
        T.StructField("error_msg", T.StringType()),
        T.StructField("error_stack", T.StringType()),
        T.StructField("msg", T.StringType()),
        T.StructField("time_received", T.TimestampType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("receive_time", T.TimestampType()),
    ]
)


def classify(messages: DataFrame, payload: str = "payload", schema: T.StructType = NEWS_SCHEMA,
             binary: bool = True) -> DataFrame:
    """Add the decode result struct (see ``decode_json``) as a column of ``messages``."""
    return decode_frame(messages, payload, schema, binary, DECODE_COL)


def error_class() -> Column:
    return F.col(f"{DECODE_COL}.error_class")


def outcome(classified: DataFrame) -> DataFrame:
    """One row per message: its ids, event time and error class (null when decoded)."""
    return classified.select("message_id", "subscription", "publish_time",
                             error_class().alias("error_class"))


def decoded(classified: DataFrame, keep=("message_id", "subscription")) -> DataFrame:
    """Decoded rows: ``keep`` columns, ``event_time`` and one column per schema field."""
    value = F.col(f"{DECODE_COL}.value")
    return classified.where(error_class().isNull()).select(
        *keep,
        F.col("publish_time").alias("event_time"),
        value.getField("by").alias("by"),
        value.getField("score").cast("bigint").alias("score"),
        value.getField("title").alias("title"),
        *([c for c in ("receive_time",) if c in classified.columns and c not in keep]),
    )


def _error_msg(cls: Column, field: Column) -> Column:
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, text in ERROR_MESSAGES.items():
        if name in (UNKNOWN_FIELD, TYPE_MISMATCH):
            out = out.when(cls == name, F.concat(F.lit(text), field))
        else:
            out = out.when(cls == name, F.lit(text))
    return out


def base64_payload(payload: Column) -> Column:
    """Standard padded base64 on one line (Spark may break lines every 76 characters)."""
    return F.replace(F.base64(payload), F.lit("\r\n"), F.lit(""))


def error_records(classified: DataFrame, keep=("message_id",)) -> DataFrame:
    """Dead-letter records: cause, message, diagnostic trail, base64 payload and time."""
    cls = error_class()
    field = F.col(f"{DECODE_COL}.error_field")
    trail = F.concat(
        F.lit("\ndecode\n"), cls,
        F.coalesce(F.concat(F.lit("\n$."), field), F.lit("")),
    )
    extra = [c for c in ("subscription", "receive_time") if c in classified.columns and c not in keep]
    return classified.where(cls.isNotNull()).select(
        *keep,
        cls.alias("error_class"),
        _error_msg(cls, field).alias("error_msg"),
        trail.alias("error_stack"),
        base64_payload(F.col("payload")).alias("msg"),
        F.col("publish_time").alias("time_received"),
        *extra,
    )


def restore_payload(records: DataFrame) -> DataFrame:
    """Turn stored dead letters back into messages with their original payload bytes."""
    return records.withColumn("payload", F.unbase64(F.col("msg"))).withColumn(
        "publish_time", F.col("time_received")
    )
