"""Bounded reads through SQL, and the batch-or-stream string source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.records import rows_to_json


def scan_query(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL query over the session's tables and views as a bounded input."""
    if not query or not query.strip():
        raise ValueError("a query is required for a bounded source")
    return spark.sql(query)


def read_source(spark: SparkSession, bounded: bool, query: str | None = None,
                source: dict | None = None) -> DataFrame:
    """One ``value STRING`` column from a SQL query (bounded) or a string stream.

    Bounded mode turns each query row into a JSON object; unbounded mode reads
    ``source`` (keys ``format``, ``path``, ``schema``, ``column`` and optional
    ``options``) with ``readStream``. The chosen side is checked before any work.
    """
    if bounded:
        return rows_to_json(scan_query(spark, query))
    if not source or not source.get("path"):
        raise ValueError("a source is required for an unbounded input")
    reader = spark.readStream.format(source.get("format", "parquet")).options(
        **source.get("options", {}))
    if source.get("schema") is not None:
        reader = reader.schema(source["schema"])
    stream = reader.load(source["path"])
    return stream.select(F.col(source.get("column", "value")).cast("string").alias("value"))
