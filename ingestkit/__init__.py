"""ingestkit: ingestion, dead-letter routing, error alerting and batched inference on Spark.

Every job is a composition of plain ``DataFrame -> DataFrame`` functions built on
Spark's public DataFrame, SQL and Structured Streaming APIs, so the same code runs
on a bounded table or a stream.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
