"""Start, drain and read back streaming queries."""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ingestkit.sinks.tables import write_once

log = logging.getLogger(__name__)


STATE_PARTITIONS_CONF = "ingestkit.streaming.statePartitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries with ``partitions`` shuffle (and state-store) partitions.

    A stateful query fixes its partition count in a new checkpoint when it starts,
    and every micro-batch commits one state store per partition. The count follows
    ``ingestkit.streaming.statePartitions`` when set, else the session's
    ``spark.sql.shuffle.partitions``; it never depends on the cluster of the first start.
    A query copies the session settings when it starts, so the previous value is restored
    right after.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    wanted = partitions or int(spark.conf.get(STATE_PARTITIONS_CONF, "0") or 0) or previous
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    with state_partitions(spark):
        return writer.start()


def drain_all(*writers: tuple[DataStreamWriter, str]) -> list[StreamingQuery]:
    """Start several ``(writer, checkpoint)`` queries together, process everything
    available now in each, and wait for all; raise if any failed."""
    spark = _session()
    queries = [_start(w.option("checkpointLocation", cp).trigger(availableNow=True), spark)
               for w, cp in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return queries


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed."""
    spark = _session()
    query = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), spark)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_batches(writer: DataStreamWriter, checkpoint: str, batches: int = 1,
                timeout_seconds: float = 600.0) -> StreamingQuery:
    """Run until ``batches`` micro-batches have completed, then stop the query.

    The checkpoint keeps the progress, so starting the same query again resumes
    after the last completed batch. Raises ``TimeoutError`` if the batches take longer than
    ``timeout_seconds``.
    """
    spark = _session()
    query = _start(writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds"),
                   spark)
    deadline = time.monotonic() + timeout_seconds
    late = False
    while query.isActive and len({p["batchId"] for p in query.recentProgress}) < batches:
        late = time.monotonic() >= deadline
        if late:
            break
        time.sleep(0.2)
    query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    if late:
        raise TimeoutError(f"{batches} micro-batches took more than {timeout_seconds} seconds")
    return query


def epoch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch once to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_once(batch, f"{path}/epoch={epoch_id}", fmt)

    return write


def append_parquet(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a parquet table (exactly once through the file sink's log)."""
    return drain(stream.writeStream.format("parquet").outputMode("append").option("path", path),
                 checkpoint)
