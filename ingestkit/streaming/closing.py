"""Windows that a stopped stream still owes.

Spark emits a window in the micro-batch after the one whose rows close it. If a stream stops
between the two and starts again without new input, no such micro-batch comes. Its rows are
then read from the checkpoint: they are the windows in the stream's state that the next
watermark has passed. They are written as the next micro-batch, so when Spark does run that
one later, its output is there already and isn't written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.sinks.tables import committed, write_once


def next_batch(spark: SparkSession, checkpoint: str) -> tuple[int, int] | None:
    """The number and the watermark (in milliseconds) of the micro-batch after the last finished one."""
    try:
        log = spark.read.text(f"{checkpoint}/commits")
    except AnalysisException:  # nothing has run yet
        return None
    mark = F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long")
    batch = F.regexp_extract("_metadata.file_path", r"/(\d+)$", 1)
    last = log.where("value like '{%'").select(batch.cast("long").alias("batch"), mark.alias("mark")).agg(
        F.max("batch").alias("batch"), F.max("mark").alias("mark")).first()
    return None if last["batch"] is None else (last["batch"] + 1, last["mark"] or 0)


def write_owed_windows(spark: SparkSession, checkpoint: str, from_state: Callable[[DataFrame], DataFrame],
                       write: Callable[[DataFrame, int], None]) -> None:
    """Give ``write`` the closed windows that the stream of ``checkpoint`` hasn't emitted.

    The stream must have stopped. Its only stateful step is an aggregate by window and maybe
    more keys. ``from_state`` turns its state (the keys, ``window`` among them, and the
    aggregates under Spark's names for them) into the rows that the stream writes.
    """
    due = next_batch(spark, checkpoint)
    if due is None:
        return
    batch, mark = due
    done = f"{checkpoint}-closed/batch={batch}"
    if committed(spark, done):
        return
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    owed = state.where(F.col("window.end") <= F.timestamp_millis(F.lit(mark)))
    if not owed.isEmpty():
        write(from_state(owed), batch)
        write_once(spark.range(1), done)
