"""Streaming batch prediction: rows are stored on arrival and cut into batches once their window closes.

One query stores the rows. A second follows the stored table, and keeps only a count and a
time for each open window. When the watermark closes a window, its rows are read back,
numbered in order and cut into batches of N, so neither the state nor any list ever holds
a whole window. Rows that came too late for their window are stored but not scored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.records import format_line
from ingestkit.functions.timewindows import utc_day
from ingestkit.operators import deadletter as dl
from ingestkit.operators.batching import batch_predict, check_batch_size, numbered_batches
from ingestkit.operators.sequences import join_null_safe
from ingestkit.session import run_dir
from ingestkit.sinks.tables import nullable, read_once, write_once
from ingestkit.sources.streams import stream_table
from ingestkit.streaming.closing import write_owed_windows
from ingestkit.streaming.deadletter import DEFAULT_DELAY, message_stream, store_batch
from ingestkit.streaming.runner import drain, drain_all

WINDOW = ["window_start", "window_end"]


def _closed(table: DataFrame, keys: Sequence[str], last: str, wanted: str) -> DataFrame:
    """Closed windows with rows to score; ``last`` is when the last of them was stored."""
    return table.where(F.col(wanted) > 0).select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col(last).alias("last"))


def score_windows(stream: DataFrame, time_col: str, order_by: Sequence[str], value: str, root: str,
                  keys: Sequence[str] = (), wanted: str | None = None, seconds: int = 10,
                  delay: str = DEFAULT_DELAY, batch_size: int = 10, make_model: Callable | None = None,
                  also: Sequence[tuple] = ()) -> DataFrame:
    """Score ``value`` in batches for each of ``keys`` and each closed window of ``stream``.

    All rows advance the watermark; only those where ``wanted`` holds are scored. Returns
    the scored batches in ``root``, which also holds the results as text, the stored rows and
    the checkpoints; running again with the same ``root`` goes on from there. ``also`` holds
    further ``(writer, checkpoint)`` queries to run while rows are stored.
    """
    check_batch_size(batch_size)
    spark, keys = stream.sparkSession, list(keys)
    columns = dict.fromkeys([*keys, time_col, *order_by, value])
    # The time of the micro-batch, which is the same for all its rows and when it is repeated.
    arrived = stream.select(
        *columns, (F.col(wanted) if wanted else F.lit(True)).alias("wanted"),
        F.current_timestamp().cast("timestamp").alias("stored_at"), utc_day(F.col(time_col)).alias("day"))
    table = f"{root}/rows"
    drain_all((arrived.writeStream.format("parquet").option("path", table).partitionBy("day"),
               f"{root}/_checkpoints/rows"), *also)

    fields = {f.name: f for f in nullable(arrived.schema)}
    found = T.StructType([*(fields[k] for k in keys), *(T.StructField(c, T.TimestampType()) for c in (*WINDOW, "last"))])
    batches = T.StructType([*found.fields[:-1], T.StructField("batch_no", T.LongType()),
                            T.StructField("items", T.ArrayType(fields[value].dataType)),
                            T.StructField("result", T.StringType())])

    def write(closed: DataFrame, epoch_id: int) -> None:
        spark, epoch = closed.sparkSession, f"epoch={epoch_id}"
        write_once(closed, f"{root}/closed/{epoch}")
        windows = read_once(spark, f"{root}/closed", found, epoch)
        # A window is shorter than a day, so these are the days to read.
        days = [r[0] for r in windows.select(utc_day(F.col("window_start"))).distinct().collect()]
        rows = spark.read.schema(arrived.schema).parquet(table).where(F.col("day").isin(days) & F.col("wanted"))
        rows = rows.withColumn("window_start", F.window(time_col, f"{int(seconds)} seconds").start)
        # What was stored later had missed the window.
        rows = join_null_safe(rows, windows, [*keys, "window_start"]).where("stored_at <= last")
        scored = batch_predict(numbered_batches(rows, [*keys, *WINDOW], order_by, value, batch_size), make_model)
        write_once(scored, f"{root}/batches/{epoch}")
        stored = read_once(spark, f"{root}/batches", batches, epoch)
        write_once(stored.select(F.col("result").alias("value")), f"{root}/results/{epoch}", fmt="text")

    following = spark.readStream.schema(arrived.schema).parquet(table).withWatermark(time_col, delay)
    windows = following.groupBy(*keys, F.window(time_col, f"{int(seconds)} seconds").alias("window")).agg(
        F.max(F.when(F.col("wanted"), F.col("stored_at"))).alias("last"), F.count_if("wanted").alias("n"))
    checkpoint = f"{root}/_checkpoints/windows"
    drain(_closed(windows, keys, "last", "n").writeStream.outputMode("append").foreachBatch(write), checkpoint)
    write_owed_windows(spark, checkpoint, lambda state: _closed(state, keys, "max", "count"), write)
    return read_once(spark, f"{root}/batches", batches)


def window_batch_predict_stream(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """The windowed batching job on a stream of stories, scored as windows close."""
    stories = stream_table(spark, folder, "stories").where(F.col("event_time").isNotNull())
    lines = stories.withColumn("line", format_line(["id", "score"]))
    return score_windows(lines, "event_time", ["id", "line"], "line", run_dir(spark, "window-batch-stream"),
                         batch_size=batch_size)


def feed_batch_predict_stream(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """Batches of ten feed lines per 10-second window, scored as windows close."""
    return score_windows(stream_table(spark, folder, "text_feed"), "publish_time", ["line_id", "receive_time"],
                         "line", run_dir(spark, "feed-batch-stream"), batch_size=batch_size)


def news_batch_predict_stream(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """Decode the subscription as a stream; store dead letters; score batches of ten titles
    per subscription and window as windows close (the watermark follows every row)."""
    root = run_dir(spark, "news-batch-stream")
    stream = message_stream(spark, folder)
    writer = (stream.writeStream.foreachBatch(store_batch(f"{root}/news", f"{root}/dead_letters")),
              f"{root}/_checkpoints/writer")
    decoded = dl.classify(stream).withColumn("title", F.col(f"{dl.DECODE_COL}.value.title")).withColumn(
        "decoded", dl.error_class().isNull())
    return score_windows(decoded, "publish_time", ["message_id", "receive_time"], "title", root,
                         keys=["subscription"], wanted="decoded", batch_size=batch_size, also=[writer])
