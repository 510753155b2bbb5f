"""Streaming jobs: closed windows only, checkpoints, replays and restarts."""

import datetime as dt
import os
import time
from contextlib import contextmanager

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingestkit.operators.deadletter import NEWS_TABLE
from ingestkit.operators.windows import window_count
from ingestkit.plans import batching, ingest, switch
from ingestkit.plans.ingest import MESSAGE_COLUMNS
from ingestkit.streaming import batching as sbatching
from ingestkit.streaming import deadletter as sdl
from ingestkit.streaming.runner import append_parquet
from tests import brute
from tests.helpers import assert_same, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute.load_messages(folder)


def closed(df, last, time_col="window_end", delay=60):
    last = pd.Timestamp(last)
    last = last.tz_convert(None) if last.tzinfo is not None else last
    limit = last - pd.Timedelta(seconds=delay)
    return df.where(F.col(time_col) <= F.lit(limit.to_pydatetime()))


def test_stream_messages_read(spark, case):
    folder, msgs = case
    assert_same(switch.stream_messages_read(spark, folder),
                msgs.assign(event_time=msgs.publish_time), ["message_id", "payload", "event_time"])


def test_stream_error_counts_closed(spark, case):
    folder, msgs = case
    want = closed(ingest.error_window_counts(spark, folder), msgs.publish_time.max())
    assert spark_rows(sdl.stream_error_counts_closed(spark, folder)) == spark_rows(want)


def test_error_counts_by_subscription_stream(spark, case):
    from ingestkit.plans import reports

    folder, msgs = case
    want = closed(reports.error_counts_by_subscription(spark, folder), msgs.publish_time.max())
    assert spark_rows(sdl.error_counts_by_subscription_stream(spark, folder)) == spark_rows(want)


def test_dead_letter_ingest_stream(spark, case):
    folder, msgs = case
    want = closed(ingest.dead_letter_ingest(spark, folder, "j", "#c"), msgs.publish_time.max())
    got = sdl.dead_letter_ingest_stream(spark, folder, "j", "#c")
    assert spark_rows(got) == spark_rows(want)


def test_stream_tables_take_every_row_and_replay_adds_nothing(spark, case, scratch):
    from ingestkit.operators.deadletter import DEAD_LETTER_TABLE, NEWS_TABLE
    from ingestkit.sinks.tables import read_table

    folder, msgs = case
    for _ in range(2):
        sdl.ingest_stream(sdl.message_stream(spark, folder), scratch, "j")
    n = read_table(spark, f"{scratch}/news", NEWS_TABLE).count()
    d = read_table(spark, f"{scratch}/dead_letters", DEAD_LETTER_TABLE).count()
    assert (n, d) == (int(msgs.error_class.isna().sum()), int(msgs.error_class.notna().sum()))
    alerts = sdl.read_alerts(spark, scratch)
    assert alerts.count() == alerts.select("window_start").distinct().count()


def test_dead_letter_ingest_restart(spark, case):
    folder, msgs = case
    want = msgs.assign(destination=msgs.error_class.map(lambda c: "news" if c is None else "dead_letters"))
    assert_same(sdl.dead_letter_ingest_restart(spark, folder), want,
                ["message_id", "receive_time", "destination"])


def test_window_batch_predict_stream(spark, data_root):
    folder = f"{data_root}/sf0.01"
    last = pd.read_parquet(f"{folder}/stories.parquet").event_time.max()
    want = closed(batching.window_batch_predict(spark, folder), last)
    assert spark_rows(sbatching.window_batch_predict_stream(spark, folder)) == spark_rows(want)


def test_feed_batch_predict_stream(spark, case):
    folder, _ = case
    feed = pd.read_parquet(f"{folder}/text_feed.parquet")
    feed["window_start"] = brute.bucket(feed.publish_time, 10)
    feed = feed.sort_values(["window_start", "line_id", "receive_time"])
    rows = []
    for w, g in feed.groupby("window_start"):
        lines = list(g.line)
        for b in range(0, len(lines), 10):
            rows.append((w, w + pd.Timedelta(seconds=10), b // 10, tuple(lines[b:b + 10]), "Results"))
    want = pd.DataFrame(rows, columns=["window_start", "window_end", "batch_no", "items", "result"])
    last = pd.Timestamp(feed.publish_time.max()).tz_localize(None)
    want = want[want.window_end <= last - pd.Timedelta(seconds=60)]
    assert_same(sbatching.feed_batch_predict_stream(spark, folder), want)


def test_late_data_is_dropped_from_counts(spark, scratch):
    """Five files, one per trigger: the event at 4 s arrives after 26 s closed its window."""
    src = f"{scratch}/in"
    os.makedirs(src, exist_ok=True)
    for i, secs in enumerate([[1, 2, 3], [25], [26], [4, 27], [100]]):
        t = [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in secs]
        pdf = pd.DataFrame({"t": pd.Series(t).astype("datetime64[us, UTC]")})
        pdf.to_parquet(f"{src}/part-{i}.parquet")
        stamp = time.time() + i
        os.utime(f"{src}/part-{i}.parquet", (stamp, stamp))
    stream = (spark.readStream.schema("t timestamp").option("maxFilesPerTrigger", 1).parquet(src)
              .withWatermark("t", "0 seconds"))
    counts = window_count(stream, "t", 10, name="n")
    append_parquet(counts, f"{scratch}/out", f"{scratch}/cp")
    got = sorted((r.window_start.second, r.n) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 3), (20, 3)]


def test_dead_letter_ingest_per_job_stream(spark, case):
    from ingestkit.plans import monitoring
    from ingestkit.streaming import jobs

    folder, msgs = case
    last = msgs.groupby("subscription").publish_time.max().reset_index()
    last["limit"] = pd.to_datetime(last.publish_time, utc=True).dt.tz_localize(None) - pd.Timedelta(seconds=60)
    limits = spark.createDataFrame(last[["subscription", "limit"]])
    configs = spark.read.parquet(f"{folder}/monitor_jobs.parquet").select("job_name", "subscription")
    batch = monitoring.dead_letter_ingest_per_job(spark, folder)
    want = batch.join(configs, "job_name").join(limits, "subscription").where(
        F.col("window_end") <= F.col("limit")).drop("subscription", "limit")
    got = jobs.dead_letter_ingest_per_job_stream(spark, folder)
    assert spark_rows(got) == spark_rows(want, got.columns)


def test_jobs_close_windows_once_over_several_batches(spark, scratch):
    """Made-up failures: subscription a gets on, b stays behind, and one for a comes too late."""
    from ingestkit.streaming import jobs

    source, at = f"{scratch}/in", lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    configs = spark.createDataFrame(
        [("ja", "a", "c", 10, 0, "n", "e"), ("ja2", "a", None, 20, 1, "n", "f"), ("jb", "b", "c", 10, 0, "n", "e")],
        "job_name string, subscription string, channel string, window_seconds long, max_errors long, "
        "news_table string, errors_table string")
    schema = "message_id long, subscription string, publish_time timestamp, receive_time timestamp, payload binary"
    rows = lambda *r: [(i, s, at(t), at(t), None) for i, (s, t) in enumerate(r)]
    seen = []
    for batch in (rows(("a", 1), ("a", 12), ("b", 1), ("a", 75)), rows(("a", 2), ("b", 5), ("a", 200)), rows(("b", 71))):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        alerts = jobs.run_jobs(spark.readStream.schema(schema).parquet(source), configs, f"{scratch}/out")
        seen.append(sorted((r.job_name, int((r.window_start - at(0)).total_seconds()), r.error_count) for r in alerts.collect()))
    first = [("ja", 0, 1)]
    second = sorted([*first, ("ja", 10, 1), ("ja", 70, 1), ("ja2", 0, 3)])
    assert seen == [first, second, sorted([*second, ("jb", 0, 2)])]


@contextmanager
def stop_before_windows_close(spark):
    """Streams started here end after their data, without the empty micro-batch that closes windows."""
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


def test_restart_mid_stream_matches_uninterrupted_run(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    # As after a crash while the tables were being written: files, but no marker.
    spark.range(3).selectExpr("'a' AS by").write.parquet(f"{scratch}/a/news/epoch=0/attempt=stopped")
    spark.range(3).selectExpr("'j' AS job_name").write.parquet(f"{scratch}/a/alerts/epoch=0/attempt=stopped")
    with stop_before_windows_close(spark):
        sdl.ingest_stream(sdl.message_stream(spark, folder), f"{scratch}/a", "j", stop_after=1)
    assert sdl.read_alerts(spark, f"{scratch}/a").count() == 0
    sent = spark.sparkContext.accumulator(0)
    for _ in range(2):
        sdl.ingest_stream(sdl.message_stream(spark, folder), f"{scratch}/a", "j", notify=lambda alert: sent.add(1))
    sdl.ingest_stream(sdl.message_stream(spark, folder), f"{scratch}/b", "j")
    cols = ["window_start", "window_end", "error_count"]
    resumed = spark_rows(sdl.read_alerts(spark, f"{scratch}/a"), cols)
    assert resumed == spark_rows(sdl.read_alerts(spark, f"{scratch}/b"), cols)
    assert sent.value == len(resumed) > 0
    stored = [sdl.read_once(spark, f"{scratch}/{run}/news", NEWS_TABLE).count() for run in "ab"]
    assert stored[0] == stored[1]


def test_windows_owed_after_a_stop_are_not_emitted_again(spark, data_root, scratch):
    """New input after a restart makes Spark run the micro-batch that was written for it."""
    folder, source = f"{data_root}/sf0.001", f"{scratch}/in"
    table = spark.read.parquet(f"{folder}/broker_messages.parquet").select(*MESSAGE_COLUMNS).orderBy("publish_time")
    half = table.limit(table.count() // 2).coalesce(1).cache()
    half.write.parquet(source)
    stream = lambda: spark.readStream.schema(table.schema).parquet(source)
    with stop_before_windows_close(spark):
        sdl.ingest_stream(stream(), f"{scratch}/a", "j", stop_after=1)
    sdl.ingest_stream(stream(), f"{scratch}/a", "j")
    table.exceptAll(half).coalesce(1).write.mode("append").parquet(source)
    sdl.ingest_stream(stream(), f"{scratch}/a", "j")
    got = spark_rows(sdl.read_alerts(spark, f"{scratch}/a"))
    assert got == spark_rows(sdl.dead_letter_ingest_stream(spark, folder, "j", None))


def test_busy_windows_are_cut_as_they_close_and_late_rows_are_left_out(spark, scratch):
    """Made-up lines: a window of 250, a later minute that closes it, then a late row for it."""
    root, source, schema = f"{scratch}/jobs", f"{scratch}/in", "t timestamp, i long, line string"
    minute = lambda m: dt.datetime(2026, 3, 2, 0, m)

    def run(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        return sbatching.score_windows(stream, "t", ["i"], "line", root)

    with stop_before_windows_close(spark):
        assert run([(minute(0), i, f"l{i}") for i in range(250)] + [(minute(5), 0, None)]).count() in (0, 25)
    run([(minute(0), 999, "late"), (minute(9), 1, "x")])
    batches = sorted(map(tuple, run([(minute(0), 1000, "late")]).select("window_start", "batch_no", "items").collect()))
    assert batches[:25] == [(minute(0), b, [f"l{i}" for i in range(10 * b, 10 * b + 10)]) for b in range(25)]
    assert batches[25:] == [(minute(5), 0, [None])]
