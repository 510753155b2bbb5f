"""Story batching jobs, snapshots and the batch-or-stream job."""

import json

import pandas as pd
import pytest

from ingestkit.operators.batching import buffer_batches, chunk, numbered_batches
from ingestkit.plans import batching, switch
from tests import brute
from tests.helpers import assert_same, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    stories = pd.read_parquet(f"{folder}/stories.parquet")
    stories["line"] = [f"{i}-{'null' if s != s or s is None else int(s)}"
                       for i, s in zip(stories.id, stories.score)]
    return folder, stories


def test_format_line(spark):
    from ingestkit.functions.records import format_rows

    df = spark.createDataFrame([(1, 5), (1, None), (1, -5)], "id bigint, score bigint")
    assert [r.line for r in format_rows(df).collect()] == ["1-5", "1-null", "1--5"]


def test_extract_story_lines(spark, case, scratch):
    folder, stories = case
    assert_same(batching.extract_story_lines(spark, folder), stories, ["line"])
    batching.extract_story_lines(spark, folder, path=f"{scratch}/lines")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == sorted(stories.line)


def _windows(stories):
    s = stories[stories.event_time.notna()].copy()
    s["window_start"] = brute.bucket(s.event_time, 10)
    s["window_end"] = s.window_start + pd.Timedelta(seconds=10)
    s = s.sort_values(["window_start", "id", "line"])
    return s


def test_window_collect_lines(spark, case):
    folder, stories = case
    s = _windows(stories)
    want = s.groupby(["window_start", "window_end"]).line.agg(list).reset_index()
    want["items"] = want.line.map(tuple)
    want["n"] = want.line.map(len)
    assert_same(batching.window_collect_lines(spark, folder), want,
                ["window_start", "window_end", "items", "n"])


def _batches(s, keys):
    rows = []
    for key, g in s.groupby(keys, sort=False):
        lines = list(g.line)
        for b in range(0, len(lines), 10):
            rows.append((*key, b // 10, tuple(lines[b:b + 10]), "Results"))
    return pd.DataFrame(rows, columns=[*keys, "batch_no", "items", "result"])


def test_window_batch_predict(spark, case):
    folder, stories = case
    want = _batches(_windows(stories), ["window_start", "window_end"])
    assert_same(batching.window_batch_predict(spark, folder), want)


def test_window_batch_predict_sharded(spark, case):
    folder, stories = case
    s = _windows(stories).assign(shard=lambda d: d.id % 8)
    s = s.sort_values(["window_start", "shard", "id", "line"])
    want = _batches(s, ["window_start", "window_end", "shard"])
    assert_same(batching.window_batch_predict_sharded(spark, folder), want)


def test_buffer_batches_repeatable(spark, case):
    folder, stories = case
    s = stories.assign(shard=stories.id % 8).sort_values(["shard", "id", "line"])
    want = _batches(s, ["shard"])
    assert_same(batching.buffer_batches_repeatable(spark, folder), want)


def test_buffer_batch_predict_laws(spark, case):
    folder, stories = case
    got = batching.buffer_batch_predict(spark, folder).collect()
    items = [x for r in got for x in r["items"]]
    assert sorted(items) == sorted(stories.line)
    assert all(1 <= len(r["items"]) <= 10 and r.result == "Results" for r in got)
    short = sum(len(r["items"]) < 10 for r in got)
    assert short <= spark.read.parquet(f"{folder}/stories.parquet").rdd.getNumPartitions() + 1


def test_buffer_batches_flush_each_partition_tail(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "v string").repartition(2)
    sizes = sorted(len(r["items"]) for r in buffer_batches(df, "v", 10).collect())
    assert sum(sizes) == 50 and all(1 <= x <= 10 for x in sizes)
    df = spark.createDataFrame([(str(i),) for i in range(25)], "v string").coalesce(1)
    assert sorted(len(r["items"]) for r in buffer_batches(df, "v", 10).collect()) == [5, 10, 10]


def test_chunk_sizes(spark):
    df = spark.createDataFrame([(k, [str(i) for i in range(k)]) for k in (0, 1, 10, 11, 25)],
                               "k int, items array<string>")
    got = {}
    for r in chunk(df, "items", 10, keep=["k"]).collect():
        got.setdefault(r.k, []).append((r.batch_no, len(r["items"])))
    assert got == {1: [(0, 1)], 10: [(0, 10)], 11: [(0, 10), (1, 1)],
                   25: [(0, 10), (1, 10), (2, 5)]}


def test_window_collect_keeps_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    out = numbered_batches(df.withColumn("g", df.k * 0), ["g"], ["k"], "v", 10).collect()
    assert [list(r["items"]) for r in out] == [["a", "a", None]]


def test_batch_size_is_checked_before_work(spark, data_root):
    for bad in (0, -1):
        with pytest.raises(ValueError):
            batching.window_batch_predict(spark, f"{data_root}/sf0.001", batch_size=bad)
        with pytest.raises(ValueError):
            batching.buffer_batch_predict(spark, f"{data_root}/sf0.001", batch_size=bad)


def test_caller_model_runs_per_batch(spark, case):
    folder, stories = case
    got = batching.window_batch_predict_model(spark, folder).collect()
    assert all(r.result.startswith(f"items={len(r['items'])} ") for r in got)


def test_stories_latest_snapshot(spark, case):
    folder, stories = case
    cols = [c for c in stories.columns if c != "line"]
    latest = stories.sort_values("snapshot_time").drop_duplicates("id", keep="last")
    latest = latest.merge(stories.groupby("id").size().rename("snapshots").reset_index(), on="id")
    got = batching.stories_latest_snapshot(spark, folder)
    assert_same(got, latest, cols + ["snapshots"])


def test_upsert_rerun_changes_nothing(spark, case, scratch):
    from ingestkit.sinks.tables import upsert_table
    from ingestkit.sources.tables import STORIES, read_table
    from pyspark.sql import types as T

    folder, _ = case
    schema = T.StructType(STORIES.fields + [T.StructField("snapshots", T.LongType())])
    updates = batching.latest_snapshots(read_table(spark, folder, "stories"))
    first = spark_rows(upsert_table(spark, updates, f"{scratch}/s", schema, ["id"], ["snapshot_time"]))
    second = spark_rows(upsert_table(spark, updates, f"{scratch}/s", schema, ["id"], ["snapshot_time"]))
    assert first == second


def test_batch_or_stream_bounded(spark, case):
    folder, stories = case
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True)
                 for r in switch.batch_or_stream_bounded(spark, folder).collect())
    want = sorted(json.dumps({"id": int(i), **({} if s != s else {"score": int(s)})}, sort_keys=True)
                  for i, s in zip(stories.id, stories.score))
    assert got == want


def test_batch_or_stream_unbounded(spark, case):
    folder, _ = case
    feed = pd.read_parquet(f"{folder}/text_feed.parquet")
    got = sorted(r.value for r in switch.batch_or_stream_unbounded(spark, folder).collect())
    assert got == sorted(feed.line)


def test_mode_checked_before_work(spark):
    from ingestkit.sources.query import read_source

    with pytest.raises(ValueError):
        read_source(spark, True, query="  ")
    with pytest.raises(ValueError):
        read_source(spark, False, source=None)


def test_feed_window_counts(spark, case):
    folder, _ = case
    feed = pd.read_parquet(f"{folder}/text_feed.parquet")
    feed["window_start"] = brute.bucket(feed.publish_time, 10)
    feed["blank"] = feed.line.str.strip(" \t\r\n\f\v") == ""
    want = feed.groupby("window_start").agg(deliveries=("line", "size"),
                                            lines=("line_id", "nunique"),
                                            blank=("blank", "sum")).reset_index()
    want["window_end"] = want.window_start + pd.Timedelta(seconds=10)
    assert_same(switch.feed_window_counts(spark, folder), want)


def test_row_numbers_split_a_hot_group(spark):
    from ingestkit.operators.batching import row_numbers

    rows = [("hot", i) for i in range(5000)] + [(f"k{i % 7}", i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    # Keep the ranges apart so the hot group really spans several partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = row_numbers(df, ["g"], ["v"])
        assert numbered.rdd.getNumPartitions() > 1
        out = numbered.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r._i))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs))), g
    assert len(out) == len(rows)
