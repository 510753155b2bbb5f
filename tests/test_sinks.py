"""Sinks: write-once epoch folders, versioned upserts and declared schemas."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from ingestkit.plans.batching import buffer_batch_predict, window_batch_predict
from ingestkit.plans.ingest import dead_letter_records, decoded_news, ingest, messages
from ingestkit.plans.switch import audit_counts, batch_or_stream
from ingestkit.sinks.tables import (committed, latest_version, read_once, read_table, upsert_table, write_once,
                                    write_table)
from ingestkit.sources.streams import stream_path
from ingestkit.sources.tables import TEXT_FEED
from ingestkit.streaming.runner import epoch_writer


def test_replayed_epoch_adds_nothing(spark, scratch):
    df = spark.range(5)
    write = epoch_writer(f"{scratch}/t")
    write(df, 0)
    write(df, 0)
    write(spark.range(3), 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 8
    assert committed(spark, f"{scratch}/t/epoch=0")
    assert not committed(spark, f"{scratch}/t/epoch=7")
    assert write_once(df, f"{scratch}/t/epoch=1") is False


def test_retry_after_a_half_finished_write_adds_no_rows(spark, scratch):
    assert read_once(spark, f"{scratch}/t", spark.range(1).schema).count() == 0
    spark.range(3).write.parquet(f"{scratch}/t/epoch=0/attempt=stopped")  # as after a crash: no marker
    assert not committed(spark, f"{scratch}/t/epoch=0")
    assert write_once(spark.range(5), f"{scratch}/t/epoch=0")
    assert not write_once(spark.range(5), f"{scratch}/t/epoch=0")
    assert read_once(spark, f"{scratch}/t", spark.range(1).schema).count() == 5


def test_merge_rewrites_only_changed_parts(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.LongType())])
    table = spark.range(1000).selectExpr("id AS k", "1L AS t")
    upsert_table(spark, table, f"{scratch}/p", schema, ["k"], ["t"], parts=8)
    got = upsert_table(spark, spark.createDataFrame([(5, 2)], schema), f"{scratch}/p", schema, ["k"], ["t"])
    assert got.count() == 1000 and got.where("t = 2").count() == 1
    assert 0 < spark.read.parquet(f"{scratch}/p/version=1").count() < 250


def test_upsert_keeps_latest_and_old_versions(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("t", T.LongType())])
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema)
    second = spark.createDataFrame([(1, "old", 0), (2, "new", 2), (3, "c", 1)], schema)
    upsert_table(spark, first, f"{scratch}/u", schema, ["k"], ["t"])
    got = upsert_table(spark, second, f"{scratch}/u", schema, ["k"], ["t"])
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "a"), (2, "new"), (3, "c")]
    assert read_table(spark, f"{scratch}/u/version=0", schema).count() == 2


def test_write_table_declares_nullable_columns(spark, scratch):
    schema = T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([(1, "x", "dropped")], "a bigint, b string, c string")
    write_table(df, f"{scratch}/w", schema)
    stored = spark.read.parquet(f"{scratch}/w")
    assert stored.columns == ["a", "b"] and all(f.nullable for f in stored.schema.fields)


def test_upsert_passes_over_an_unfinished_version(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.LongType())])
    rows = lambda *r: spark.createDataFrame(r, schema)
    upsert_table(spark, rows((1, 1)), f"{scratch}/c", schema, ["k"], ["t"])
    rows((9, 9)).write.parquet(f"{scratch}/c/version=1/part=0")  # as after a crash: no marker
    got = upsert_table(spark, rows((2, 1)), f"{scratch}/c", schema, ["k"], ["t"])
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1)]
    assert latest_version(spark, f"{scratch}/c") == 2


def test_audit_counts_are_stored_beside_the_data(spark, odd, scratch):
    query = "SELECT id FROM range(7)"
    for _ in range(2):
        assert batch_or_stream(spark, True, scratch, query=query).count() == 7
    assert [r.strings for r in audit_counts(spark, f"{scratch}/audit").collect()] == [7, 7]
    source = {"path": stream_path(odd, "text_feed"), "schema": TEXT_FEED, "column": "line"}
    lines = batch_or_stream(spark, False, f"{scratch}/feed", source=source).count()
    assert sum(r.strings for r in audit_counts(spark, f"{scratch}/feed/audit").collect()) == lines > 0
