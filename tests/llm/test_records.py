"""Archive revisits, quoted conversations and the corpus pipeline."""

import datetime as dt
import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from ingestkit.llm.quotes import link_quotes, passages
from ingestkit.llm.revisits import canonical_url, resolve_revisits

DAY = dt.datetime(2026, 1, 1)


def test_canonical_urls(spark):
    urls = {
        "HTTPS://www.Example.org:443/a/b/?z=1&utm_source=x&a=2#top": "example.org/a/b?a=2&z=1",
        "http://example.org": "example.org", "http://example.org/?": "example.org", "": "",
    }
    df = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    assert {r.url: r.key for r in df.withColumn("key", canonical_url(F.col("url"))).collect()} == {**urls, None: None}


def test_revisits(spark):
    records = [  # id, url, day, status, headers
        (1, "http://a.org/x", 1, 200, {"etag": '"1"', "content-length": "10", "server": "old"}),
        (2, "https://www.a.org/x#y", 2, 304, {"etag": 'W/"1"', "content-length": "0", "server": "new"}),
        (3, "http://a.org/x", 3, 200, {"etag": '"2"'}),
        (4, "http://a.org/x", 3, 304, {"etag": '"2"'}),  # only strictly earlier responses count
        (5, "http://a.org/x", 4, 304, {"server": "s"}),
        (6, "http://b.org/x", 4, 304, {}), (7, None, 4, 304, None), (8, "http://a.org/x", None, 304, {}),
        (9, "http://a.org/x", 5, 404, {}), (5, "http://a.org/x", 4, 304, {"server": "s"}),
    ]
    df = spark.createDataFrame([(i, u, d and DAY + dt.timedelta(d), s, h, "x") for i, u, d, s, h in records],
                               "record_id long, url string, fetched_at timestamp, status int, "
                               "headers map<string,string>, stored string")
    got = sorted((r.record_id, r.response_id or 0, r.outcome, r.headers) for r in resolve_revisits(df).collect()
                 if r.record_id != 5)
    assert got == [
        (2, 1, "resolved", {"content-length": "10", "etag": 'W/"1"', "server": "new"}),
        (4, 1, "changed", None), (6, 0, "missing", None), (7, 0, "missing", None), (8, 0, "missing", None)]
    twice = resolve_revisits(df).where("record_id = 5").collect()
    assert [(r.response_id, r.outcome) for r in twice] == [(3, "unverified")] * 2
    assert resolve_revisits(df.limit(0)).count() == 0


def test_passages_are_lines_of_one_level_up_to_a_blank_one(spark):
    rng = random.Random(3)
    texts = ["", "\n", "> a", *("\n".join(rng.choice(["", ">", "> ", ">> ", "> > "]) + rng.choice(
        ["", " ", "One", "two  Words", "three"]) for _ in range(rng.randrange(30))) for _ in range(200))]
    expected = []
    for text in texts:
        found, last = [], None
        for line in text.split("\n"):
            marks = re.match(r"(?:[ \t]*>)+ ?|", line)[0]
            words, level = " ".join(line[len(marks):].lower().split()), marks.count(">")
            if words and last == level:
                found[-1][1] += " " + words
            elif words:
                found.append([level, words])
            last = level if words else None
        expected.append(found)
    rows = [(t, f) for t, f in zip(texts, expected)]
    df = spark.createDataFrame(rows, "text string, found array<struct<level: int, words: string>>")
    hashed = F.transform("found", lambda p: F.struct(p["level"].alias("level"), F.xxhash64(p["words"]).alias("hash")))
    assert df.where(passages(F.col("text")) != hashed).count() == 0


def test_quotes(spark):
    # Invented messages.
    texts = [
        (1, "Hello all"), (2, "> hello  ALL\nHi, what is new?"), (3, "Hello all"),
        (4, "> > Hello all\n> Hi, what is new?\n\nNothing much.\n> \nBye"), (5, ">> Gone\n> Lost\nAnyone?"),
        (6, None), (7, ""), (8, "> Anyone?\n\nMe"), (9, "> Hello all\nWelcome"),
    ]
    df = spark.createDataFrame([(i, DAY + dt.timedelta(i), t, "x") for i, t in texts],
                               "message_id long, sent_at timestamp, text string, level string")
    got = sorted(map(tuple, link_quotes(df).collect()))
    assert got == sorted([
        (1, 0, 1, None, "Hello all"), (1, 1, 2, 1, "Hi, what is new?"), (1, 2, 4, 2, "Nothing much.\nBye"),
        (3, 0, 3, None, "Hello all"), (3, 1, 9, 3, "Welcome"), (5, 0, 5, None, "Anyone?"), (5, 1, 8, 5, "Me"),
        (6, 0, 6, None, None), (7, 0, 7, None, "")])
    assert link_quotes(df.limit(0)).count() == 0

    odd = df.where("message_id < 3").union(df.where("message_id = 2")).union(
        df.where("message_id = 6").withColumn("message_id", F.lit(None).cast("long")))
    got = [tuple(r)[:4] for r in link_quotes(odd).collect()]
    assert sorted(got, key=str) == [(1, 0, 1, None), (1, 1, 2, 1), (1, 1, 2, 1), (None, 0, None, None)]


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_pipeline_stages_keep_columns_of_odd_rows(spark, docs, data_root):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/odd").schema.names == docs.schema.names
        assert stage(spark, docs.limit(0), f"{data_root}/odd").count() == 0
