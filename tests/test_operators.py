"""Operators checked directly against brute-force results on rows built here."""

import math
import random

from ingestkit.operators.quantiles import nearest_rank
from ingestkit.operators.incidents import merge_adjacent


def test_nearest_rank_with_coarse_sketch_and_ties(spark):
    rng = random.Random(7)
    # Made-up values: one large group with many ties, one tiny group, one single value.
    rows = [("big", float(rng.randint(0, 500))) for _ in range(20000)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [("one", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.5, 0.9, 0.99, 0.999]
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", qs, ["a", "b", "c", "d"],
                                        accuracy=100).collect()}
    for g in ("big", "small", "one"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        want = [values[math.ceil(q * n) - 1] for q in qs]
        row = got[g]
        assert row.n == n
        assert [row.a, row.b, row.c, row.d] == want, g


def test_merge_adjacent_windows(spark):
    from datetime import datetime, timedelta

    start = datetime(2026, 3, 2, 23, 59, 30)
    # Made-up alert windows: a run across midnight, a gap, then a lone window.
    offsets = [0, 10, 20, 30, 40, 70, 200]
    rows = [(start + timedelta(seconds=o), start + timedelta(seconds=o + 10), o % 7 + 1)
            for o in offsets]
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, error_count bigint")
    got = sorted((r.windows, r.errors, r.peak) for r in merge_adjacent(df).collect())
    counts = [o % 7 + 1 for o in offsets]
    assert got == sorted([(5, sum(counts[:5]), max(counts[:5])), (1, counts[5], counts[5]),
                          (1, counts[6], counts[6])])


def test_null_keys_form_groups(spark):
    from ingestkit.operators.batching import row_numbers
    from ingestkit.operators.sequences import prior_max

    df = spark.createDataFrame([(None, 1, 5), (None, 2, 3), ("a", 1, 4)], "k string, t int, v int")
    assert sorted((r.t, r._i) for r in row_numbers(df, ["k"], ["t"]).where("k is null").collect()) == [(1, 0), (2, 1)]
    assert sorted((r.t, r.prior_max) for r in prior_max(df, ["k"], "t", "v").where("k is null").collect()) == [
        (1, None), (2, 5)]


def test_digit_strings_end_with_a_digit(spark):
    from ingestkit.functions.decode import decode_frame

    df = spark.createDataFrame([('{"score":"12\\n"}',), ('{"score":"12"}',)], "p string")
    got = [(r._decode.error_class, r._decode.value) for r in decode_frame(df, "p", binary=False).collect()]
    assert got[0][0] == "TYPE_MISMATCH" and got[1][1].score == 12


def test_a_run_returns_its_own_alerts_only(spark, data_root, scratch):
    from ingestkit.plans.ingest import ingest, messages

    rows, sent = messages(spark, f"{data_root}/sf0.001"), []
    paths = [f"{scratch}/{t}" for t in ("news", "errors", "alerts")]
    assert ingest(rows, *paths, "job").count() > 0
    assert ingest(rows.limit(0), *paths, "job", notify=sent.append).count() == 0
    assert spark.read.parquet(paths[2]).count() > 0 and not sent
