"""Nearest neighbours against distances to all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import neighbours
from ingestkit.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, k):
    usable = {}
    for i, v, _ in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            usable[i] = np.array(v, np.float32).astype(float)
    for q in sorted(i for i in usable if i % 5 == 0):
        far = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items()
                     if i != q and len(v) == len(usable[q]))
        yield from ((q, rank + 1, i, d) for rank, (d, i) in enumerate(far[:k]))


def check(spark, rows, k=10):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, nearest_neighbours(table, F.col("vec_id") % 5 == 0, k).collect()))
    want = list(brute(rows, k))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    np.testing.assert_allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


@pytest.mark.parametrize("size", [None, 4096])
def test_neighbours_match_all_distances(spark, monkeypatch, size):
    if size:  # many small blocks
        monkeypatch.setattr(neighbours, "QUERY_BYTES", size)
        monkeypatch.setattr(neighbours, "CANDIDATE_BYTES", size)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 8)) * rng.choice([1e-3, 1, 1e4], (400, 1))
    x[50:150] = x[50]  # ties
    x[200:220] = x[200] + rng.standard_normal((20, 8)) * 1e-6
    check(spark, [(i, [float(f) for f in v], 0) for i, v in enumerate(x)])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (5, None, 1), (10, [0.0, 0.0], 1), (15, [nan, 1.0], 1), (20, [inf, 1.0], 1),
            (25, [None, 1.0], 1), (30, [], 1), (None, [1.0, 1.0], 1), (35, [1.0, 2.0, 3.0], 1),
            (1, [1.0, 0.0], None), (2, [3e38, -3e38], 1), (-5, [0.5, 0.5], 1), (3, [1e-45, 0.0], 1)]
    check(spark, rows)
    check(spark, rows, 1)
    check(spark, [])
    repeated = spark.createDataFrame([(0, [1.0], 1), (1, [3.0], 1), (1, [2.0], 1), (1, [2.0], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(repeated, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]


def test_long_vectors_add_up_exactly():
    a = np.full((2, 5000), 127, np.int8)
    assert (neighbours._product(a, -a) == -(127**2) * 5000).all()
