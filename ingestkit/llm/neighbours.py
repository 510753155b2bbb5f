"""Nearest neighbours of many vectors, from products of small integer matrices.

Queries and candidates are dealt into blocks, and every block of queries meets every block
of candidates once, as one tile. In a tile vectors are rounded to 8-bit integers, whose
product gives all distances at once, each with a bound on its error. Only pairs that may
still be among the nearest are computed again from the original vectors, so the result is
exact. Each tile leaves a short sorted list for a query, and heaps merge the lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.sources.tables import read_table

NEAREST = 10
#: Bytes of a block's vectors as 64-bit floats, which bound the memory of a tile.
QUERY_BYTES, CANDIDATE_BYTES = 4 << 20, 16 << 20
#: So many products of two 8-bit integers add up exactly in a 32-bit float.
EXACT = 1024
_ROWS = 128
_FOUND = "query_id long, near array<long>, scores array<double>"


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors; of rows that repeat an id the smallest counts."""
    ids = table["vec_id"].to_numpy()
    x = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*x.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], x[order].astype(np.float64)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integers, the scale of each, and how far rounding moved it."""
    scale = np.maximum(np.abs(x).max(1), np.finfo(float).tiny * 256) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((x - small * scale[:, None]) ** 2).sum(1))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of 8-bit vectors."""
    parts = (a[:, i:i + EXACT].astype(np.float32) @ b[:, i:i + EXACT].astype(np.float32).T
             for i in range(0, a.shape[1], EXACT))
    return sum(p.astype(np.float64) for p in parts)


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each query's ``k`` nearest of a block of candidates, nearest first."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        near, scores, asked = [], [], []
        if queries.num_rows and candidates.num_rows:
            (asked, x), (ids, y) = _vectors(queries), _vectors(candidates)
            (a, a_scale, a_moved), (b, b_scale, b_moved) = _rounded(x), _rounded(y)
            a_size = np.sqrt((a.astype(np.float64) ** 2).sum(1)) * a_scale
            b_size = np.sqrt((b.astype(np.float64) ** 2).sum(1)) * b_scale
        for i in range(0, len(asked), _ROWS):
            rows = slice(i, i + _ROWS)
            square = (a_size[rows, None] ** 2 + b_size**2
                      - 2 * a_scale[rows, None] * b_scale * _product(a[rows], b))
            far = np.sqrt(np.maximum(square, 0))
            # The last part covers the rounding of ``square`` itself.
            error = a_moved[rows, None] + b_moved + 1e-7 * (a_size[rows, None] + b_size)
            own = asked[rows, None] == ids
            most = np.where(own, np.inf, far + error)
            limit = np.partition(most, k - 1, 1)[:, k - 1] if k <= len(ids) else np.full(len(most), np.inf)
            maybe = ~own & (far - error <= limit[:, None])
            for j, found in enumerate(maybe):
                found = np.flatnonzero(found)
                exact = np.sqrt(((y[found] - x[i + j]) ** 2).sum(1))
                best = np.lexsort((ids[found], exact))[:k]
                near.append(ids[found][best])
                scores.append(exact[best])
        return pa.table({"query_id": pa.array(asked, pa.int64()),
                         "near": pa.array(near, pa.list_(pa.int64())),
                         "scores": pa.array(scores, pa.list_(pa.float64()))})

    return search


def _merged(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` nearest over all lists of a query; its lists must follow each other."""

    def ranked(query: int, best: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "query_id": [query] * len(best), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            "vec_id": pa.array([i for _, i in best], pa.int64()),
            "score": pa.array([s for s, _ in best], pa.float64())})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, best = None, []
        for batch in batches:
            for q, near, scores in zip(*(c.to_pylist() for c in batch.columns)):
                if q != query:
                    if best:
                        yield ranked(query, best)
                    query, best = q, []
                best = [pair for pair, _ in zip(merge(best, zip(scores, near)), range(k))]
        if best:
            yield ranked(query, best)

    return combine


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest vectors.

    ``vectors`` has a ``vec_id`` and an ``embedding``; rows where ``asked`` holds are queries.
    All rows with another id are candidates. ``score`` is the Euclidean distance in double
    precision; equal distances go to the smaller id. A query with fewer candidates gets all
    of them. Left out, as queries and as candidates, are rows without an id, and vectors
    that are null, empty or all zeros or hold a null, a NaN or an infinity. Only vectors of
    one length are compared. Of rows that repeat an id the smallest vector counts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("length"),
        F.coalesce(asked, F.lit(False)).alias("asked"))
    n = rows.agg(F.count_if("asked").alias("queries"), F.count("*").alias("all"),
                 F.coalesce(F.max("length"), F.lit(0)).alias("length")).first()
    left, right = (max(1, -(-count * n["length"] * 8 // size))
                   for count, size in ((n["queries"], QUERY_BYTES), (n["all"], CANDIDATE_BYTES)))
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    queries = rows.where("asked").select("vec_id", "vector", "length", dealt(left).alias("left"),
                                         every(right).alias("right"))
    candidates = rows.select("vec_id", "vector", "length", every(left).alias("left"),
                             dealt(right).alias("right"))
    block = ["length", "left", "right"]
    found = queries.groupBy(*block).cogroup(candidates.groupBy(*block)).applyInArrow(_tile(k), _FOUND)
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _merged(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth of them."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
