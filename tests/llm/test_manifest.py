"""Hash trees against a plain recursive one."""

import hashlib
import random

from pyspark.sql import functions as F

from ingestkit.llm.manifest import merkle_manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, key string, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def fold(nodes, place, paths):
    """The top of ``nodes``; adds the siblings of every node's ancestors to its path."""
    members = [[p] for p in place]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for r in runs:
            for i in range(r, min(r + 16, len(nodes))):
                for m in members[i]:
                    paths[m].append((nodes[r:i], nodes[i + 1:r + 16]))
        members = [[m for part in members[r:r + 16] for m in part] for r in runs]
        nodes = [h(*nodes[r:r + 16]) for r in runs]
    return nodes[0]


def brute(rows):
    paths, groups = [[] for _ in rows], {}
    for i, r in enumerate(rows):
        groups.setdefault(r[1], []).append(i)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {}
    for s in names:
        groups[s].sort(key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
        subroots[s] = fold([leaf(rows[i]) for i in groups[s]], groups[s], paths)
    above = [[] for _ in names]
    root = fold([subroots[s] for s in names], range(len(names)), above)
    for s, path in zip(names, above):
        for i in groups[s]:
            paths[i] += path
    for r, path in zip(rows, paths):
        text, old = (r[2] or "").lower() if r[2] else r[2], leaf(r)
        now = leaf((r[0], r[1], text))
        for before, after in path:
            now = h(*before, now, *after)
        proof = tuple(("".join(a), "".join(b)) for a, b in path)
        yield r[0], old, subroots[r[1]], root, proof, now, now == root


def check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle_manifest(table, FIELDS, "source", "doc_id", {"text": F.lower("text")})
    got = [(*r[:4], tuple(map(tuple, r.path)), *r[5:]) for r in got.collect()]
    assert sorted(got, key=repr) == sorted(brute(rows), key=repr)


def test_manifest_matches_a_recursive_tree(spark):
    rng, rows = random.Random(3), []
    for source, n in [("hot", 300), ("b", 16), ("c", 17), ("é", 1), (None, 33), ("", 2), *((f"s{i}", 1) for i in range(20))]:
        rows += [(rng.randrange(10**9), source, rng.choice(["Text", "text", "", None, "É a"]), "own", "own")
                 for _ in range(n)]
    check(spark, rows)


def test_odd_rows(spark):
    row = (1, "s", "A" * 100_000, None, None)
    check(spark, [row, row, (None, "s", "a", None, None), (1, "s", "b", None, None), (None, None, None, None, None)])
    check(spark, [row])
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(empty, FIELDS, "source", "doc_id").collect() == []
    intact = merkle_manifest(spark.createDataFrame([row, (2, "t", "B", "", "")], SCHEMA), FIELDS, "source", "doc_id")
    assert [r.verified for r in intact.collect()] == [True, True]
