"""Trees of shared beginnings against nested dictionaries."""

import hashlib
import random

import pytest

from ingestkit.llm import prefixes
from ingestkit.llm.prefixes import conversation_trie, digest_turns

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def brute(talks):
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * len(n[-1][1] if n else "") + sum(saved[m] for m in children[n])
    for n, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(n))
        yield (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), len(children[n]), leaves[n], saved[n],
               hashlib.sha256(ends.encode()).hexdigest())


def check(spark, talks):
    rows = [(c, i, role, text, "own", "own") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = digest_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute(talks), key=repr)


def made_up_talks():
    # Made-up turns; conversations copy beginnings of each other, some long ones whole.
    rng, talks = random.Random(5), {}
    for c in rng.sample(range(200_000), 60):
        old = talks[rng.choice(list(talks))] if talks and rng.random() < 0.8 else []
        start = old[:rng.randrange(len(old) + 1)] if rng.random() < 0.7 else old
        more = rng.choice([0, 0, 1, 3, 20]) if start else rng.choice([0, 2, 30])
        talks[c] = [*start, *((rng.choice("ua"), rng.choice(["", "one", "two 😀", "three" * 9])) for _ in range(more))]
    return talks


@pytest.mark.parametrize("part, ids", [(prefixes.PART, prefixes.IDS), (1, 1000)])
def test_trie_matches_all_beginnings(spark, monkeypatch, part, ids):
    monkeypatch.setattr(prefixes, "PART", part)
    monkeypatch.setattr(prefixes, "IDS", ids)
    check(spark, made_up_talks())


def test_odd_turns(spark):
    table = spark.createDataFrame(
        [(1, None, None, None, "", ""), (1, 0, "u", "x", "", ""), (1, 0, "u", "x", "", ""), (2, 5, "", "", "", ""),
         (None, 0, "u", "lost", "", "")], SCHEMA)
    got = conversation_trie(digest_turns(table)).collect()
    talks = {1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", "")]}
    assert sorted(map(tuple, got), key=repr) == sorted(brute(talks), key=repr)
    assert conversation_trie(digest_turns(table.limit(0))).collect() == []
    check(spark, {3: [], 1: []})
