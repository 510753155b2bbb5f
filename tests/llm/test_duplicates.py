"""Near duplicates, repeated passages and benchmark texts against brute force."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ingestkit.llm import decontaminate
from ingestkit.llm.components import connected_components
from ingestkit.llm.decontaminate import HITS, contaminated, drop_contaminated, find_benchmark_text, n_hit
from ingestkit.llm.jaccard import fewest_matches, keep_one_of_each, near_duplicates
from ingestkit.llm.repeats import remove_repeats
from ingestkit.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def shingles(text):
    w = WORD.findall(text or "")
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_near_duplicates(docs):
    sets, links, root = [shingles(d[1]) for d in docs], Counter(), list(range(len(docs)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links.update([i, j])
                root[max(top(i), top(j))] = min(top(i), top(j))
    ids = {}
    for i, d in enumerate(docs):
        if d[0] is not None:
            ids[top(i)] = min(d[0], ids.get(top(i), d[0]))
    return sorted(((d[0], ids.get(top(i)), links[i]) for i, d in enumerate(docs)), key=repr)


def brute_repeats(docs):
    out, seen = {}, set()
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        w, covered = WORD.findall(text or ""), set()
        for i in range(len(w) - 19):
            if tuple(w[i:i + 20]) in seen:
                covered.update(range(i, i + 20))
            seen.add(tuple(w[i:i + 20]))
        left = " ".join(x for i, x in enumerate(w) if i not in covered)
        out[doc_id, text] = (doc_id, len(w), len(covered), left)
    return out


def brute_benchmark(docs, items):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        w = split(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(name)
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        yield doc_id, len(w), len(hit), tuple(sorted(str(x) for x in found)), 0 < len(hit) and 20 * len(hit) >= len(w)


def test_runs_of_words_have_equal_hashes_only_if_equal():
    texts = [None, "", "a", "a b a b a b", "ab a\nb  é\tb", "b é b"]
    for n in (1, 2, 3):
        words = words_of(pa.array(texts))
        at, hashes = words.runs(n)
        want = [(i, tuple(w[j:j + n])) for i, t in enumerate(texts) for w in [WORD.findall(t or "")]
                for j in range(len(w) - n + 1)]
        assert list(words.owner(at)) == [i for i, _ in want]
        assert len(set(hashes.tolist())) == len({r for _, r in want})
        assert len(set(zip(hashes.tolist(), (r for _, r in want)))) == len({r for _, r in want})


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55), (70, 70)]
    found = dict(rows(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 55: 50, 60: 50}


def test_pruning_keeps_pairs_at_the_threshold():
    least = fewest_matches(0.8)
    rng = np.random.default_rng(0)
    for n, m in least.items():
        assert 0 < m < 0.8 * n
        assert (rng.binomial(n, 0.8, 100_000) >= m).mean() > 0.9999


def test_near_duplicates(docs, documents, no_docs):
    assert rows(near_duplicates(docs)) == brute_near_duplicates([d[:2] for d in documents])
    assert near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    import ingestkit.llm.jaccard as jaccard

    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join([*base[:7 * i], f"x{i}", *base[7 * i + 1:]])) for i in range(40)]
    got = rows(near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert got == brute_near_duplicates(texts)


def test_longer_texts_that_quote_two_near_duplicates_dont_part_them(spark):
    # Each band that the first two texts share has one of the longer ones, with a lower hash.
    base = [f"w3466x{i}" for i in range(50)]
    longer = [" ".join([*base, *(f"d{k}y{i}" for i in range(150))])
              for k in (13, 82, 89, 129, 207, 731, 2113, 2260)]
    texts = list(enumerate([" ".join(base), " ".join([*base[:20], "changed", *base[21:]]), *longer]))
    got = rows(near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert got == brute_near_duplicates(texts)


def test_one_of_each_stays(docs, documents):
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == [0, 3, 4, 5, 5, 6, 8, 9, 10, 11, 12, 13, 14, 15]


def test_repeated_passages(docs, documents, no_docs):
    want = brute_repeats([d[:2] for d in documents])
    assert rows(remove_repeats(docs)) == sorted((want[d[:2]] for d in documents), key=repr)
    assert remove_repeats(no_docs).count() == 0


def test_benchmark_texts(spark, docs, documents, no_docs, monkeypatch):
    words = documents[9][1].split()
    items = [(1, " ".join(words[5:40]).upper()), (2, "One, two; three!"), (3, None), (4, ""), (10, " ".join(words[:20])),
             (10, " ".join(words[:20]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):  # in one block, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = find_benchmark_text(docs, bench)
        got = rows(found.select("doc_id", F.col(HITS)["n_words"], n_hit(F.col(HITS)), F.col(HITS)["items"],
                                contaminated(F.col(HITS))))
        got = sorted(((a, b, c, tuple(d), e) for a, b, c, d, e in got), key=repr)
        assert got == sorted(brute_benchmark([d[:2] for d in documents], items), key=repr)
    kept = drop_contaminated(docs.withColumn(HITS, F.lit("own")), bench)
    assert kept.columns == [*docs.columns, HITS] and kept.select(HITS).distinct().collect() == [("own",)]
    assert drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert drop_contaminated(no_docs, bench).count() == 0
