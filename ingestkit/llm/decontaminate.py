"""Find and remove evaluation texts that leaked into training documents.

Every run of 13 words of a benchmark item (the whole item, if it is shorter) goes into a
hash set that is broadcast; every run of the same length in every document is looked up in
it, and a hit is verified word by word. Benchmarks beyond the broadcast's size are split
into blocks, each of which scans all documents in the same pass over them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import LETTER_OR_DIGIT, in_slices, words_of
from ingestkit.sources.tables import read_table

WINDOW = 13
#: Benchmark text in one broadcast; its hash set takes about five times as much.
BLOCK_BYTES = 4 << 20
HITS = "benchmark_hits"
HITS_TYPE = ("struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, "
             "items: array<string>>")
_ARROW_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def window_set(items: Sequence[tuple[str | None, str | None]]) -> dict[int, tuple]:
    """For each window length: sorted hashes, and the item and words behind each of them."""
    words = words_of(pa.array([text for _, text in items], pa.string()), LETTER_OR_DIGIT, lower=True)
    sizes = np.diff(words.first)
    out = {}
    for n in sorted({min(WINDOW, int(k)) for k in sizes if k}):
        at, hashes = words.runs(n)
        owner = words.owner(at)
        whole = (sizes[owner] == n) | (n == WINDOW)
        at, hashes, owner = at[whole], hashes[whole], owner[whole]
        order = np.argsort(hashes, kind="stable")
        text = [b" ".join(words.data[words.start[j]:words.end[j]].tobytes() for j in range(i, i + n))
                for i in at[order]]
        out[n] = hashes[order], [items[i][0] for i in owner[order]], text
    return out


def _scan(words, windows: dict[int, tuple]) -> tuple[np.ndarray, dict[int, set]]:
    """Which words are covered by a window, and the items found in each text."""
    covered, found = np.zeros(len(words.hash), bool), defaultdict(set)
    for n, (known, items, text) in windows.items():
        at, hashes = words.runs(n)
        low = np.searchsorted(known, hashes)
        hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
        for i, owner in zip(hit, words.owner(at[hit])):
            a, k = at[i], low[i]
            own = b" ".join(words.data[words.start[j]:words.end[j]].tobytes() for j in range(a, a + n))
            while k < len(known) and known[k] == hashes[i]:
                if text[k] == own:
                    covered[a:a + n] = True
                    found[int(owner)].add(items[k])
                k += 1
    return covered, found


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame,
                        keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: the words that benchmark items cover.

    It holds the number of words, spans of covered words (positions from 0, both ends
    included) and the ids of the items found, sorted as strings. Words are runs of letters,
    digits and non-ASCII characters, with A-Z lower-cased. A null or empty text has no words.
    An item without an id covers words but isn't listed; items without words match nothing.
    ``keep`` names the columns to return, all by default; one that is named
    ``benchmark_hits`` already is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != HITS]
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    needed = keep if "text" in keep else [*keep, "text"]
    out = docs.select(*needed).withColumn(HITS, F.lit(None).cast(HITS_TYPE))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = docs.sparkSession.sparkContext.broadcast(
            window_set([(r.id, r.text) for r in mine.collect()]))
        last = block == blocks - 1
        out = _scanned(out.select(*needed, HITS), windows, keep if last else needed)
    return out


def _scanned(docs: DataFrame, windows, keep: Sequence[str]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            words = words_of(part.column("text"), LETTER_OR_DIGIT, lower=True)
            covered, found = _scan(words, windows.value)
            before = part.column(HITS)
            hits = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(words.first)]
            total = np.r_[0, np.cumsum(covered)][words.first]
            earlier = before.to_pylist() if before.null_count < len(before) else [None] * len(hits)
            for i in np.flatnonzero((np.diff(total) > 0) | np.array([bool(e) for e in earlier], bool)):
                own = covered[words.first[i]:words.first[i + 1]].copy()
                names = found[int(i)] - {None}
                if earlier[i]:
                    names |= set(earlier[i]["items"])
                    for span in earlier[i]["spans"]:
                        own[span["first"]:span["last"] + 1] = True
                edge = np.diff(np.r_[False, own, False].astype(np.int8))
                hits[i]["spans"] = [{"first": int(a), "last": int(b) - 1} for a, b in
                                    zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
                hits[i]["items"] = sorted(names)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(hits, _ARROW_HITS)], [*keep, HITS])

    schema = docs.select(*keep, HITS).schema
    return docs.mapInArrow(scan, schema)


def n_hit(hits: Column) -> Column:
    """Number of words that the spans cover."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contaminated(hits: Column) -> Column:
    """True if benchmark windows cover at least a twentieth of the words."""
    return (n_hit(hits) > 0) & (20 * n_hit(hits) >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, that aren't contaminated."""
    own = f"own_{HITS}"  # a column of the caller's by that name stays as it is
    found = find_benchmark_text(docs.withColumnRenamed(HITS, own), benchmark)
    return found.where(~contaminated(F.col(HITS))).drop(HITS).withColumnRenamed(own, HITS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from the benchmark, and from which items."""
    hits = find_benchmark_text(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"), keep=["doc_id"])
    found = F.col(HITS)
    return hits.select(
        "doc_id", found["n_words"].alias("n_words"), n_hit(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"))
