"""Remove passages that occurred earlier in the corpus, window by window.

Winnowed anchors preselect the windows: of the eight-word runs in each window of 20 words,
the one of smallest hash. Equal windows have equal anchors, so only windows whose anchor
occurs elsewhere can be repeats. Those are grouped by a hash of their 20 words, and the first
of each group stays. Overlapping windows together cover the maximal repeats, so no match has
to be extended from its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import Words, in_slices, mix, words_of
from ingestkit.sources.tables import read_table

WINDOW = 20
SEED = 8


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window."""
    at, hashes = words.runs(WINDOW)
    runs = np.full(len(words.hash), np.uint64(2**64 - 1))
    places, seeds = words.runs(SEED)
    runs[places] = seeds
    span, reach = runs, 1
    while 2 * reach <= WINDOW - SEED + 1:
        span = np.minimum(span[:len(span) - reach], span[reach:])
        reach *= 2
    return at, hashes, np.minimum(span[at], span[at + WINDOW - SEED + 1 - reach]) if len(at) else hashes


def _pairs(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix(value ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, which halves what their shuffle writes."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for part in in_slices(batches):
        texts = part.column("text").cast(pa.binary()).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [part.column("key"), part.column("doc_id"), part.column("text_hash"),
             pa.array([None if t is None else pack(t) for t in texts], pa.binary())],
            ["key", "doc_id", "text_hash", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows with their ``text``, of about ``max_bytes`` at a time or one text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        first, size, texts = 0, 0, []
        for i, packed in enumerate(batch.column("packed")):
            texts.append(unpack(packed.as_py()) if packed.is_valid else b"")
            size += len(texts[-1])
            if size >= max_bytes or i + 1 == batch.num_rows:
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.large_binary()).view(pa.large_string())],
                    [*rows.schema.names, "text"])
                first, size, texts = i + 1, 0, []


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct anchors."""
    for part in in_slices(batches):
        words = words_of(part.column("text"))
        at, _, anchor = windows_of(words)
        owner = words.owner(at)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])][:len(at)])
        new = new[np.unique(_pairs(owner[new], anchor[new]), return_index=True)[1]]
        new.sort()
        rows = pa.array(owner[new])
        yield pa.RecordBatch.from_arrays(
            [part.column("key").take(rows), pa.array(anchor[new].view(np.int64))], ["key", "anchor"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every element of a list column."""
    return (pc.list_parent_indices(column).to_numpy(zero_copy_only=False),
            pc.list_flatten(column).to_numpy(zero_copy_only=False))


def _candidates(words: Words, seeds: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that may occur elsewhere: those on a shared seed, or twice in their text."""
    at, hashes, anchor = windows_of(words)
    owner = words.owner(at)
    row, value = _flat(seeds)
    own = _pairs(owner, hashes)
    order = np.argsort(own)
    twice = np.flatnonzero(own[order][1:] == own[order][:-1])
    chosen = np.isin(_pairs(owner, anchor), _pairs(row, value.astype(np.int64).view(np.uint64)))
    chosen[order[twice]] = chosen[order[twice + 1]] = True
    return at[chosen], hashes[chosen], owner[chosen]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of 96 bits and places of the windows that may occur elsewhere."""
    for part in _unpacked(batches):
        words = words_of(part.column("text"))
        at, hashes, owner = _candidates(words, part.column("seeds"))
        words.hash = mix(words.hash + np.uint64(77))
        check = words.run_hashes(at, at + WINDOW).astype(np.uint32).view(np.int32)
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(check), part.column("doc_id").take(rows),
             part.column("text_hash").take(rows), pa.array(at - words.first[owner])],
            ["window", "check", "doc_id", "text_hash", "start"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of windows that aren't the first of their kind."""
    for part in _unpacked(batches):
        words = words_of(part.column("text"))
        at, _, _ = _candidates(words, part.column("seeds"))
        later = np.zeros(len(words.hash) + 1, np.int64)
        later[at] = 1
        row, start = _flat(part.column("firsts"))
        later[words.first[row] + start.astype(np.int64)] = 0
        begun = np.cumsum(later)[:-1]
        covered = begun - np.r_[np.zeros(min(WINDOW, len(begun)), np.int64), begun[:-WINDOW]] > 0
        removed = np.diff(np.r_[0, np.cumsum(covered)][words.first])
        texts = []
        for a, b in zip(words.first, words.first[1:]):
            keep = a + np.flatnonzero(~covered[a:b])
            texts.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(
                words.start[keep].tolist(), words.end[keep].tolist())]))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every row of ``docs``.

    A window is 20 consecutive words, separated by ASCII white space. A word goes if a window
    over it also starts earlier: in a document of smaller ``doc_id``, or further up in its
    own. Windows are judged on the texts as given. What is left is joined by single spaces.
    Null texts have no words. A null id counts as smallest. Texts that share an id are taken
    in the order of their hashes; rows that repeat both are one document, cleaned alike.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.xxhash64("doc_id", "text_hash").alias("key")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").select("*", key)
    # Found twice, once to count and once to join: storing them takes more than half the input's size.
    anchors = texts.select("key", "text").mapInArrow(_anchors, "key long, anchor long")
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    seeds = anchors.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("seeds"))

    none = F.array().cast("array<long>")
    packed = texts.mapInArrow(_packed, f"key long, doc_id {id_type}, text_hash long, packed binary")
    seeded = packed.join(seeds, "key", "left").withColumn("seeds", F.coalesce("seeds", none))
    windows = seeded.mapInArrow(
        _windows, f"window long, check int, doc_id {id_type}, text_hash long, start long")
    firsts = (windows.groupBy("window", "check").agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("f"))
              .select("f.*").select(key, "start").groupBy("key").agg(F.collect_list("start").alias("firsts")))
    # With the same columns as above, so that the texts are shuffled once for both uses.
    ready = seeded.join(firsts, "key", "left").withColumn("firsts", F.coalesce("firsts", none))
    return ready.mapInArrow(_cleaned, f"doc_id {id_type}, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document occurred earlier, and a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
