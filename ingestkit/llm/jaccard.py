"""Join documents whose sets of word n-grams overlap, and group near duplicates.

Copies count as one text. MinHash values in bands bring similar texts together; texts that
may be similar, directly or through others, form candidate groups. Within a group MinHash
values are compared a few at a time, and a pair is dropped as soon as it has too little
posterior probability of reaching the threshold. The rest is verified on the exact sets.
Large groups are compared in blocks, and only counts and one link per text leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.components import connected_components
from ingestkit.llm.words import Words, in_slices, mix, words_of
from ingestkit.session import shared_dir
from ingestkit.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: At the threshold, a pair shares none of 24 bands of 4 values 3 times in a million.
BANDS, ROWS = 24, 4
VALUES = BANDS * ROWS
STEPS = (16, 32, 64, VALUES)
#: Values added to a band whose lead was too different from the others.
MORE = 2
TOLERANCE = 1e-7
#: Texts in a block, and their words, which bound the memory of a comparison.
BLOCK_TEXTS, BLOCK_WORDS = 1000, 1 << 21

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 2**63, VALUES, dtype=np.uint64)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams, and where each text's begin.

    A text of fewer words than an n-gram has one n-gram of all of them; one without words
    has none.
    """
    n = np.diff(words.first)
    first = np.r_[0, np.cumsum(np.where(n < SHINGLE, n > 0, n - SHINGLE + 1))]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    out, long = np.empty(first[-1], np.uint64), np.ones(first[-1], bool)
    long[first[short]] = False
    out[long] = words.runs(SHINGLE)[1]
    out[first[short]] = words.run_hashes(words.first[short], words.first[short + 1])
    return out, first


def minhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of every set; all sets must have members."""
    out = np.empty((len(first) - 1, VALUES), np.uint32)
    a = 0
    while a < len(out):  # pieces that fit the processor's cache
        b = max(a + 1, int(np.searchsorted(first, first[a] + (1 << 15), "right")) - 1)
        part, starts = hashes[first[a]:first[b]], first[a:b] - first[a]
        for k in range(VALUES):
            out[a:b, k] = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], starts) >> np.uint64(32)
        a = b
    return out


def fewest_matches(threshold: float, steps=STEPS, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of values compared, the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n values follows a Beta(m + 1,
    n - m + 1) distribution, whose tail is that of a binomial distribution.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in steps}


def _short(values: np.ndarray) -> pa.Array:
    """The lowest byte of each MinHash value, which different values share once in 256 times."""
    return pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary())


def _read_short(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fingerprint of each text's words, their number, the bands, and MinHash values."""
    for part in in_slices(batches):
        words = words_of(part.column("text"))
        full = np.flatnonzero(np.diff(words.first))
        hashes, first = shingles(words)
        values = minhash(hashes, np.r_[first[full], first[-1]]) if len(full) else np.empty(
            (0, VALUES), np.uint32)
        bands = np.zeros((len(full), BANDS), np.uint64)
        for r in range(ROWS):
            bands = mix(bands * np.uint64(31) + values[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
        ends = np.arange(len(full) + 1, dtype=np.int32) * BANDS
        copy = words.run_hashes(words.first[full], words.first[full + 1])
        yield pa.RecordBatch.from_arrays([
            *(part.column(c).take(pa.array(full)) for c in ("doc_id", "key", "check")),
            pa.array(copy.view(np.int64)),
            pa.array(np.diff(words.first)[full]),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
            _short(values),
        ], ["doc_id", "key", "check", "copy", "n_words", "bands", "values"])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of MinHash values that the texts of each pair share."""
    for part in batches:
        x, y = _read_short(part.column("x")), _read_short(part.column("y"))
        yield pa.RecordBatch.from_arrays(
            [part.column("copy"), part.column("lead"), pa.array((x == y).sum(1))], ["copy", "lead", "matches"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact sets and MinHash values of texts, with all other columns."""
    for part in in_slices(batches):
        hashes, first = shingles(words_of(part.column("text")))
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first, first[1:])]
        rest = [c for c in part.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in rest), pa.array(sets, pa.binary()), _short(minhash(hashes, first))],
            [*rest, "members", "values"])


def _linked(threshold: float):
    """Compare the texts of a block: links of each, and the smallest text it is linked with."""
    least = fewest_matches(threshold)

    def compare(block: pa.Table) -> pa.Table:
        # Repeated rows of the input come as one text each.
        block = block.take(np.unique(block["copy"].to_numpy(), return_index=True)[1])
        copy, side = block["copy"].to_numpy(), block["side"].to_numpy()
        weight, within = block["copies"].to_numpy(), block["low"][0].as_py() == block["high"][0].as_py()
        values = _read_short(block["values"])
        sets = [np.frombuffer(m, np.uint64) for m in block["members"].to_pylist()]
        size = np.array([len(s) for s in sets])
        first = np.r_[0, np.cumsum(size)]
        known, member = np.unique(np.concatenate(sets), return_inverse=True)
        links, root, flag = np.zeros(len(copy), np.int64), np.arange(len(copy)), np.zeros(len(known), bool)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in range(len(copy)):
            others = np.arange(i + 1, len(copy))
            if not within:
                others = others[side[others] != side[i]]
            matches, done = np.zeros(len(others), np.int64), 0
            for n in STEPS:
                matches += (values[others, done:n] == values[i, done:n]).sum(1)
                keep = matches >= least[n]
                others, matches, done = others[keep], matches[keep], n
            if not len(others):
                continue
            own = member[first[i]:first[i + 1]]
            flag[own] = True
            if 2 * len(others) > len(copy):
                common = np.add.reduceat(flag[member], first[:-1], dtype=np.int64)[others]
            else:
                common = np.array([np.count_nonzero(flag[member[first[j]:first[j + 1]]]) for j in others])
            flag[own] = False
            others = others[common >= threshold * (size[i] + size[others] - common) - 1e-9]
            links[i] += weight[others].sum()
            links[others] += weight[i]
            for j in others:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
        head = copy[[top(i) for i in range(len(copy))]]
        return pa.table({"copy": copy, "head": head, "links": links})

    return compare


def _keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` with 96 bits that identify a row's id and text, nulls included."""
    return docs.select(*columns, F.xxhash64("doc_id", "text").alias("key"),
                       F.hash("doc_id", "text").alias("check"))


def _by_id() -> Column:
    """Sorts rows by id, those without one last."""
    return F.struct(F.col("doc_id").isNull(), "doc_id", "key", "check")


def _candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join texts which may reach ``threshold``, directly or through others.

    In each band, texts are compared with one of them, the lead, and linked with it if their
    MinHash values leave a similarity of half or more possible. A lead that only quotes the
    others is linked with none of them. So texts that aren't, and those near enough to them
    to be their duplicates, meet again in the same band with the next MinHash values added
    to it, until each is linked with its lead or alone. A text never has more rows than bands.
    """
    least = fewest_matches(0.5, (VALUES,), 1e-4)[VALUES]
    # If a text has fewer than ``least`` values of the lead, its duplicates have fewer than these.
    near = least + VALUES - fewest_matches(threshold)[VALUES]
    values = sketches.select("copy", "values").dropDuplicates(["copy"])
    groups = sketches.select("copy", F.posexplode("bands").alias("at", "band"))
    links, used = None, ROWS
    while True:
        leads = groups.groupBy("band").agg(F.min("copy").alias("lead"), F.max("copy").alias("last"))
        members = groups.join(leads.where("lead <> last").drop("last"), "band").where("copy <> lead")
        pairs = (members.select("copy", "lead").distinct().join(values.toDF("copy", "x"), "copy")
                 .join(values.toDF("lead", "y"), "lead")
                 .mapInArrow(_matches, "copy long, lead long, matches long").checkpoint())
        linked = pairs.where(F.col("matches") >= least).select(F.col("copy").alias("a"), F.col("lead").alias("b"))
        links = linked if links is None else links.union(linked)
        if used == VALUES or pairs.where(F.col("matches") < least).isEmpty():
            return links
        rest = members.join(pairs.where(F.col("matches") < near), ["copy", "lead"]).select(
            "copy", "at", "band", "matches").distinct().checkpoint()
        again = rest.groupBy("band").agg(
            F.min("matches").alias("fewest"), F.min("copy").alias("lead"), F.max("copy").alias("last")).where(
            (F.col("fewest") < least) & (F.col("lead") != F.col("last")))
        more = F.substring("values", F.pmod(F.col("at") * ROWS + used, F.lit(VALUES)) + 1, F.lit(MORE))
        groups = rest.join(again.select("band"), "band").join(values, "copy").select(
            "copy", "at", F.xxhash64("band", more).alias("band"))
        used += MORE


def _grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """Rows of ``docs`` that have words, by key, with their class.

    ``head`` identifies a class; ``class_id`` is its smallest ``doc_id``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared_dir(docs.sparkSession)
    sketches = _keyed(docs, "doc_id", "text").mapInArrow(
        _sketch, f"doc_id {id_type}, key long, check int, copy long, n_words long, bands array<long>, "
                 "values binary").checkpoint()
    texts = sketches.groupBy("copy").agg(
        F.count("*").alias("copies"), F.min(_by_id()).alias("first"), F.max("n_words").alias("n_words"))

    groups = connected_components(_candidates(sketches, threshold)).toDF("copy", "group")

    members = groups.join(texts, "copy")
    sizes = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_WORDS)).alias("blocks"))
    members = members.join(sizes, "group").select(
        "first.key", "first.check", "copy", "copies", "group", "blocks")
    sets = _keyed(docs, "text").join(members, ["key", "check"]).drop("key", "check").mapInArrow(
        _sets, "copy long, copies long, group long, blocks long, members binary, values binary")
    side = F.pmod(F.xxhash64("copy"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = sets.withColumn("side", side).withColumn("other", others)
    placed = placed.select("copy", "copies", "members", "values", "side", "group",
                           F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    compared = placed.groupBy("group", "low", "high").applyInArrow(
        _linked(threshold), "copy long, head long, links long").checkpoint()

    heads = connected_components(compared.select(F.col("copy").alias("a"), F.col("head").alias("b")))
    linked = (compared.groupBy("copy").agg(F.sum("links").alias("links"))
              .join(heads.toDF("copy", "head"), "copy")
              .join(texts.select("copy", F.col("first.doc_id").alias("first_id")), "copy"))
    ids = linked.groupBy("head").agg(F.min("first_id").alias("class_id"))
    linked = linked.join(ids, "head").select("copy", "head", "class_id", "links")
    classes = texts.join(linked, "copy", "left").select(
        "copy", F.coalesce("head", "copy").alias("head"),
        F.coalesce("class_id", "first.doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "key", "check", "copy").join(classes, "copy").drop("copy")


def _wordless(docs: DataFrame) -> DataFrame:
    return docs.where(F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of five-word n-grams
    reaches ``threshold``. ``n_links`` counts a document's links, copies included; documents
    joined by links share a class, whose id is its smallest ``doc_id``. Null texts and texts
    without words are linked with nothing: they are classes of their own. Repeated rows are
    copies of each other. Words are separated by ASCII white space. Below a threshold of 0.8
    the MinHash bands miss more pairs: 1 in 10 at 0.5.
    """
    return _grouped(docs, threshold).select("doc_id", "class_id", "n_links").union(
        _wordless(docs).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long")))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row left of each class of near duplicates, the one of smallest id.

    Columns are unchanged. Rows without words all stay.
    """
    winners = _grouped(docs, threshold).groupBy("head").agg(
        F.min(_by_id()).alias("first")).select("first.key", "first.check")
    rows = _keyed(docs, F.struct("*").alias("row"))
    kept = rows.join(winners, ["key", "check"], "left_semi").dropDuplicates(["key", "check"])
    return kept.select("row.*").union(_wordless(docs))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
