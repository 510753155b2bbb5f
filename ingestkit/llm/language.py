"""Identify languages by rank order: which n-grams of letters are most frequent in a text?

A profile lists a language's most frequent n-grams in order. A text's own list is compared
with every profile by how far each n-gram is out of place, and the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.words import in_slices
from ingestkit.sources.tables import read_table

LONGEST = 3
PROFILE = 300
UNKNOWN = "und"
_SPACE = 0x20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Codes of the n-grams of one to ``LONGEST`` letters, with one space around words."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, _SPACE)
    codes = codes[np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]].astype(np.uint64)
    out, gram = [codes[codes != _SPACE]], codes
    for n in range(1, LONGEST):
        gram = gram[:-1] << np.uint64(21) | codes[n:]
        out.append(gram)
    return np.concatenate(out) if len(out[0]) else np.zeros(0, np.uint64)


def ranked(grams: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, by falling frequency and then by code."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:n]]


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no profile is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of all languages named in ``lang``, from all documents but those held out.

    Only the ``PROFILE`` n-grams of each language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(lang, []).append(ngrams(text))
            for lang, grams in texts.items():
                found, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                     pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The score is 1 for a text whose n-grams are all in their places and 0 for one that
    shares none with the profile. Equally near languages go by name. Null texts, texts
    without a letter, and all texts if there are no profiles, are ``und`` with score 0.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))

    def distance(grams: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> int:
        known, place = table
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = np.abs(place[at] - np.arange(len(grams)))
        return int(np.where(known[at] == grams, out, PROFILE).sum())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            found, scores = [], []
            for text in part.column("text").to_pylist():
                grams = ranked(ngrams(text))
                far = [distance(grams, t) for t in tables] if len(grams) else []
                best = int(np.argmin(far)) if far else None
                found.append(UNKNOWN if best is None else names[best])
                scores.append(0.0 if best is None else 1 - far[best] / (PROFILE * len(grams)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(predict, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                      "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    return identify_language(docs, learn_profiles(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
