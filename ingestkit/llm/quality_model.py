"""Document quality from labelled documents, by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its bytes and words, gated
attention weighs the passages, and the weighted representation is scored. Only documents
carry labels, so the weights of passages are learned from them: a junk passage inside an
otherwise good text can decide its score however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import Words, in_slices, words_of
from ingestkit.sources.tables import read_table

PASSAGE_WORDS = 64
BUCKETS = 256
EXTRAS = 4
HIDDEN = 32
#: At most so many labelled documents are fitted on the driver, and so many passages of each.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 6000, 64
THRESHOLD = 0.3


def encode_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the first passage of each text.

    A passage is ``PASSAGE_WORDS`` consecutive words; a text without words has one empty
    passage. Features are hashed shares of byte triples, then the shares of stuttered and of
    distinct words, the passage's length, and a constant for passages that aren't empty.
    """
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    total = int(first[-1])
    out = np.zeros((total, BUCKETS + EXTRAS), np.float32)
    if not len(words.start):
        return out, first
    owner = np.repeat(np.arange(len(counts)), counts)
    at = first[owner] + (np.arange(len(owner)) - words.first[owner]) // PASSAGE_WORDS
    lengths = words.end - words.start
    heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    starts, filled = words.start[heads], at[heads]
    data = words.data.astype(np.uint32)
    triples = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> 24
    # A passage's triples begin before the next passage and end in its own text.
    stops = np.minimum(np.r_[starts[1:], len(data)], words.text_start[owner[heads] + 1] - 2)
    spans = np.maximum(0, stops - starts)
    offsets = np.cumsum(spans) - spans
    cells = np.repeat(filled, spans) * BUCKETS + triples[
        np.repeat(starts - offsets, spans) + np.arange(spans.sum())]
    grams = np.bincount(cells, minlength=total * BUCKETS).reshape(total, BUCKETS)
    out[:, :BUCKETS] = np.sqrt(grams / np.maximum(1, grams.sum(1, keepdims=True)))
    size = np.bincount(at, minlength=total)
    same = np.r_[False, (words.hash[1:] == words.hash[:-1]) & (at[1:] == at[:-1])]
    order = np.lexsort((words.hash, at))
    new = np.r_[True, (words.hash[order][1:] != words.hash[order][:-1])
                | (at[order][1:] != at[order][:-1])]
    full = np.maximum(1, size)
    out[:, BUCKETS] = np.bincount(at, same, total) / full
    out[:, BUCKETS + 1] = np.bincount(at[order], new, total) / full
    out[:, BUCKETS + 2] = np.log1p(np.bincount(at, lengths, total)) / 8
    out[:, BUCKETS + 3] = size > 0
    return out, first


class AttentionModel:
    """Gated attention over encoded passages with a logistic output."""

    def __init__(self, features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        init = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.weights = {
            "encode": init(features, HIDDEN), "encode_bias": np.zeros(HIDDEN, np.float32),
            "value": init(HIDDEN, HIDDEN), "gate": init(HIDDEN, HIDDEN),
            "attend": np.zeros(HIDDEN, np.float32),
            "score": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, owner = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        v = np.tanh(h @ w["value"])
        g = 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (v * g) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[owner])
        a = e / np.add.reduceat(e, first[:-1])[owner]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        logit = np.clip(z @ w["score"] + w["bias"], -30, 30)
        return {"h": h, "v": v, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-logit)), "owner": owner}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of good quality of each document, in double precision."""
        exact = AttentionModel.__new__(AttentionModel)
        exact.weights = {k: w.astype(np.float64) for k, w in self.weights.items()}
        return exact._forward(x.astype(np.float64), first)["p"]

    def _gradients(self, x, first, label) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        h, v, g, a, owner = f["h"], f["v"], f["g"], f["a"], f["owner"]
        d_logit = ((f["p"] - label) / len(label)).astype(np.float32)
        d_z = (d_logit[:, None] * w["score"])[owner]
        d_a = (d_z * h).sum(1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, first[:-1])[owner])
        d_vg = d_e[:, None] * w["attend"]
        d_v, d_g = d_vg * g * (1 - v * v), d_vg * v * g * (1 - g)
        d_h = (a[:, None] * d_z + d_v @ w["value"].T + d_g @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ d_h, "encode_bias": d_h.sum(0), "value": h.T @ d_v,
                "gate": h.T @ d_g, "attend": (v * g).T @ d_e, "score": f["z"].T @ d_logit,
                "bias": d_logit.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 2500,
            batch: int = 64, rate: float = 0.003, decay: float = 1e-4, seed: int = 7) -> None:
        """Adam over shuffled batches of documents, for about ``steps`` batches."""
        epochs = -(-steps * batch // max(1, len(bags)))
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs if bags else 0):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                some, step = order[i:i + batch], step + 1
                first = np.concatenate([[0], np.cumsum([len(bags[k]) for k in some])])
                found = self._gradients(np.concatenate([bags[k] for k in some]), first, labels[some])
                pace = rate * (1 - epoch / epochs) ** 0.5
                for k, d in found.items():
                    d = d + decay * self.weights[k]
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.001 * (d * d - square[k])
                    self.weights[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on a sample of at most ``documents`` labelled documents outside the held-out fifth.

    The sample is the labelled ids of smallest hash, so that it doesn't change between runs.
    Only its passages' features reach the driver, ``TRAINING_PASSAGES`` for a document at
    most: of longer ones, passages at equal distances. Labels without an id or a value are left
    out; of contradicting labels for one id the lower counts. Where documents repeat an id,
    the first ``documents`` rows count. Without any label every score is 0.5.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
        .where("_id is not null and _label is not null").where(~held_out(F.col("_id")))
        .groupBy("_id").agg(F.min("_label").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(documents)
    )
    # The sample's size is bounded by its limit.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            x, first = encode_passages(words_of(part.column("text")))
            some = (np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).astype(int)) for a, b in zip(first, first[1:]))
            bags = [x[at].astype(np.float16).tobytes() for at in some]
            yield pa.RecordBatch.from_arrays(
                [part.column("_key"), part.column("_label"), pa.array(bags, pa.binary())],
                ["id", "label", "bag"])

    rows = texts.select(F.xxhash64("_id").alias("_key"), "_label", "text").mapInArrow(
        encode, "id long, label double, bag binary").limit(documents).collect()
    rows.sort(key=lambda r: (r.id, bytes(r.bag)))
    width = BUCKETS + EXTRAS
    bags = [np.frombuffer(r.bag, np.float16).astype(np.float32).reshape(-1, width) for r in rows]
    model = AttentionModel(width)
    model.fit(bags, np.array([r.label for r in rows], np.float32))
    return model


def _scores(model: AttentionModel, texts: pa.Array) -> np.ndarray:
    """Scores rounded to what the order of additions, which depends on the batch, can't change."""
    return np.round(model.scores(*encode_passages(words_of(texts))), 9)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, one row for each document.

    Whole texts count. A null text is scored as an empty one; repeated rows are scored alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            found = _scores(model, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)],
                                             ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                    "score double")


def keep_good_quality(docs: DataFrame, model: AttentionModel,
                      threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``threshold`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            found = _scores(model, part.column("text"))
            yield part.filter(pa.array(found >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the verdict at the usual threshold."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
