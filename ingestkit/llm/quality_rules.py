"""Rules that decide for every document whether its text is worth training on.

Counts of words, symbols, repeated lines and repeated runs of words catch texts that are too
short or say the same thing again. Texts that pass are compared with a trusted part of the
corpus: hashed words and word pairs are counted in trusted documents and in all, and a text
stays if its n-grams are, on average, not much likelier in the corpus than in the trusted
part. All of it is built-in column expressions; only a fixed number of counts is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import shared_dir
from ingestkit.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RUN = 8
BUCKETS = 10_000
#: So many rows of trusted ids, 16 bytes each, are sent to all texts.
SENT_ROWS = 1 << 20
#: Least mean log-likelihood ratio, in nats for each n-gram, of a text that stays.
THRESHOLD = -0.3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in runs of ``RUN`` words that occur twice or more."""
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def repeated(p: Column) -> Column:
            again = lambda run, other: F.coalesce(run == other["run"], F.lit(False))
            marked = F.transform(p, lambda x, i: F.when(
                again(x["run"], F.get(p, i - 1)) | again(x["run"], F.get(p, i + 1)), x["at"]))
            return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(_let(placed, repeated), start, lambda done, at: F.struct(
            (at + RUN).alias("end"), (done["n"] + at + RUN - F.greatest(at, done["end"])).alias("n")),
            lambda done: done["n"])

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - RUN)
        runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(RUN))))
        return F.when(F.size(hashes) <= RUN, F.lit(0).cast("long")).otherwise(_let(
            runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long"))
            .otherwise(covered(r))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text has none of anything.

    Words are separated by ASCII white space and ``word_chars`` is their length. A line
    counts as repeated if it has a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words")))


def _ngrams(text: Column) -> Column:
    """Buckets of a text's words, signs and pairs of neighbours; equal neighbours share one."""
    parts = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}_]+|[^\s\p{L}\p{M}\p{N}_]+"), F.lit(0))
    return _let(F.transform(parts, lambda p: F.xxhash64(p)), lambda h: F.concat(
        F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")),
        F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda x, i: F.pmod(
            x.bitwiseXOR(F.get(h, i)), F.lit(BUCKETS)).cast("int"))))


def log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each bucket, how much likelier its n-grams are in trusted documents than in all.

    Trusted are all documents labelled as good. All documents count for the corpus. Without
    a trusted document all ratios are 0.
    """
    # 64 neighbouring ids share a row, one bit each. While these rows are few they go to the
    # texts; only beyond that do the texts move.
    shared_dir(docs.sparkSession)
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 AS int))")
    trusted = labels.where("quality = 1 and doc_id is not null").groupBy(
        F.expr("shiftright(doc_id, 6)").alias("_ids")).agg(F.bit_or(bit).alias("_trusted")).checkpoint()
    if trusted.count() <= SENT_ROWS:
        trusted = F.broadcast(trusted)
    marked = docs.select("doc_id", "text").join(trusted, F.expr("shiftright(doc_id, 6) = _ids"), "left")
    good = F.coalesce(F.col("_trusted").bitwiseAND(bit) != 0, F.lit(False))
    counts = (marked.select(good.cast("long").alias("good"), F.explode(_ngrams(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect())
    every, good = [1] * BUCKETS, [1] * BUCKETS
    for r in counts:
        every[r["bucket"]] += r["n"]
        good[r["bucket"]] += r["good"]
    if sum(good) == BUCKETS:
        return [0.0] * BUCKETS
    shift = log(sum(every) / sum(good))
    return [log(g / n) + shift for g, n in zip(good, every)]


def likelihood_ratio(text: Column, ratios: Sequence[float]) -> Column:
    """Mean log ratio of a text's n-grams; 0 for a text without any."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    return _let(_ngrams(F.coalesce(text, F.lit(""))), lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, b: total + F.get(table, b)) / F.greatest(F.size(grams), F.lit(1)))


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict for every row of ``docs``.

    ``base_failed`` marks fewer than 20 words or more than 30 % of words in repeated runs.
    ``kept`` needs a mean log-likelihood ratio of ``threshold`` or more besides. Null and
    empty texts fail; repeated rows are judged alike.
    """
    text = F.col("text")
    judged = docs.select("doc_id", text_counts(text).alias("c"),
                         likelihood_ratio(text, log_ratios(docs, labels)).alias("ratio"))
    failed = (F.col("c.n_words") < 20) | (100 * F.col("c.n_repeat_words") > 30 * F.col("c.n_words"))
    return judged.select("doc_id", "c.*", failed.alias("base_failed"),
                         (~failed & (F.col("ratio") >= threshold)).alias("kept"), "ratio")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the rules on every document."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
