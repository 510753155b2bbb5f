"""Find credentials in documents, by form and by randomness, and redact them.

Three patterns find credentials of a known form. Other long tokens are tested for randomness
in the encoding their characters suggest: is every symbol of the alphabet equally likely, do
the halves of the alphabet alternate as often as by chance, and is a symbol unrelated to the
one before it, and are digits, capitals and small letters as frequent as in the alphabet?
Machine-made strings give p-values all over the range from 0 to 1, while ordinary words, names
and paths pile up near 0. The lowest p-value that still counts as random is set for each length
and alphabet from simulated random strings and all different tokens of the corpus, so that few
of those reported are ordinary; short tokens, which look random more easily, get the stricter
limits.

Everything is a built-in column expression: rows never leave the JVM, and only hashes of
tokens move between tasks.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.arrays import let, running
from ingestkit.sources.tables import read_table

#: The look at three letters spares trying each of the words everywhere in a text.
ASSIGN = (r"(?=[PpSsTtAa][AaEeOoPp][SsCcKkIi])"
          r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Whether a text has a match of ``TOKEN`` (or ``HEX``), read once from its start over all shorter
#: runs. Java looks up single characters in a table, but compares with ranges one after the other.
_SIGNS = f"{ascii_letters}{digits}+/_-"
HAS_TOKEN = rf"\A(?:[{_SIGNS}]{{0,19}}+[^{_SIGNS}]++)*+[{_SIGNS}]{{20}}"
KINDS = ("assign", "access", "hex", "random")
REDACTED = "[REDACTED]"

#: Symbols of the encodings a token may have; the first that holds all its characters counts.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Tokens of up to so many characters share their limits.
LENGTH_CLASSES = (23, 27, 31, 39, 55, 79)
#: Highest expected share of ordinary strings among the random ones reported.
FALSE_SHARE = 0.05
#: Random strings made for each alphabet and length class, to learn how their p-values spread.
SIMULATED = 1000
#: Random strings with p-values below 1 / STEPS are given up.
STEPS = 200
#: Ordinary strings rarely reach this step; random ones mostly do.
CLEAR = 50
#: Highest share of ordinary strings expected to reach it (names in source code: 0.0006).
ORDINARY_SHARE = 0.002
_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (in code points, end exclusive) and ``group`` of every match, in order."""
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def place(sizes: Column) -> Column:
        ends = running(F.zip_with(F.slice(gaps, 1, F.size(sizes)), sizes, lambda gap, size: gap + size),
                       lambda before, x: before + x)
        found = F.arrays_zip(ends.alias("end"), sizes.alias("size"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
        return F.transform(found, lambda m: F.struct(
            (m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    return let(sizes, place)


def _known(text: Column, has_token: Column) -> Column:
    """Spans of the three patterns, sorted by start and kind."""
    def spans(kind: int, pattern: str, least: int, group: int = 0, possible: Column | bool = True) -> Column:
        long = F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        found = F.transform(long, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        return F.when(F.lit(possible) & text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))

    return F.array_sort(F.concat(
        spans(0, ASSIGN, 8, 2), spans(1, ACCESS, 16), spans(2, HEX, 32, possible=has_token)))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (error below 1e-7)."""
    def tail(x: Column) -> Column:
        t = 1 / (1 + 0.3275911 * F.abs(x))
        series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (
            -1.453152027 + t * 1.061405429))))
        above = 0.5 * series * F.exp(-x * x)
        return F.when(x < 0, 1 - above).otherwise(above)

    return let(z / F.lit(2 ** 0.5), tail)


def _excess(chi: Column, df: Column) -> Column:
    """A chi-squared value as a standard normal one: its cube root is close to normal."""
    return (F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))


def _group_excess(value: Column, symbols: Column) -> Column:
    """How far digits, capitals, small letters and signs are from their shares of the alphabet.

    Names are mostly of one kind, which shows in far shorter strings than the single symbols do.
    """
    count = lambda text, kind: F.length(F.regexp_replace(text, f"[^{kind}]", "")).cast("double")
    chi, groups = F.lit(0.0), F.lit(0.0)
    for kind in ("0-9", "A-Z", "a-z", "+/"):
        expected = count(symbols, kind) * F.length(value) / F.length(symbols)
        chi += F.when(expected > 0, F.pow(count(value, kind) - expected, F.lit(2)) / expected).otherwise(0.0)
        groups += (expected > 0).cast("double")
    return _excess(chi, groups - 1)


def _p_random(symbols: Column, size: Column, groups: Column) -> Column:
    """About how likely a random string deviates as far as these symbols (0 to ``size`` - 1) do.

    ``groups`` is the deviation of the kinds of symbols, as a standard normal value.
    """
    n = F.size(symbols).cast("double")
    zero, none = F.lit(0.0), F.lit(-1.0)
    repeats = F.aggregate(
        F.array_sort(symbols),
        F.struct(none.alias("last"), zero.alias("run"), zero.alias("squares")),
        lambda a, x: let(F.when(x == a["last"], a["run"] + 1).otherwise(F.lit(1.0)), lambda run: F.struct(
            x.cast("double").alias("last"), run.alias("run"), (a["squares"] + 2 * run - 1).alias("squares"))),
        lambda a: a["squares"])
    half = lambda x: x >= size / 2
    order = F.aggregate(
        symbols,
        F.struct(none.alias("last"), zero.alias("first"), zero.alias("high"), zero.alias("turns"),
                 zero.alias("sum"), zero.alias("squares"), zero.alias("products")),
        lambda a, x: F.struct(
            x.cast("double").alias("last"),
            F.when(a["last"] < 0, x.cast("double")).otherwise(a["first"]).alias("first"),
            (a["high"] + half(x).cast("double")).alias("high"),
            (a["turns"] + ((a["last"] >= 0) & (half(x) != half(a["last"]))).cast("double")).alias("turns"),
            (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
            (a["products"] + F.when(a["last"] < 0, 0.0).otherwise(a["last"] * x)).alias("products")))

    def combine(s: Column) -> Column:
        df, n = size - 1, s["n"]
        chi = size * s["repeats"] / n - n
        both = 2 * s["o"]["high"] * (n - s["o"]["high"])
        runs = F.when(both == 0, F.lit(9.0)).otherwise(
            F.abs(s["o"]["turns"] - both / n)
            / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.01))))
        mean = s["o"]["sum"] / n
        spread = s["o"]["squares"] - n * mean * mean
        lagged = (s["o"]["products"] - mean * (2 * s["o"]["sum"] - s["o"]["first"] - s["o"]["last"])
                  + (n - 1) * mean * mean)
        serial = F.when(spread <= 0, F.lit(9.0)).otherwise(
            F.abs(lagged / F.greatest(spread, F.lit(1e-9)) + 1 / n) * F.sqrt(n))
        least = F.least(_upper_tail(_excess(chi, df)), _upper_tail(groups),
                        2 * _upper_tail(runs), 2 * _upper_tail(serial))
        return 1 - F.pow(1 - least, F.lit(4))

    return let(F.struct(n.alias("n"), repeats.alias("repeats"), order.alias("o")), combine)


def _tested(text: Column, has_token: Column) -> Column:
    """Tokens that no pattern has a name for, with their class and p-value in ``STEPS`` steps."""
    def test(token: Column) -> Column:
        # URL-safe base64 has other signs for two of its symbols.
        value = F.translate(token["value"], "-_", "+/")
        alphabet = F.lit(len(ALPHABETS) - 1)
        for i, symbols in reversed(list(enumerate(ALPHABETS.values()))):
            alphabet = F.when(value.rlike(f"^[{symbols}]+$"), F.lit(i)).otherwise(alphabet)
        length = F.lit(len(LENGTH_CLASSES))
        for i, most in reversed(list(enumerate(LENGTH_CLASSES))):
            length = F.when(F.length(value) <= most, F.lit(i)).otherwise(length)
        bound = F.struct(alphabet.alias("alphabet"), F.element_at(
            F.array(*map(F.lit, ALPHABETS.values())), alphabet + 1).alias("symbols"))

        def classify(a: Column) -> Column:
            places = F.transform(F.split(value, ""), lambda c: F.instr(a["symbols"], c) - 1)
            p = _p_random(places, F.length(a["symbols"]).cast("double"), _group_excess(value, a["symbols"]))
            return F.struct(
                token["start"].alias("start"), token["end"].alias("end"),
                (a["alphabet"] * (len(LENGTH_CLASSES) + 1) + length).alias("class"),
                F.floor(p * STEPS).cast("int").alias("step"), F.xxhash64(token["value"]).alias("hash"))

        return let(bound, classify)

    # Numbers alone are quantities and identifiers, not secrets.
    mixed = F.filter(_matches(text, TOKEN), lambda m: m["value"].rlike("[A-Za-z]"))
    return F.when(has_token, F.transform(mixed, test)).otherwise(
        F.array().cast("array<struct<start: int, end: int, class: int, step: int, hash: bigint>>"))


def _by_step(texts: DataFrame) -> dict[int, list[int]]:
    """For each class, how many different tokens have a p-value of each step or a higher one."""
    text = F.col("text")
    tokens = texts.select(F.explode(_tested(text, text.rlike(HAS_TOKEN))).alias("t")).select(
        "t.class", "t.step", "t.hash").distinct()
    counts = defaultdict(lambda: [0] * (STEPS + 1))
    for r in tokens.groupBy("class", "step").count().collect():
        counts[r["class"]][min(STEPS, r["step"])] += r["count"]
    return {kind: list(accumulate(reversed(steps)))[::-1] for kind, steps in counts.items()}


def random_strings(spark: SparkSession) -> DataFrame:
    """``SIMULATED`` random strings as ``text`` for every alphabet and length class, always the same."""
    lengths = [20, *(most + 1 for most in LENGTH_CLASSES), 2 * LENGTH_CLASSES[-1]]
    kinds = [(symbols, least, after - least) for symbols in ALPHABETS.values()
             for least, after in zip(lengths, lengths[1:])]
    kind = F.element_at(F.array(*(F.struct(*map(F.lit, k)) for k in kinds)),
                        (F.col("id") % len(kinds) + 1).cast("int"))
    draws = spark.range(SIMULATED * len(kinds)).select("id", kind.alias("k")).select("id", "k.*").toDF(
        "id", "symbols", "least", "lengths")
    length = F.col("least") + F.pmod(F.xxhash64("id"), "lengths").cast("int")
    return draws.select(F.array_join(F.transform(F.sequence(F.lit(1), length), lambda i: F.substring(
        F.col("symbols"), F.pmod(F.xxhash64("id", i), F.length("symbols")).cast("int") + 1, F.lit(1))), "").alias("text"))


def randomness_limits(docs: DataFrame) -> dict[int, int]:
    """For the classes of tokens with random ones, the lowest step of the p-value that counts as random.

    Simulated strings tell which share of random ones reaches each step. The tokens from step
    ``CLEAR`` on then tell how many random ones there are in all, and how many of those above
    a limit are not. A limit is the lowest at which these, and the ordinary tokens that get
    so far by chance (``ORDINARY_SHARE``), are at most ``FALSE_SHARE`` of the tokens
    reported. A class where no limit is good enough has none, and nothing of it is reported.
    A token counts once however often it occurs, as copies of one string say nothing about
    the others. The counts by class and step that reach the driver number a few thousand at
    most, whatever the corpus holds.
    """
    found, limits = _by_step(docs), {}
    simulated = _by_step(random_strings(docs.sparkSession)) if found else {}
    for kind, reported in found.items():
        expected = simulated.get(kind)
        if not expected or not expected[CLEAR]:
            continue
        share = [n / expected[0] for n in expected]
        random = min(reported[0], reported[CLEAR] / share[CLEAR])
        by_chance = ORDINARY_SHARE * reported[0]
        for step in range(1, CLEAR + 1):
            if max(by_chance, reported[step] - random * share[step]) <= FALSE_SHARE * reported[step]:
                if reported[step]:
                    limits[kind] = step
                break
    return limits


def _apart(tokens: Column, known: Column) -> Column:
    """Spans of the ``tokens`` that overlap no ``known`` one."""
    # Behind all known spans that start before a token's end, the furthest end tells.
    places = F.array_sort(F.concat(
        F.transform(tokens, lambda t: F.struct(
            t["end"].alias("at"), F.lit(0).alias("known"), t["start"].alias("start"), F.lit(0).alias("reach"))),
        F.transform(known, lambda k: F.struct(
            k["start"].alias("at"), F.lit(1).alias("known"), k["start"].alias("start"), k["end"].alias("reach")))))

    def select(p: Column) -> Column:
        reach = running(F.transform(p, lambda x: x["reach"]), F.greatest)
        free = F.filter(F.arrays_zip(p.alias("p"), reach.alias("reach")), lambda x: (
            x["p"]["known"] == 0) & (x["reach"] <= x["p"]["start"]))
        return F.transform(free, lambda x: F.struct(
            x["p"]["start"].alias("start"), F.lit(3).alias("kind"), x["p"]["at"].alias("end")))

    return F.when(F.size(tokens) > 0, let(places, select)).otherwise(F.array().cast(_SPANS))


def secret_spans(text: Column, limits: dict[int, int]) -> Column:
    """Struct of ``known`` spans and ``all`` spans, each sorted by start and then kind.

    A span has ``start``, ``kind`` (position in ``KINDS``) and ``end``, in code points with
    the end exclusive. Random tokens that overlap a known span aren't reported again. A null
    text counts as empty and has no spans. Rows that repeat a text get the same spans, and the
    time grows with a text's length and matches, so very long texts need no cutting.
    """
    text = F.coalesce(text, F.lit(""))

    def random(token: Column) -> Column:
        accepted = F.lit(False)
        for kind, step in sorted(limits.items()):
            accepted = accepted | ((token["class"] == kind) & (token["step"] >= step))
        return accepted

    def combine(s: Column) -> Column:
        new = _apart(F.filter(s["tested"], random), s["known"])
        return F.struct(s["known"].alias("known"), F.array_sort(F.concat(s["known"], new)).alias("all"))

    found = let(text.rlike(HAS_TOKEN), lambda has_token: F.struct(
        _known(text, has_token).alias("known"), _tested(text, has_token).alias("tested")))
    return let(found, combine)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars`` to match if it exists.

    Spans that overlap become one. All rows and columns stay; rows without a secret, and null
    texts, are unchanged.
    """
    text, spans = F.col("text"), secret_spans(F.col("text"), randomness_limits(docs))["all"]

    def rebuild(found: Column) -> Column:
        # Cutting from blocks spares walking through the whole text for every piece.
        blocks = F.regexp_extract_all(text, F.lit("(?s).{1,1024}"), F.lit(0))
        parts = F.struct(blocks.alias("blocks"), running(
            F.transform(found, lambda s: s["end"]), F.greatest).alias("reach"))

        def join(p: Column) -> Column:
            ends = F.concat(F.transform(found, lambda s: s["start"]), F.array(F.length(text)))
            pieces = F.filter(F.transform(ends, lambda end, i: F.struct(
                F.coalesce(F.get(p["reach"], i - 1), F.lit(0)).alias("start"), end.alias("end"))),
                lambda x: x["start"] <= x["end"])
            return F.array_join(F.transform(pieces, lambda x: F.substring(
                F.array_join(F.slice(p["blocks"], F.shiftright(x["start"], 10) + 1, F.shiftright(
                    x["end"], 10) - F.shiftright(x["start"], 10) + 1), ""),
                x["start"] % 1024 + 1, x["end"] - x["start"])), REDACTED)

        return F.when(F.size(found) == 0, text).otherwise(let(parts, join))

    out = docs.withColumn("text", let(spans, rebuild))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.length("text").cast(kind))
    return out


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (see ``secret_spans``) for every row of ``docs``."""
    return docs.select("doc_id", secret_spans(F.col("text"), randomness_limits(docs)).alias("found"))


def secrets_report(found: DataFrame) -> DataFrame:
    """Number of secrets of each known form, and all spans, for every document."""
    known = F.col("found")["known"]
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")["all"]).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in the folder's table."""
    return secrets_report(find_secrets(read_table(spark, folder, "documents")))
