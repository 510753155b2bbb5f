"""Exact and approximate order statistics per group, without gathering a group.

``nearest_rank`` returns exact nearest-rank percentiles (the value at position
``ceil(q * n)`` in ascending order) while keeping every step distributed, even
when one group holds a large share of all rows:

1. A mergeable quantile sketch (``percentile_approx``) per group brackets each
   target rank between two values ``lo`` and ``hi``; the sketch's rank error is
   at most ``n / accuracy``, so brackets at ``q -+ 2 / accuracy`` always contain it.
2. One pass counts the values below ``lo`` and keeps only the values inside the
   bracket, about ``4 n / accuracy`` of them per group and percentile.
3. Those few values are ranked, and the one whose overall position is
   ``ceil(q * n)`` is the answer.
"""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                       names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count ``n`` and sketch-based percentiles (actual values of the group)."""
    p = F.percentile_approx(F.col(value), list(qs), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
        .select(*keys, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])
    )


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                 names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``keys``; null values are ignored."""
    keys = list(keys)
    eps = 2.0 / accuracy
    lows = [max(q - eps, 0.0) for q in qs]
    highs = [min(q + eps, 1.0) for q in qs]
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))

    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_b"),
    )
    k = len(qs)
    stats = stats.select(
        *keys, "n",
        *[F.col("_b")[i].alias(f"_lo{i}") for i in range(k)],
        *[F.col("_b")[k + i].alias(f"_hi{i}") for i in range(k)],
        *[rank_of(q).alias(f"_r{i}") for i, q in enumerate(qs)],
    )
    # One row per group: small next to the data, so the planner may broadcast it.
    joined = data.join(stats, keys)

    below = joined.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)]
    )
    band = joined.select(
        *keys,
        F.explode(F.array(*[
            F.when((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")),
                   F.struct(F.lit(i).alias("q"), F.col("_v").alias("v")))
            for i in range(k)
        ])).alias("_e"),
    ).where(F.col("_e").isNotNull()).select(*keys, "_e.q", "_e.v")
    w = Window.partitionBy(*keys, "q").orderBy("v")
    band = band.withColumn("_pos", F.row_number().over(w))

    targets = stats.join(below, keys).select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("q"), (F.col(f"_r{i}") - F.col(f"_below{i}")).alias("pos"))
            for i in range(k)
        ])).alias("_t"),
    ).select(*keys, "n", "_t.q", "_t.pos")
    picked = targets.join(band, [*keys, "q"]).where(F.col("pos") == F.col("_pos"))
    return picked.groupBy(*keys, "n").pivot("q", list(range(k))).agg(F.first("v")).select(
        *keys, "n", *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )


def rank_of(q: float, n: str = "n"):
    """``ceil(q * n)`` in exact integer arithmetic (``q`` read as its decimal text)."""
    frac = Fraction(str(q))
    return F.expr(f"({n} * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
