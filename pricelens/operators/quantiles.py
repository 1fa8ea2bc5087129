"""Exact box-plot statistics from value histograms.

Box plots read quantiles at the 1-based position ``n * p + 0.5`` (Hyndman and
Fan type 5), clamped to ``[1, n]``, interpolating between neighbours.  Instead
of sorting every value, each group is reduced to a histogram of (value, count)
-- its size is bounded by the number of distinct values, not by the rows -- and
a running count over that histogram locates any rank.  Values must be exact
integers (callers scale decimals first), so every position and interpolation is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.measures import int_div, round_ratio

# quantile p expressed as (numerator, denominator): position = n*num/den + 1/2
BOX_QUANTILES = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}


def histogram_ranks(values: DataFrame, group: list[str], value: str,
                    weight: str | None = None) -> DataFrame:
    """(group..., value, cnt, first_rank, last_rank, n) per distinct value.

    Each row counts once, or ``weight`` times when a weight column is given.
    """
    cnt = F.sum(weight) if weight else F.count(F.lit(1))
    hist = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        cnt.alias("cnt"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    return hist.select(
        *group, value, "cnt",
        (F.sum("cnt").over(running) - F.col("cnt") + 1).alias("first_rank"),
        F.sum("cnt").over(running).alias("last_rank"),
        F.sum("cnt").over(whole).alias("n"),
    )


def _value_at(rank: Column, value: str) -> Column:
    hit = (F.col("first_rank") <= rank) & (rank <= F.col("last_rank"))
    return F.min(F.when(hit, F.col(value)))


def type5_quantiles(ranked: DataFrame, group: list[str], value: str,
                    quantiles=BOX_QUANTILES) -> DataFrame:
    """Per group: n and each named type-5 quantile, as doubles in value units.

    ``ranked`` is the output of ``histogram_ranks``.
    """
    n = F.col("n")
    aggs = [F.first("n").alias("n")]
    picks = {}
    for name, (num, den) in quantiles.items():
        twice_den = 2 * den
        pos_scaled = n * (2 * num) + den          # position * 2*den
        low = int_div(pos_scaled, F.lit(twice_den))
        frac_num = pos_scaled - low * twice_den   # remainder, over 2*den
        low_c = F.when(low < 1, F.lit(1)).when(low >= n, n).otherwise(low)
        frac_c = F.when((low < 1) | (low >= n), F.lit(0)).otherwise(frac_num)
        high_c = F.when(low_c + 1 > n, n).otherwise(low_c + 1)
        aggs += [_value_at(low_c, value).alias(f"_{name}_lo"),
                 _value_at(high_c, value).alias(f"_{name}_hi"),
                 F.max(frac_c).alias(f"_{name}_frac")]
        picks[name] = (F.col(f"_{name}_lo")
                       + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
                       * F.col(f"_{name}_frac") / F.lit(float(twice_den)))
    out = ranked.groupBy(*group).agg(*aggs)
    return out.select(*group, "n", *[c.cast("double").alias(k) for k, c in picks.items()])


def box_statistics(values: DataFrame, group: list[str], value: str,
                   scale: int = 0) -> DataFrame:
    """n, q1, median, q3, whiskers and outlier count per group.

    ``value`` holds integers equal to the real value times 10**scale.
    Whiskers are the furthest values inside 1.5 inter-quartile ranges of the
    box; values beyond the fences are outliers (repeats each count).
    """
    ranked = histogram_ranks(values, group, value)
    quart = type5_quantiles(ranked, group, value)
    fences = quart.select(
        *group, "n", "q1", "median", "q3",
        (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("_lf"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("_uf"),
    )
    v = F.col(value)
    joined = ranked.select(*group, value, "cnt").join(fences, group)
    unit = float(10 ** scale)
    stats = joined.groupBy(*group).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("_uw"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    return stats.select(
        *group, F.col("n").cast("long").alias("n"),
        (F.col("q1") / unit).alias("q1"), (F.col("median") / unit).alias("median"),
        (F.col("q3") / unit).alias("q3"),
        (F.col("_lw").cast("double") / unit).alias("lower_whisker"),
        (F.col("_uw").cast("double") / unit).alias("upper_whisker"),
        F.col("outliers").cast("long").alias("outliers"),
    )


def median_table(df: DataFrame, group: list[str], value: str, scale: int, decimals: int,
                 alias: str) -> DataFrame:
    """Exact interpolated median of ``value`` per group, rounded half away.

    Computed from the (group, value) histogram, so it can sit beside distinct
    counts without carrying per-value buffers through their extra grouping
    level.  ``value`` has at most ``scale`` decimals.
    """
    vals = df.select(*group, F.round(F.col(value) * F.lit(10 ** scale)).cast("long").alias("_v"))
    ranked = histogram_ranks(vals, group, "_v")
    med = type5_quantiles(ranked, group, "_v", {"_m": (1, 2)})
    twice = F.round(F.col("_m") * 2).cast("long")
    units = round_ratio(twice, F.lit(2 * 10 ** (scale - decimals)))
    return med.select(*group, (units.cast("double") / F.lit(float(10 ** decimals))).alias(alias))


def join_on_groups(left: DataFrame, right: DataFrame, group: list[str]) -> DataFrame:
    """Left join two per-group results on their (possibly null) group keys."""
    if not group:
        one = right.agg(*[F.max(c).alias(c) for c in right.columns])
        return left.crossJoin(one)
    renamed = right.select(*[F.col(g).alias(f"_r_{g}") for g in group],
                           *[c for c in right.columns if c not in group])
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"_r_{g}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{g}" for g in group])


def median_by_bins(values: DataFrame, group: list[str], value: str, alias: str, width: float = 1.0) -> DataFrame:
    """Exact median of the non-null doubles in ``value`` per group, for few groups with very many values.

    Counts in bins of ``width`` tell which bin holds the middle ranks, and only
    the values of that bin are put in order.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    placed = counted.withColumn("_bin", F.floor(F.col(value) / width))
    bins = placed.groupBy(*group, "_bin").agg(F.sum("_cnt").alias("_in_bin"))
    upto = Window.partitionBy(*group).orderBy("_bin")
    low, high = int_div(F.col("_n") + 1, F.lit(2)), int_div(F.col("_n"), F.lit(2)) + 1
    middle = bins.select(
        *group, "_bin", "_in_bin", (F.sum("_in_bin").over(upto) - F.col("_in_bin")).alias("_below"),
        F.sum("_in_bin").over(Window.partitionBy(*group)).alias("_n"),
    ).where((F.col("_below") < high) & (F.col("_below") + F.col("_in_bin") >= low))
    last = F.col("_below") + F.sum("_cnt").over(Window.partitionBy(*group, "_bin").orderBy(value))
    ranked = join_on_groups(middle, placed, [*group, "_bin"]).withColumn("_last", last)
    hit = ranked.where((F.col("_last") >= low) & (F.col("_last") - F.col("_cnt") < high))
    return hit.groupBy(*group).agg(((F.min(value) + F.max(value)) / 2).alias(alias))
