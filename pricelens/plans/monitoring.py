"""Fast monitoring views of the raw feed and the products table.

These trade exactness for one cheap pass where an exact answer would need a
shuffle of every distinct value: HyperLogLog++ sketches for distinct products,
Greenwald-Khanna summaries for percentiles.  Heavy-hitter brands are counted
exactly: partial aggregation already reduces each task to one row per brand,
which is smaller than any sketch that meets the same error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import try_day

# relative standard deviation of the distinct-count sketch: 0.5% keeps every
# estimate well inside a 3% error band
DISTINCT_RSD = 0.005
# accuracy of the percentile summaries: rank error at most n / accuracy
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.10, 0.25, 0.50, 0.75, 0.90]


def approx_daily_distinct_products(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct products per day and order over raw lines."""
    day = try_day("snapshot_date")
    return (lines.groupBy(day.alias("snapshot_date"), "source_sort").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    ).orderBy("snapshot_date", "source_sort"))


def approx_discount_quantiles(products: DataFrame,
                              accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate discount percentiles per listing order, exact count and range."""
    d = F.col("discount_pct")
    q = F.percentile_approx(d, QUANTILES, accuracy)
    per = (products.where(d.isNotNull()).groupBy("source_sort").agg(
        F.count(F.lit(1)).alias("n"), F.min(d).alias("min_value"),
        q.alias("_q"), F.max(d).alias("max_value")))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return (per.select("source_sort", "n", "min_value",
                       *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                       "max_value")
            .orderBy("source_sort"))


def approx_brand_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Brands holding at least ``min_share`` of raw lines, with their line counts."""
    counts = lines.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))  # a single row, from the same pass
    return (counts.crossJoin(total)
            .where(F.col("_rows") >= F.col("_total") * F.lit(min_share))
            .select("brand", F.col("_rows").cast("double").alias("est_rows"),
                    (F.col("_rows") / F.col("_total")).alias("est_share"))
            .orderBy(F.col("est_rows").desc(), "brand"))
