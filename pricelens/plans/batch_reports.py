"""The nine batch analyses over the products table.

Each report is a function ``report(products, **parameters) -> DataFrame``; the
defaults are the thresholds the analysis was designed with.  Means weight every
snapshot row equally and are exact before rounding (see
``pricelens.functions.measures``).  All groupings aggregate map-side first; the
few windows run over already-aggregated rows (a handful per listing order), never
over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.bands import (
    COHORTS, band_inclusive, band_left_closed, cohort_label,
)
from pricelens.functions.measures import (
    DISCOUNT_SCALE, RATING_SCALE, discount_mean, mean_rounded, median_rounded,
    percent_of, range_rounded, rated_mean, round_half_even, round_sum_ratio,
    scaled,
)
from pricelens.operators.quantiles import join_on_groups, median_table
from pricelens.operators.rollup import product_rollup
from pricelens.schema import ORGANIC_SORTS


def discount_distribution(products: DataFrame) -> DataFrame:
    """Products per discount band of each row, and the band's share of rows.

    Ordered by the lowest discount in the band, the null band first.
    """
    banded = products.select("product_id", "discount_pct",
                             band_inclusive("discount_pct").alias("discount_bucket"))
    per_band = banded.groupBy("discount_bucket").agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.count(F.lit(1)).alias("band_rows"),
        F.min("discount_pct").alias("_low"),
    )
    # at most five rows remain, so the total is a window over a tiny input
    total = F.sum("band_rows").over(Window.partitionBy())
    return (per_band
            .withColumn("pct_of_catalog", percent_of(F.col("band_rows"), total))
            .orderBy(F.col("_low").asc_nulls_first(), F.col("discount_bucket").asc_nulls_first())
            .select("discount_bucket", "unique_products", "pct_of_catalog"))


def sort_mode_comparison(products: DataFrame) -> DataFrame:
    """The listing orders side by side on discount, rating, reviews and price."""
    main = products.groupBy("source_sort").agg(
        F.count_distinct("product_id").alias("unique_products"),
        discount_mean().alias("avg_discount_pct"),
        rated_mean(decimals=2).alias("avg_rating"),
        mean_rounded("rating_count", 0).alias("avg_rating_count"),
        mean_rounded("mrp", 0).alias("avg_mrp"),
        mean_rounded("price", 0).alias("avg_price"),
    )
    med = median_table(products, ["source_sort"], "discount_pct", DISCOUNT_SCALE, 1,
                       "median_discount_pct")
    return (join_on_groups(main, med, ["source_sort"])
            .select("source_sort", "unique_products", "avg_discount_pct", "median_discount_pct",
                    "avg_rating", "avg_rating_count", "avg_mrp", "avg_price")
            .orderBy(F.col("avg_discount_pct").desc_nulls_last(), F.col("source_sort").asc_nulls_last()))


def organic_brands(products: DataFrame, organic=ORGANIC_SORTS) -> DataFrame:
    """Distinct brands of rows listed in an organic order (null included)."""
    return (products.where(F.col("source_sort").isin(list(organic)))
            .select("brand").distinct())


def brands_not_in(per_brand: DataFrame, excluded: DataFrame) -> DataFrame:
    """Rows of a brand-keyed frame whose brand is NOT IN ``excluded``.

    SQL semantics: a null among the excluded brands removes every row, and a
    null brand passes only when nothing is excluded.  The membership test is an
    equi anti join; the two null rules read one summary row of ``excluded``.
    """
    name = "_excluded_brand"
    excl = excluded.select(F.col("brand").alias(name))
    summary = excl.agg(
        F.count(F.lit(1)).alias("_excluded_rows"),
        F.count_if(F.col(name).isNull()).alias("_excluded_nulls"),
    )
    kept = per_brand.join(excl, F.col("brand") == F.col(name), "left_anti")
    return (kept.crossJoin(summary)
            .where((F.col("_excluded_nulls") == 0)
                   & (F.col("brand").isNotNull() | (F.col("_excluded_rows") == 0)))
            .drop("_excluded_rows", "_excluded_nulls"))


def discount_only_brands(products: DataFrame, organic=ORGANIC_SORTS,
                         min_products: int = 3) -> DataFrame:
    """Brands never listed in an organic order, with at least ``min_products``.

    The exclusion depends on the brand only, so brands are aggregated first
    (map-side, skew-safe) and the anti join runs on one row per brand.
    """
    per_brand = products.groupBy("brand").agg(
        F.count_distinct("product_id").alias("unique_products"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        mean_rounded("rating_count", 0).alias("avg_rating_count"),
    ).where(F.col("unique_products") >= min_products)
    return (brands_not_in(per_brand, organic_brands(products, organic))
            .orderBy(F.col("avg_discount").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def sell_through_by_band(products: DataFrame) -> DataFrame:
    """Share of products whose stock fell, per band of the product's mean discount.

    Per product: first/last/peak stock along its history, right-closed band of
    its mean discount.  Rates are rounded ties-to-even to 3 decimals, percents
    from those to 1 decimal.
    """
    per_product = product_rollup(products).where(F.col("discount_bucket").isNotNull())
    rate = scaled("depletion_rate", 9)
    bands = per_product.groupBy("discount_bucket").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("sold_anything").alias("_sold"),
        (F.sum(rate).cast("double") / F.count(rate) / F.lit(1e9)).alias("_rate"),
        F.median("first_inventory").alias("_median_first"),
        F.avg(F.col("restock_flag").cast("int")).alias("_restock"),
        F.min("avg_discount").alias("_low"),
    )
    return (bands.orderBy("_low").select(
        "discount_bucket", "products",
        round_half_even(round_half_even("_sold", 3) * 100, 1).alias("sell_through_%"),
        round_half_even("_rate", 3).alias("avg_depletion_rate"),
        round_half_even("_median_first", 3).alias("median_first_inventory"),
        round_half_even(round_half_even("_restock", 3) * 100, 1).alias("restock_%"),
    ))


def continuity_cohorts(products: DataFrame, cohorts=COHORTS) -> DataFrame:
    """Snapshot rows grouped by how many distinct days their product was listed.

    Every measure is a sum or count, so rows are first reduced to one row of
    partial sums per product (the only large shuffle, on product_id); the
    cohorts then add those up.  A product lies in exactly one cohort, so the
    distinct product count is a plain count.  Day counts outside every cohort
    form the null group, listed last.
    """
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    rated = scaled(F.when(F.col("rating") > 0, F.col("rating")), RATING_SCALE)
    per_product = products.groupBy("product_id").agg(
        F.count_distinct("snapshot_date").alias("days_present"),
        F.sum(disc).alias("disc_sum"), F.count(disc).alias("disc_n"),
        F.sum(rated).alias("rating_sum"), F.count(rated).alias("rating_n"),
        F.sum("rating_count").alias("reviews_sum"), F.count("rating_count").alias("reviews_n"),
    ).withColumn("continuity_cohort", cohort_label("days_present", cohorts))
    return (per_product.groupBy("continuity_cohort").agg(
        F.count(F.lit(1)).alias("unique_products"),
        round_sum_ratio(F.sum("disc_sum"), F.sum("disc_n"), DISCOUNT_SCALE, 1).alias("avg_discount_pct"),
        round_sum_ratio(F.sum("rating_sum"), F.sum("rating_n"), RATING_SCALE, 3).alias("avg_rating"),
        round_sum_ratio(F.sum("reviews_sum"), F.sum("reviews_n"), 0, 0).alias("avg_rating_count"),
        F.min("days_present").alias("_fewest"),
    ).orderBy(F.col("continuity_cohort").isNull(), "_fewest")
        .drop("_fewest"))


def brand_price_volatility(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Brands whose prices never move: distinct prices and spreads per brand."""
    return (products.groupBy("brand").agg(
        F.count_distinct("product_id").alias("products_tracked"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        F.count_distinct("price").alias("unique_prices_seen"),
        range_rounded("discount_pct", 1, DISCOUNT_SCALE).alias("discount_range"),
        (F.max("price") - F.min("price")).alias("price_range_abs"),
    ).where(F.col("products_tracked") >= min_products)
        .orderBy(F.col("avg_discount").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def stable_vs_transient(products: DataFrame) -> DataFrame:
    """Ratings of long- vs briefly-listed rated products by mean-discount band.

    Unrated rows are removed first, so days and mean discount count rated
    rows only.  The product figures are windows partitioned by product (a
    product has at most a few rows per day), so rows need one shuffle.  Bands
    use the left-closed rule (a null mean is ``75%+``).
    """
    rated = products.where(F.col("rating") > 0).select(
        "product_id", "snapshot_date", "discount_pct", "rating")
    w = Window.partitionBy("product_id")
    s = scaled("discount_pct", DISCOUNT_SCALE)
    labelled = rated.select(
        "product_id", "rating",
        cohort_label(F.size(F.collect_set("snapshot_date").over(w)),
                     [COHORTS[0], COHORTS[3]]).alias("cohort"),
        band_left_closed(F.sum(s).over(w).cast("double")
                         / (F.count(s).over(w) * F.lit(10 ** DISCOUNT_SCALE))).alias("disc_bucket"),
    ).where(F.col("cohort").isNotNull())
    keys = ["disc_bucket", "cohort"]
    main = labelled.groupBy(*keys).agg(
        F.count_distinct("product_id").alias("unique_products"),
        mean_rounded("rating", 3, RATING_SCALE).alias("avg_rating"))
    med = median_table(labelled, keys, "rating", RATING_SCALE, 3, "median_rating")
    return (join_on_groups(main, med, keys)
            .orderBy(F.col("disc_bucket").cast("binary"), F.col("cohort").cast("binary")))


def top_brands_by_sort(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with most products in each listing order.

    Ranked by products descending, then brand ascending (null last); ties never
    extend the list.  The ranking window runs over per-brand aggregates.
    """
    per_brand = products.groupBy("source_sort", "brand").agg(
        F.count_distinct("product_id").alias("unique_products"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        mean_rounded("rating_count", 0).alias("avg_rating_count"),
    )
    w = Window.partitionBy("source_sort").orderBy(
        F.col("unique_products").desc(), F.col("brand").asc_nulls_last())
    return (per_brand.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k)
            .orderBy(F.col("source_sort").asc_nulls_last(), "_rank")
            .drop("_rank"))


def daily_trend(products: DataFrame) -> DataFrame:
    """Day-by-day trend per listing order; missing days are not filled."""
    return (products.groupBy("snapshot_date", "source_sort").agg(
        F.count_distinct("product_id").alias("products_listed"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=3).alias("avg_rating"),
        mean_rounded("inventory", 0).alias("avg_inventory"),
    ).orderBy("snapshot_date", "source_sort"))


BATCH_REPORTS = {
    "discount_distribution": discount_distribution,
    "sort_mode_comparison": sort_mode_comparison,
    "discount_only_brands": discount_only_brands,
    "sell_through_by_band": sell_through_by_band,
    "continuity_cohorts": continuity_cohorts,
    "brand_price_volatility": brand_price_volatility,
    "stable_vs_transient": stable_vs_transient,
    "top_brands_by_sort": top_brands_by_sort,
    "daily_trend": daily_trend,
}
