"""Datasets behind the pricing dashboard.

Each function returns a small DataFrame the dashboard draws from.  Brand
parameters are bound as values (``F.lit``), never spliced into query text, so
quotes and wildcard characters in a brand name are plain characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.bands import EN_DASH, band_inclusive, band_left_closed
from pricelens.functions.measures import (
    DISCOUNT_SCALE, discount_mean, flag_percent, mean_rounded, median_rounded,
    range_rounded, rated_mean, scaled,
)
from pricelens.operators.quantiles import box_statistics, join_on_groups, median_table
from pricelens.operators.rollup import product_stock_path

DEFAULT_BRAND = "Vellmora"


def catalog_summary(products: DataFrame) -> DataFrame:
    """One row of headline figures, even for an empty table."""
    main = products.agg(
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("brand").alias("total_brands"),
        F.count_distinct("snapshot_date").alias("days_tracked"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
    )
    med = median_table(products, [], "discount_pct", DISCOUNT_SCALE, 1, "median_discount")
    return join_on_groups(main, med, []).select(
        "total_products", "total_brands", "days_tracked", "avg_discount", "median_discount",
        "avg_rating")


def discount_band_products(products: DataFrame) -> DataFrame:
    """Distinct products per discount band of their rows (en-dash labels)."""
    banded = products.select("product_id", "discount_pct",
                             band_inclusive("discount_pct", EN_DASH).alias("discount_bucket"))
    return (banded.groupBy("discount_bucket").agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.min("discount_pct").alias("_low"))
        .orderBy(F.col("_low").asc_nulls_last(), F.col("discount_bucket").asc_nulls_last())
        .drop("_low"))


def discount_box_stats(products: DataFrame) -> DataFrame:
    """Box-plot statistics of row discounts per listing order."""
    values = products.select("source_sort",
                             scaled("discount_pct", DISCOUNT_SCALE).alias("_disc"))
    return (box_statistics(values, ["source_sort"], "_disc", DISCOUNT_SCALE)
            .orderBy("source_sort"))


def sort_mode_summary(products: DataFrame) -> DataFrame:
    """Products, discount, rating and reviews per listing order."""
    return (products.groupBy(F.col("source_sort").alias("sort_mode")).agg(
        F.count_distinct("product_id").alias("products"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        mean_rounded("rating_count", 0).alias("avg_reviews"),
    ).orderBy(F.col("avg_discount").desc_nulls_first(), F.col("sort_mode").asc_nulls_last()))


def sell_through_summary(products: DataFrame) -> DataFrame:
    """Share of products whose stock fell or was restocked, per mean-discount band.

    First and last readings keep nulls (a null reading means no sale and no
    restock); bands are left-closed with en-dash labels, so a product without
    any discount lands in ``75%+``.
    """
    per_product = product_stock_path(products).withColumn(
        "discount_bucket", band_left_closed("avg_discount", EN_DASH))
    return (per_product.groupBy("discount_bucket").agg(
        F.count(F.lit(1)).alias("products"),
        flag_percent(F.col("sold_anything")).alias("sell_through_pct"),
        flag_percent(F.col("restocked")).alias("restock_pct"),
        median_rounded("first_inventory", 0).alias("median_start_inventory"),
        F.min("avg_discount").alias("_low"),
    ).orderBy(F.col("_low").asc_nulls_last(), "discount_bucket").drop("_low"))


def brand_discount_vs_rating(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Rated brands with enough products: mean discount against rating."""
    return (products.groupBy("brand").agg(
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        mean_rounded("rating_count", 0).alias("avg_reviews"),
        F.count_distinct("product_id").alias("product_count"),
    ).where((F.col("product_count") >= min_products) & F.col("avg_rating").isNotNull())
        .orderBy(F.col("avg_discount").desc_nulls_first(), F.col("brand").asc_nulls_last()))


def list_price_detector(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Evidence of permanent discounts: distinct prices and discount spread per brand."""
    return (products.groupBy("brand").agg(
        F.count_distinct("product_id").alias("products"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
        F.count_distinct(F.round("price", 0)).alias("unique_prices_seen"),
        range_rounded("discount_pct", 1, DISCOUNT_SCALE).alias("discount_range"),
    ).where(F.col("products") >= min_products)
        .orderBy(F.col("avg_discount").desc_nulls_first(), F.col("brand").asc_nulls_last()))


def brand_list(products: DataFrame) -> DataFrame:
    """Distinct brand texts in binary (UTF-8 byte) order, null last."""
    return products.select("brand").distinct().orderBy(F.col("brand").asc_nulls_last())


def _trend_measures():
    return [
        discount_mean().alias("avg_discount"),
        mean_rounded("price", 0).alias("avg_price"),
        rated_mean(decimals=2).alias("avg_rating"),
        F.count_distinct("product_id").alias("products_listed"),
        mean_rounded("inventory", 0).alias("avg_inventory"),
    ]


def brand_trend(products: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Daily trend of one brand per listing order; unknown brands give no rows."""
    return (products.where(F.col("brand") == F.lit(brand))
            .groupBy("snapshot_date", "source_sort").agg(*_trend_measures())
            .orderBy("snapshot_date", "source_sort"))


def brand_trend_all(products: DataFrame) -> DataFrame:
    """The brand trend of every non-null brand at once.

    Grouping by (brand, day, order) keeps the hot brand spread over many groups;
    the distinct product count first groups by the product as well.
    """
    return (products.where(F.col("brand").isNotNull())
            .groupBy("brand", "snapshot_date", "source_sort").agg(*_trend_measures())
            .orderBy("brand", "snapshot_date", "source_sort"))


def _profile_measures():
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    unit = float(10 ** DISCOUNT_SCALE)
    return [
        discount_mean().alias("avg_discount"),
        (F.min(disc).cast("double") / unit).alias("min_discount"),
        (F.max(disc).cast("double") / unit).alias("max_discount"),
        range_rounded("discount_pct", 1, DISCOUNT_SCALE).alias("discount_range"),
        rated_mean(decimals=2).alias("avg_rating"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct(F.round("price", 0)).alias("unique_prices_seen"),
        F.count_distinct("snapshot_date").alias("days_appeared"),
    ]


PROFILE_COLUMNS = ["avg_discount", "min_discount", "max_discount", "discount_range",
                   "avg_rating", "unique_products", "unique_prices_seen", "days_appeared"]
PROFILE_COUNTS = ["unique_products", "unique_prices_seen", "days_appeared"]


def brand_summary(products: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """One-row profile of a brand; no matching rows gives null measures, zero counts."""
    return products.where(F.col("brand") == F.lit(brand)).agg(*_profile_measures())


def brand_profiles(products: DataFrame) -> DataFrame:
    """The brand profile of every non-null brand, one row per brand."""
    return (products.where(F.col("brand").isNotNull())
            .groupBy("brand").agg(*_profile_measures()))


def requested_brand_summaries(products: DataFrame, requests: DataFrame) -> DataFrame:
    """The brand profile for each distinct brand text asked for on the dashboard.

    Request texts are matched exactly against brand values; texts matching no
    brand get null measures and zero counts.  Both sides are brand-level
    aggregates, so the join is small whatever the raw size.
    """
    asked = (requests.where(F.col("brand").isNotNull())
             .groupBy("brand").agg(F.count(F.lit(1)).alias("requests")))
    joined = asked.join(brand_profiles(products), "brand", "left")
    return (joined.select(
        "brand", "requests",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in PROFILE_COUNTS
          else F.col(c) for c in PROFILE_COLUMNS])
        .orderBy("brand"))


DASHBOARD_DATASETS = {
    "catalog_summary": catalog_summary,
    "discount_band_products": discount_band_products,
    "discount_box_stats": discount_box_stats,
    "sort_mode_summary": sort_mode_summary,
    "sell_through_summary": sell_through_summary,
    "brand_discount_vs_rating": brand_discount_vs_rating,
    "list_price_detector": list_price_detector,
    "brand_list": brand_list,
    "brand_trend_all": brand_trend_all,
}
