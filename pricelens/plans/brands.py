"""Brand-level analyses: pricing behaviour, placement, spelling variants,
aliases and dashboard demand.

One brand may hold a third of all rows, so nothing here shuffles raw rows by
brand alone: measures are combined map-side (sums, counts, min/max), distinct
counts go through (brand, product) partials, and joins run between brand-level
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.measures import (
    DISCOUNT_SCALE, discount_mean, percent_of, round_ratio, round_sum_ratio,
    scaled,
)
from pricelens.functions.text import brand_norm
from pricelens.operators.components import shared_value_components
from pricelens.operators.rollup import history_position, product_rollup
from pricelens.schema import SORT_MODES

_UNIT = float(10 ** DISCOUNT_SCALE)


def brand_discount_change(products: DataFrame) -> DataFrame:
    """Mean discount of a brand on its first and last discounted day."""
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    daily = (products.where(F.col("brand").isNotNull())
             .groupBy("brand", "snapshot_date").agg(
                 F.sum(disc).alias("_s"), F.count(disc).alias("_n")))
    priced = F.when(F.col("_n") > 0, F.col("snapshot_date"))
    per = daily.groupBy("brand").agg(
        F.count(F.lit(1)).alias("days"),
        F.min(priced).alias("first_day"),
        F.max(priced).alias("last_day"),
        F.min_by(F.struct("_s", "_n"), priced).alias("_first"),
        F.max_by(F.struct("_s", "_n"), priced).alias("_last"),
    ).where(F.col("first_day").isNotNull())
    fs, fn = F.col("_first._s").cast("decimal(38,0)"), F.col("_first._n").cast("decimal(38,0)")
    ls, ln = F.col("_last._s").cast("decimal(38,0)"), F.col("_last._n").cast("decimal(38,0)")
    change_tenths = round_ratio(ls * fn - fs * ln, ln * fn)
    return per.select(
        "brand", "first_day", "last_day", "days",
        round_sum_ratio(F.col("_first._s"), F.col("_first._n"), DISCOUNT_SCALE, 1).alias("first_avg"),
        round_sum_ratio(F.col("_last._s"), F.col("_last._n"), DISCOUNT_SCALE, 1).alias("last_avg"),
        (change_tenths.cast("double") / _UNIT).alias("change"),
    ).orderBy("brand")


def permanent_discount_brands(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Per brand: products that never repriced and whether its discount never moved."""
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    per_product = (products.where(F.col("brand").isNotNull())
                   .groupBy("brand", "product_id").agg(
                       F.count_distinct("price").alias("_prices"),
                       F.sum(disc).alias("_s"), F.count(disc).alias("_n"),
                       F.min(disc).alias("_lo"), F.max(disc).alias("_hi")))
    per = per_product.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_prices") == 1).alias("never_repriced"),
        round_sum_ratio(F.sum("_s"), F.sum("_n"), DISCOUNT_SCALE, 1).alias("avg_discount"),
        ((F.max("_hi") - F.min("_lo")).cast("double") / _UNIT).alias("discount_range"),
    ).where(F.col("products") >= min_products)
    return (per.select(
        "brand", "products", "never_repriced",
        percent_of(F.col("never_repriced"), F.col("products")).alias("never_repriced_pct"),
        "avg_discount", "discount_range",
        (F.col("discount_range") == 0).alias("fixed_label"),
    ).orderBy(F.col("avg_discount").desc_nulls_last(), "brand"))


def sell_through_by_brand(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Sell-through and restocking per brand from each product's stock path.

    A product belongs to the brand of its earliest row with a brand.
    """
    rollup = product_rollup(products)
    b = F.col("brand")
    owner = products.groupBy("product_id").agg(
        F.min_by(b, F.when(b.isNotNull(), history_position())).alias("brand"))
    per = rollup.join(owner, "product_id").where(F.col("brand").isNotNull())
    return (per.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        percent_of(F.sum("sold_anything"), F.count(F.lit(1))).alias("sell_through_pct"),
        percent_of(F.count_if("restock_flag"), F.count(F.lit(1))).alias("restock_pct"),
        # decimals add up to the same sum in any order
        F.round(F.round(F.avg(F.col("avg_discount").cast("decimal(28,15)")), 10), 1).cast("double").alias("avg_discount"),
    ).where(F.col("products") >= min_products)
        .orderBy(F.col("products").desc(), "brand"))


def _brand_price_profile(products: DataFrame, min_products: int) -> DataFrame:
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    return (products.where(F.col("brand").isNotNull())
            .groupBy("brand").agg(
                F.count_distinct("product_id").alias("_products"),
                (F.sum(disc).cast("double") / (F.count(disc) * F.lit(10 ** DISCOUNT_SCALE))).alias("x"),
                F.count_distinct("price").cast("double").alias("y"))
            .where((F.col("_products") >= min_products) & F.col("x").isNotNull()))


def discount_repricing_correlation(products: DataFrame, min_products: int = 5) -> DataFrame:
    """Correlation of brand mean discount with the distinct prices it showed."""
    brands = _brand_price_profile(products, min_products)
    stats = brands.agg(
        F.count(F.lit(1)).alias("brands"),
        F.corr("x", "y").alias("_r"),
        F.var_samp("x").alias("_vx"), F.var_samp("y").alias("_vy"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
    )
    ok = (F.col("brands") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("brands", F.when(ok, F.col("_r")).alias("pearson_r"), "mean_x", "mean_y")


def brand_sort_presence(products: DataFrame, sort_modes: DataFrame) -> DataFrame:
    """Products of each brand per listing order and whether it is ever organic.

    ``sort_modes`` is the reference list of orders (a few rows).  Rows are reduced to (brand, order, product) before the brand
    level, keeping the hot brand off a single task.
    """
    modes = sort_modes.select("source_sort", "is_organic")
    per = (products.where(F.col("brand").isNotNull())
           .join(modes, "source_sort", "left")
           .groupBy("brand", "source_sort", "product_id").agg(
               F.count_if(F.coalesce(F.col("is_organic"), F.lit(False))).alias("_organic_rows"),
               F.max(F.col("is_organic").isNotNull()).alias("_known")))
    counts = [F.count_if((F.col("source_sort") == s) & F.col("_known")).alias(f"{s}_products")
              for s in SORT_MODES]
    out = per.groupBy("brand").agg(*counts, F.sum("_organic_rows").alias("organic_rows"))
    return (out.select("brand", *[f"{s}_products" for s in SORT_MODES], "organic_rows",
                       (F.col("organic_rows") == 0).alias("discount_only"))
            .orderBy("brand"))


def _brand_listing_profile(products: DataFrame) -> DataFrame:
    return (products.where(F.col("brand").isNotNull())
            .groupBy("brand").agg(
                F.count_distinct("product_id").alias("products"),
                F.count_distinct("snapshot_date").alias("days_listed"),
                discount_mean().alias("avg_discount")))


def brand_request_demand(products: DataFrame, requests: DataFrame) -> DataFrame:
    """How often the dashboard asked about a brand against how widely it is listed."""
    asked = (requests.where((F.col("page") == "brand_deep_dive") & F.col("brand").isNotNull())
             .groupBy("brand").agg(
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("session_key").alias("sessions"),
                 F.min("requested_at").alias("first_request"),
                 F.max("requested_at").alias("last_request")))
    return (asked.join(_brand_listing_profile(products), "brand")
            .select("brand", "requests", "sessions", "first_request", "last_request",
                    "products", "days_listed", "avg_discount")
            .orderBy(F.col("requests").desc(), "brand"))


def _brand_norms(products: DataFrame) -> DataFrame:
    """(brand, norm_brand, rows) for every distinct non-null brand text."""
    brands = (products.where(F.col("brand").isNotNull())
              .groupBy("brand").agg(F.count(F.lit(1)).alias("rows")))
    return brands.withColumn("norm_brand", brand_norm("brand"))


def brand_spelling_variants(products: DataFrame) -> DataFrame:
    """Brand texts that differ only in case, width or white space, grouped."""
    norms = _brand_norms(products)
    pairs = (products.where(F.col("brand").isNotNull())
             .select("brand", "product_id").distinct())
    with_norm = pairs.join(norms.select("brand", "norm_brand"), "brand")
    per_norm_products = with_norm.groupBy("norm_brand").agg(
        F.count_distinct("product_id").alias("products"))
    per_norm = norms.groupBy("norm_brand").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("brand")).alias("variant_list"),
        F.sum("rows").alias("rows"))
    return (per_norm.join(per_norm_products, "norm_brand")
            .select("norm_brand", "variants", "variant_list", "products", "rows")
            .orderBy("norm_brand"))


def request_brand_resolution(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each logged brand request to a known brand, or say why not.

    Exact text first; otherwise the known brand with the same normal form and
    the most rows (ties: smallest text).  Request texts are compared as values,
    never used as patterns.
    """
    norms = _brand_norms(products)
    best = (norms.where(F.col("norm_brand") != "")
            .groupBy("norm_brand").agg(
                F.min_by("brand", F.struct(-F.col("rows"), F.col("brand"))).alias("_by_norm")))
    texts = (requests.where(F.col("brand").isNotNull()).select("brand").distinct()
             .withColumn("_norm", brand_norm("brand")))
    exact = norms.select(F.col("brand").alias("_known"))
    resolved_texts = (texts.join(exact, texts["brand"] == exact["_known"], "left")
                      .join(best, F.col("_norm") == F.col("norm_brand"), "left")
                      .select("brand", "_known", "_by_norm"))
    joined = requests.join(resolved_texts, "brand", "left")
    match = (F.when(F.col("brand").isNull(), "null")
             .when(F.col("_known").isNotNull(), "exact")
             .when(F.col("_by_norm").isNotNull(), "normalized")
             .otherwise("none"))
    return (joined.select(
        "request_id", "requested_at", "brand",
        F.coalesce(F.col("_known"), F.col("_by_norm")).alias("resolved_brand"),
        match.alias("match"))
        .orderBy("request_id"))


def brand_alias_components(products: DataFrame) -> DataFrame:
    """Brand texts linked through shared products, resolved to one canonical text."""
    edges = (products.where(F.col("brand").isNotNull())
             .select("product_id", "brand").distinct())
    labels = shared_value_components(edges, node="brand", via="product_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    own = edges.groupBy("brand").agg(F.count(F.lit(1)).alias("products"))
    return (labels.join(sizes, "label").join(own, "brand")
            .select("brand", F.col("label").alias("canonical"), "component_size", "products")
            .orderBy("brand"))

