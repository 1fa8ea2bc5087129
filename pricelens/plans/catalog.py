"""Product- and day-level views of the catalog: continuity, churn, retention,
repricing, stock and discount movement.

Large inputs are reduced on the product (or product and order) first, where no
key is hot; day- and order-level results then aggregate those partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.bands import band_half_open, band_inclusive, cohort_label
from pricelens.functions.measures import (
    DISCOUNT_SCALE, discount_mean, median_rounded, percent_of, rated_mean,
    round_sum_ratio, scaled,
)
from pricelens.operators import sequences
from pricelens.operators.quantiles import join_on_groups, median_table
from pricelens.operators.rollup import history_position, product_rollup


def product_rollup_table(products: DataFrame) -> DataFrame:
    """The reusable product-level table behind sell-through."""
    return product_rollup(products)


def product_continuity(products: DataFrame) -> DataFrame:
    """Per product: first and last day, days present, span, gaps, orders, cohort."""
    per = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.count_distinct("snapshot_date").alias("days_present"),
        F.array_sort(F.collect_set("source_sort")).alias("sort_orders"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return per.select(
        "product_id", "rows", "first_day", "last_day", "days_present",
        span.alias("span_days"),
        (span - F.col("days_present")).cast("int").alias("gap_days"),
        "sort_orders",
        cohort_label("days_present").alias("cohort"),
    )


def product_repricing(products: DataFrame) -> DataFrame:
    """Per product and order: how often selling and list price changed."""
    return sequences.repricing_counts(products)


def listing_streaks(products: DataFrame) -> DataFrame:
    """Per product: runs of consecutive listed days, longest run and gaps."""
    return sequences.day_streaks(products)


def rating_count_growth(products: DataFrame) -> DataFrame:
    """Per product: ratings gained between its first and last counted snapshot."""
    cnt = F.col("rating_count")
    counted = F.when(cnt.isNotNull(), history_position())
    per = products.groupBy("product_id").agg(
        F.min_by(cnt, counted).alias("first_count"),
        F.max_by(cnt, counted).alias("last_count"),
        F.min_by(F.col("snapshot_date"), counted).alias("_first_day"),
        F.max_by(F.col("snapshot_date"), counted).alias("_last_day"),
        F.max_by(F.col("rating"), counted).alias("_last_rating"),
    )
    return per.select(
        "product_id", "first_count", "last_count",
        (F.col("last_count") - F.col("first_count")).alias("growth"),
        F.datediff("_last_day", "_first_day").cast("int").alias("days_between"),
        F.coalesce(F.col("_last_rating") > 0, F.lit(False)).alias("rated_last"),
    )


def sort_mode_overlap(products: DataFrame) -> DataFrame:
    """Products by the exact set of listing orders they were seen in."""
    disc = scaled("discount_pct", DISCOUNT_SCALE)
    per = products.groupBy("product_id").agg(
        F.array_join(F.array_sort(F.collect_set("source_sort")), "+").alias("sort_set"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(disc).alias("_ds"), F.count(disc).alias("_dn"),
    )
    return (per.groupBy("sort_set").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("rows").alias("rows"),
        round_sum_ratio(F.sum("_ds"), F.sum("_dn"), DISCOUNT_SCALE, 1).alias("avg_discount"),
    ).orderBy("sort_set"))


def category_discount_summary(products: DataFrame) -> DataFrame:
    """Discount and rating levels by master category and article type."""
    keys = ["master_category", "article_type"]
    main = products.groupBy(*keys).agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("brand").alias("brands"),
        F.count(F.lit(1)).alias("rows"),
        discount_mean().alias("avg_discount"),
        rated_mean(decimals=2).alias("avg_rating"),
    )
    med = median_table(products, keys, "discount_pct", DISCOUNT_SCALE, 1, "median_discount")
    return (join_on_groups(main, med, keys)
            .select(*keys, "products", "brands", "rows", "avg_discount", "median_discount",
                    "avg_rating")
            .orderBy(F.col("master_category").asc_nulls_last(), F.col("article_type").asc_nulls_last()))


def discount_label_check(products: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Shown discount against the discount implied by list and selling price."""
    both = F.col("discount").isNotNull() & F.col("discount_pct").isNotNull()
    off = both & (F.abs(F.col("discount") - F.col("discount_pct")) > tolerance)
    per = products.groupBy("snapshot_date", "source_sort").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("checked"),
        F.count_if(off).alias("mismatched"),
        F.count_if(F.col("discount_pct") < 0).alias("negative"),
    )
    return (per.withColumn("mismatch_pct", percent_of(F.col("mismatched"), F.col("checked")))
            .orderBy("snapshot_date", "source_sort"))


def daily_discount_distribution(products: DataFrame) -> DataFrame:
    """The discount band mix per day and listing order (null band included)."""
    per = products.groupBy(
        "snapshot_date", "source_sort",
        band_inclusive("discount_pct").alias("discount_bucket"),
    ).agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.count(F.lit(1)).alias("rows"),
    )
    # at most five bands per day and order: the window runs on aggregates
    day_rows = F.sum("rows").over(Window.partitionBy("snapshot_date", "source_sort"))
    return (per.withColumn("pct_of_day", percent_of(F.col("rows"), day_rows))
            .orderBy("snapshot_date", "source_sort", F.col("discount_bucket").asc_nulls_first()))


def daily_listing_churn(products: DataFrame) -> DataFrame:
    """Per day and order: products listed, new, returning, and dropped since the
    previous snapshot of that order.

    Each listing (product, order, day) learns its product's previous and next
    appearance in that order from windows on the (product, order) series; the
    order's own previous and next snapshot days come from the small
    (order, day) calendar.
    """
    rows = products.select("product_id", "source_sort", "snapshot_date")
    listings = rows.repartition("product_id").distinct()  # the windows need a product's rows together, too
    series = Window.partitionBy("product_id", "source_sort").orderBy("snapshot_date")
    seen = listings.select(
        "product_id", "source_sort", "snapshot_date",
        F.lag("snapshot_date").over(series).alias("_prev_seen"),
        F.lead("snapshot_date").over(series).alias("_next_seen"),
    )
    calendar_w = Window.partitionBy("source_sort").orderBy("snapshot_date")
    calendar = rows.select("source_sort", "snapshot_date").distinct().select(
        "source_sort", "snapshot_date",
        F.lag("snapshot_date").over(calendar_w).alias("_order_prev"),
        F.lead("snapshot_date").over(calendar_w).alias("_order_next"),
    )
    marked = seen.join(calendar, ["source_sort", "snapshot_date"])
    listed = marked.groupBy("snapshot_date", "source_sort").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_prev_seen").isNull()).alias("new_products"),
        F.count_if(F.col("_prev_seen").isNotNull()
                   & (F.col("_prev_seen") != F.col("_order_prev"))).alias("returning"),
    )
    dropped = (marked.where(F.col("_order_next").isNotNull()
                            & (F.col("_next_seen").isNull()
                               | (F.col("_next_seen") != F.col("_order_next"))))
               .groupBy(F.col("_order_next").alias("snapshot_date"), "source_sort")
               .agg(F.count(F.lit(1)).alias("dropped")))
    return (listed.join(dropped, ["snapshot_date", "source_sort"], "left")
            .select("snapshot_date", "source_sort", "listed", "new_products", "returning",
                    F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped"))
            .orderBy("snapshot_date", "source_sort"))


def listing_retention_cohorts(products: DataFrame) -> DataFrame:
    """Products grouped by first listed day, counted on each later day present."""
    days = products.select("product_id", "snapshot_date").distinct()
    first = F.min("snapshot_date").over(Window.partitionBy("product_id"))
    offsets = days.select(
        first.alias("first_day"),
        F.datediff("snapshot_date", first).cast("int").alias("day_offset"),
    )
    per = offsets.groupBy("first_day", "day_offset").agg(F.count(F.lit(1)).alias("present"))
    # every product is present on its first day, so offset 0 holds the cohort size
    size = F.max(F.when(F.col("day_offset") == 0, F.col("present"))).over(
        Window.partitionBy("first_day"))
    return (per.withColumn("cohort_size", size)
            .withColumn("retained_pct", percent_of(F.col("present"), F.col("cohort_size")))
            .orderBy("first_day", "day_offset"))


def discount_band_transitions(products: DataFrame) -> DataFrame:
    """How products moved between bands from their first to last snapshot in an order."""
    d = F.col("discount_pct")
    at = F.when(d.isNotNull(), F.col("snapshot_date"))
    per = products.groupBy("product_id", "source_sort").agg(
        F.min_by(d, at).alias("_first"),
        F.max_by(d, at).alias("_last"),
    ).where(F.col("_first").isNotNull())
    change = scaled("_last", DISCOUNT_SCALE) - scaled("_first", DISCOUNT_SCALE)
    return (per.groupBy(
        "source_sort",
        band_half_open("_first").alias("from_band"),
        band_half_open("_last").alias("to_band"),
    ).agg(
        F.count(F.lit(1)).alias("products"),
        round_sum_ratio(F.sum(change), F.count(change), DISCOUNT_SCALE, 1).alias("avg_change"),
    ).orderBy("source_sort", "from_band", "to_band"))


def price_history_intervals(products: DataFrame) -> DataFrame:
    return sequences.price_history_intervals(products)


def price_change_events(products: DataFrame) -> DataFrame:
    return sequences.price_change_events(products)


def inventory_events(products: DataFrame) -> DataFrame:
    return sequences.inventory_events(products)

