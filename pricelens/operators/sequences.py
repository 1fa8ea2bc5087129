"""Operators over a product's history in one listing order.

A (product_id, source_sort) series holds at most one row per day, so windows
partitioned by that pair stay tiny however large the table grows; the one
shuffle they need is on the product.  Changes between consecutive snapshots,
runs of equal values (gaps-and-islands) and calendar streaks are all expressed
with ``lag``/``lead`` and running sums -- no self joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["product_id", "source_sort"]


def _series_window():
    return Window.partitionBy(*SERIES).orderBy("snapshot_date")


def changes_between_snapshots(products: DataFrame, value: str) -> DataFrame:
    """Adjacent pairs of non-null ``value`` readings in date order that differ.

    Output: product_id, source_sort, snapshot_date (the later day), prev_date,
    prev_<value>, <value>.
    """
    w = _series_window()
    rows = products.where(F.col(value).isNotNull()).select(*SERIES, "snapshot_date", value)
    paired = rows.select(
        *SERIES, "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag(value).over(w).alias(f"prev_{value}"),
        value,
    )
    return paired.where(F.col(f"prev_{value}").isNotNull()
                        & (F.col(f"prev_{value}") != F.col(value)))


def price_change_events(products: DataFrame) -> DataFrame:
    """Every observed change of selling price between consecutive snapshots."""
    ch = changes_between_snapshots(products, "price")
    prev, cur = F.col("prev_price"), F.col("price")
    return ch.select(
        *SERIES, "snapshot_date", "prev_date", "prev_price", "price",
        F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double") * 100).alias("change_pct"),
        F.when(cur < prev, "down").otherwise("up").alias("direction"),
    )


def inventory_events(products: DataFrame) -> DataFrame:
    """Every change of stock between consecutive snapshots: sale-down or restock."""
    ch = changes_between_snapshots(products, "inventory")
    delta = F.col("inventory") - F.col("prev_inventory")
    return ch.select(
        *SERIES, "snapshot_date", "prev_date", "prev_inventory", "inventory",
        delta.alias("delta"),
        F.when(delta > 0, "restock").otherwise("depletion").alias("kind"),
    )


def price_history_intervals(products: DataFrame) -> DataFrame:
    """One row per run of days a product kept the same (mrp, price) in an order.

    Runs are maximal sequences of consecutive snapshots with equal values
    (nulls equal to nulls); days missing from the listing do not break a run.
    """
    w = _series_window()
    rows = products.select(*SERIES, "snapshot_date", "mrp", "price")
    same = (F.col("mrp").eqNullSafe(F.lag("mrp").over(w))
            & F.col("price").eqNullSafe(F.lag("price").over(w))
            & F.lag("snapshot_date").over(w).isNotNull())
    flagged = rows.withColumn("_new_run", F.when(same, 0).otherwise(1))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("_run", F.sum("_new_run").over(running))
    runs = numbered.groupBy(*SERIES, "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.first("mrp").alias("mrp"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy(*SERIES).orderBy("_run"))
    return runs.select(
        *SERIES, "valid_from", "valid_to", nxt.alias("next_change"),
        "mrp", "price", "snapshots", nxt.isNull().alias("is_current"),
    )


def repricing_counts(products: DataFrame) -> DataFrame:
    """Per (product, order): observations, distinct and changed prices and mrps."""
    w = _series_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = products.select(
        *SERIES, "price", "mrp",
        F.last("price", ignorenulls=True).over(before).alias("_prev_price"),
        F.last("mrp", ignorenulls=True).over(before).alias("_prev_mrp"),
    )
    price_changed = F.col("price").isNotNull() & (F.col("price") != F.col("_prev_price"))
    mrp_changed = F.col("mrp").isNotNull() & (F.col("mrp") != F.col("_prev_mrp"))
    return rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("mrp").alias("distinct_mrps"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.coalesce(price_changed, F.lit(False))).alias("price_changes"),
        F.count_if(F.coalesce(mrp_changed, F.lit(False))).alias("mrp_changes"),
        F.max(F.coalesce(F.col("mrp") > F.col("_prev_mrp"), F.lit(False))).alias("mrp_raised"),
    )


def day_streaks(products: DataFrame) -> DataFrame:
    """Per product: runs of consecutive calendar days listed in any order."""
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    days = products.select(
        "product_id", "snapshot_date", "source_sort",
        F.date_sub("snapshot_date", F.dense_rank().over(w)).alias("_island"),
    )
    islands = days.groupBy("product_id", "_island").agg(
        F.count_distinct("snapshot_date").alias("_len"),
        F.min("snapshot_date").alias("_from"),
        F.max("snapshot_date").alias("_to"),
        F.collect_set("source_sort").alias("_sorts"),
    )
    per_product = islands.groupBy("product_id").agg(
        F.sum("_len").alias("days_present"),
        F.min("_from").alias("first_day"),
        F.max("_to").alias("last_day"),
        F.count(F.lit(1)).alias("runs"),
        F.max("_len").alias("longest_run"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_sorts")))).alias("sorts_seen"),
    )
    return per_product.select(
        "product_id", F.col("days_present").cast("long"), "first_day", "last_day",
        F.col("runs").cast("long"), F.col("longest_run").cast("long"),
        (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("long").alias("gap_days"),
        F.col("sorts_seen").cast("long"),
    )
