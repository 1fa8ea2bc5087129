"""Loading raw snapshot lines into the products table, and the load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.measures import discount_mean
from pricelens.operators.ingest import clean_snapshots
from pricelens.schema import PRODUCTS_COLUMN_NAMES, PRODUCTS_SCHEMA
from pricelens.sources.store import current_version, latest, publish_version


def load_summary(products: DataFrame) -> DataFrame:
    """Post-load check: rows, products, days and mean discount per listing order."""
    return products.groupBy("source_sort").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("snapshot_date").alias("days_covered"),
        discount_mean().alias("avg_discount_pct"),
    )


def ingest_snapshots(spark: SparkSession, raw: DataFrame, target: str,
                     show_summary: bool = True) -> DataFrame:
    """Clean ``raw`` lines into the products table at ``target``.

    The table is stored by snapshot day and replaces the one that was there as
    a whole, so a rerun gives the same table and readers always find one.
    Returns the stored table and prints the load check.
    """
    publish_version(spark, clean_snapshots(raw), target, partitioned_by_day)
    stored = current_products(spark, target)
    if show_summary:
        load_summary(stored).orderBy("source_sort").show(truncate=False)
    return stored


def partitioned_by_day(products: DataFrame, path: str) -> None:
    """One folder for each day.  The rows come in ranges of days, so each task writes to few of them."""
    products.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)


def stored_products(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """The products table at ``target``, made from ``raw`` if there is none yet."""
    if latest(spark, target) is None:
        ingest_snapshots(spark, raw, target, show_summary=False)
    return current_products(spark, target)


def current_products(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the products table at ``target``."""
    return read_products(spark, current_version(spark, target))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The stored products table with its columns in their usual order.

    The schema is given, so the day folders read back as a date column.
    """
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path).select(*PRODUCTS_COLUMN_NAMES)
