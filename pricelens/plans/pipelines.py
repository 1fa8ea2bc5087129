"""End-to-end runs: the nightly batch analysis, the dashboard refresh and the
publishing of the products table.

Each run reads the columns that its results need from the products table once,
keeps them on the executors and writes every result to its own table.  Results are published as one new version, so readers switch from the
old set to the new set at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.bands import COHORTS
from pricelens.operators.rollup import product_rollup
from pricelens.plans.batch_reports import BATCH_REPORTS, continuity_cohorts, discount_only_brands, sort_mode_comparison
from pricelens.plans.brands import discount_repricing_correlation
from pricelens.plans.dashboard import (
    DASHBOARD_DATASETS, PROFILE_COLUMNS, PROFILE_COUNTS, brand_profiles, catalog_summary,
)
from pricelens.schema import CORE_PRODUCT_COLUMNS
from pricelens.sources.store import current_version, overwrite, publish_version, read_current

# the stored lookup table of brand profiles beside the dashboard datasets
BRAND_PROFILES = "brand_profiles"


def _row_counts(spark: SparkSession, root: str, names: list[str], label: str) -> DataFrame:
    counts = [spark.read.parquet(f"{root}/{name}")
              .agg(F.count(F.lit(1)).cast("long").alias("rows"))
              .select(F.lit(name).alias(label), "rows") for name in names]
    return reduce(DataFrame.unionByName, counts)


@contextmanager
def _read_once(products: DataFrame) -> Iterator[DataFrame]:
    """The columns of ``products`` that the reports use, kept on the executors for as long as the results are made."""
    kept = products.select(*CORE_PRODUCT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # or else each of the jobs that start together would read the table
    try:
        yield kept
    finally:
        kept.unpersist()


def _write_all(spark: SparkSession, results: dict[str, DataFrame], root: str) -> str:
    """Write every result below a new version of ``root``; publish when all succeed.

    A failing result raises before the version becomes current, so the run
    fails and readers keep the previous complete set.
    """
    def write(_unused: DataFrame, path: str) -> None:
        # the results are independent jobs: submitting them together lets the
        # scheduler fill the cluster with several small plans at once
        with ThreadPoolExecutor(max_workers=len(results)) as pool:
            futures = [pool.submit(overwrite, df, f"{path}/{name}")
                       for name, df in results.items()]
            for future in futures:
                future.result()

    marker = spark.range(1)
    return publish_version(spark, marker, root, write=write)


def batch_report_run(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Run the nine batch analyses over one products table and store each.

    Returns (report, rows) read from the stored results.
    """
    with _read_once(products) as kept:
        path = _write_all(spark, {name: fn(kept) for name, fn in BATCH_REPORTS.items()}, root)
    return _row_counts(spark, path, list(BATCH_REPORTS), "report")


def dashboard_refresh(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Precompute every dashboard dataset and publish them together.

    Brand pages read ``brand_trend_all`` for the trend and can answer the brand
    profile from the stored datasets, so no page scans raw rows.
    Returns (dataset, rows) read from the published version.
    """
    # the brand profile's distinct counts over all days cannot be summed from
    # the per-day trend, so the profiles are stored with the datasets as the
    # table brand pages look up (one row per brand, sorted so Parquet
    # statistics skip all but the row group holding the brand)
    with _read_once(products) as kept:
        results = {name: fn(kept) for name, fn in DASHBOARD_DATASETS.items()}
        path = _write_all(spark, {**results, BRAND_PROFILES: brand_profiles(kept).orderBy("brand")}, root)
    return _row_counts(spark, path, list(results), "dataset")


def stored_brand_summary(spark: SparkSession, root: str, brand: str) -> DataFrame:
    """The brand profile of ``brand`` from the current dashboard datasets.

    Equal to ``brand_summary`` over the products the datasets were built from:
    a brand with no rows gives null measures and zero counts.  The brand
    filter is pushed into the Parquet scan of one brand-level table.
    """
    stored = spark.read.parquet(f"{current_version(spark, root)}/{BRAND_PROFILES}")
    hit = stored.where(F.col("brand") == F.lit(brand))
    # one row whether or not the brand was found: the aggregate over the
    # (at most one) matching row
    return hit.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) if c in PROFILE_COUNTS
                     else F.max(c).alias(c) for c in PROFILE_COLUMNS])


def publish_products_layout(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Store products for lookups by day, brand, order and rating, as one new version.

    Days are folders (partition pruning on snapshot_date); within a day rows are
    clustered by brand, listing order and rating so Parquet row-group statistics
    skip most of a day for brand or rating filters.  Returns per-day counts read
    from the published table.
    """
    layout = ["snapshot_date", "brand", "source_sort", "rating", "product_id"]

    def write(df: DataFrame, path: str) -> None:
        # range partitioning splits a large day (and a hot brand within it)
        # into several contiguous, balanced files instead of one task per day
        (df.repartitionByRange(*layout)
         .sortWithinPartitions(*layout)
         .write.mode("overwrite").partitionBy("snapshot_date").parquet(path))

    publish_version(spark, products, root, write=write)
    stored = spark.read.parquet(current_version(spark, root))
    return (stored.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("source_sort").alias("sorts"))
        .orderBy("snapshot_date"))



#: What was found when the catalog was first analysed.
FINDINGS = {
    "products_above_70": 53.0,
    "deep_sell_through": 36.6,
    "median_discount": 72.0,
    "discount_sort_discount": 88.8,
    "discount_sort_reviews": 107.0,
    "popularity_reviews": 983.0,
    "stable_discount": 72.3,
    "transient_discount": 65.9,
    "discount_only_brands": 70.0,
    "repricing_correlation": -0.44,
}


def findings_recheck(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Measure each of the ``FINDINGS`` anew, store it and return it beside the stated number.

    What can't be measured is null, such as the discount of an order without listings.
    """
    def value(column: str, where: str = "true") -> Column:
        return F.max(F.when(F.expr(where), F.col(column)))

    def percent(part: str, whole: str) -> Column:
        return F.when(F.count_if(F.expr(whole)) > 0, F.count_if(F.expr(part)) / F.count_if(F.expr(whole)) * 100)

    with _read_once(products) as kept:
        measures = [
            (product_rollup(kept), {
                "products_above_70": percent("avg_discount > 70", "avg_discount IS NOT NULL"),
                "deep_sell_through": percent("discount_bucket = '75%+' AND sold_anything = 1", "discount_bucket = '75%+'")}),
            (catalog_summary(kept), {"median_discount": value("median_discount")}),
            (sort_mode_comparison(kept), {
                "discount_sort_discount": value("avg_discount_pct", "source_sort = 'discount'"),
                "discount_sort_reviews": value("avg_rating_count", "source_sort = 'discount'"),
                "popularity_reviews": value("avg_rating_count", "source_sort = 'popularity'")}),
            (continuity_cohorts(kept), {
                "stable_discount": value("avg_discount_pct", f"continuity_cohort = '{COHORTS[-1][0]}'"),
                "transient_discount": value("avg_discount_pct", f"continuity_cohort = '{COHORTS[0][0]}'")}),
            (discount_only_brands(kept), {"discount_only_brands": F.count(F.lit(1))}),
            (discount_repricing_correlation(kept), {"repricing_correlation": value("pearson_r")}),
        ]
        rows = [report.agg(F.array(*[
            F.struct(F.lit(name).alias("finding"), F.lit(FINDINGS[name]).alias("stated"), measured.cast("double").alias("measured"))
            for name, measured in found.items()]).alias("found")) for report, found in measures]
        publish_version(spark, reduce(DataFrame.unionByName, rows).select(F.inline("found")), root)
    return read_current(spark, root)
