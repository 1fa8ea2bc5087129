"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``listing_snapshots.parquet``, ``snapshot_files.parquet``,
``brand_requests.parquet``, ``sort_modes.parquet``) and returns a DataFrame.

Reports read the clean products table, which is made from the raw lines once
for each state of the raw table.  Jobs that store something take the place as
``target``, and a rerun replaces or continues what lies there.  Without one they
use a place below the session's ``spark.checkpoint.dir`` that is the same for
every run over the same raw table.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import batch_reports as batch
from pricelens.plans import (
    brand_pages, brands, catalog, corrections, dashboard, files, incremental, load, model, monitoring, pipelines,
    pricing, publish, reach,
)
from pricelens.schema import CORE_PRODUCT_COLUMNS
from pricelens.session import table_root, work_name
from pricelens.sources import csv_files, tables
from pricelens.sources.jdbc import Connection
from pricelens.sources.sql import StoredAnswers
from pricelens.streaming import ingest as stream_ingest
from pricelens.streaming import monitors as stream_monitors
from pricelens.sources.store import current_version, latest, publish_version, read_current


def _place(spark: SparkSession, folder: str, table: str, source: str = "listing_snapshots") -> str:
    return table_root(spark, table, tables.table_fingerprint(spark, folder, source))


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The stored products table over the raw lines in ``folder``, made if there is none yet.

    Reports read it back with column pruning and day pruning on the stored files.
    """
    return load.stored_products(spark, tables.listing_snapshots(spark, folder), _place(spark, folder, "products"))


# -- load ---------------------------------------------------------------------

def ingest_snapshots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return load.ingest_snapshots(spark, tables.listing_snapshots(spark, folder), target or _place(spark, folder, "products"))


def csv_snapshot_load(spark: SparkSession, csv_folder: str, target: str) -> DataFrame:
    """The products table of all CSV files below ``csv_folder``, stored at ``target``."""
    return load.ingest_snapshots(spark, csv_files.read_snapshot_folder(spark, csv_folder), target)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_summary(products(spark, folder))


# -- batch analyses -------------------------------------------------------------

def discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return batch.discount_distribution(products(spark, folder))


def sort_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return batch.sort_mode_comparison(products(spark, folder))


def discount_only_brands(spark: SparkSession, folder: str) -> DataFrame:
    return batch.discount_only_brands(products(spark, folder))


def sell_through_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return batch.sell_through_by_band(products(spark, folder))


def continuity_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return batch.continuity_cohorts(products(spark, folder))


def brand_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return batch.brand_price_volatility(products(spark, folder))


def stable_vs_transient(spark: SparkSession, folder: str) -> DataFrame:
    return batch.stable_vs_transient(products(spark, folder))


def top_brands_by_sort(spark: SparkSession, folder: str) -> DataFrame:
    return batch.top_brands_by_sort(products(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return batch.daily_trend(products(spark, folder))


# -- dashboard datasets ---------------------------------------------------------

def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.catalog_summary(products(spark, folder))


def discount_band_products(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.discount_band_products(products(spark, folder))


def discount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.discount_box_stats(products(spark, folder))


def sort_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.sort_mode_summary(products(spark, folder))


def sell_through_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.sell_through_summary(products(spark, folder))


def brand_discount_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.brand_discount_vs_rating(products(spark, folder))


def list_price_detector(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.list_price_detector(products(spark, folder))


def brand_list(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.brand_list(products(spark, folder))


def _brand_rows(spark: SparkSession, folder: str, brand: str) -> DataFrame:
    root = _place(spark, folder, "brand_pages")
    if latest(spark, root) is None:
        brand_pages.publish_brand_pages(spark, products(spark, folder), root)
    return brand_pages.brand_rows(spark, root, brand)


def brand_trend(spark: SparkSession, folder: str, brand: str = dashboard.DEFAULT_BRAND) -> DataFrame:
    return dashboard.brand_trend(_brand_rows(spark, folder, brand), brand)


def brand_summary(spark: SparkSession, folder: str, brand: str = dashboard.DEFAULT_BRAND) -> DataFrame:
    return dashboard.brand_summary(_brand_rows(spark, folder, brand), brand)


def brand_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.brand_trend_all(products(spark, folder))


def requested_brand_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.requested_brand_summaries(
        products(spark, folder), tables.brand_requests(spark, folder))


# -- product-level and catalog views -------------------------------------------

def product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_rollup_table(products(spark, folder))


def product_continuity(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_continuity(products(spark, folder))


def product_repricing(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_repricing(products(spark, folder))


def listing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_streaks(products(spark, folder))


def rating_count_growth(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.rating_count_growth(products(spark, folder))


def sort_mode_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sort_mode_overlap(products(spark, folder))


def category_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_discount_summary(products(spark, folder))


def discount_label_check(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.discount_label_check(products(spark, folder))


def daily_discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.daily_discount_distribution(products(spark, folder))


def daily_listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.daily_listing_churn(products(spark, folder))


def listing_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_retention_cohorts(products(spark, folder))


def discount_band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.discount_band_transitions(products(spark, folder))


def price_history_intervals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Price history runs, stored as a table (a rerun replaces it) and read back."""
    target = target or _place(spark, folder, "price_history")
    publish_version(spark, catalog.price_history_intervals(products(spark, folder)), target)
    return read_current(spark, target).orderBy("product_id", "source_sort", "valid_from")


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.price_change_events(products(spark, folder))


def inventory_events(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.inventory_events(products(spark, folder))


# -- brands ---------------------------------------------------------------------

def brand_discount_change(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_discount_change(products(spark, folder))


def permanent_discount_brands(spark: SparkSession, folder: str) -> DataFrame:
    return brands.permanent_discount_brands(products(spark, folder))


def sell_through_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return brands.sell_through_by_brand(products(spark, folder))


def discount_repricing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return brands.discount_repricing_correlation(products(spark, folder))


def brand_sort_presence(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_sort_presence(products(spark, folder), tables.sort_modes(spark, folder))


def brand_request_demand(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_request_demand(products(spark, folder), tables.brand_requests(spark, folder))


def request_brand_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return brands.request_brand_resolution(products(spark, folder),
                                           tables.brand_requests(spark, folder))


def brand_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_spelling_variants(products(spark, folder))


def brand_alias_components(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_alias_components(products(spark, folder))


# -- real prices ----------------------------------------------------------------

def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.matched_price_index(products(spark, folder))


def discount_vs_peer_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.discount_vs_peer_price(products(spark, folder))


def brand_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.brand_revenue_estimate(products(spark, folder))


def markup_behind_discount(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.markup_behind_discount(products(spark, folder))


def promotion_offer_effect(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.promotion_offer_effect(products(spark, folder))


def price_move_stock_response(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price_move_stock_response(products(spark, folder))


# -- raw deliveries ---------------------------------------------------------------

def delivery_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return files.delivery_manifest_check(tables.snapshot_files(spark, folder),
                                         tables.listing_snapshots(spark, folder))


def header_layout_groups(spark: SparkSession, folder: str) -> DataFrame:
    return files.header_layout_groups(tables.snapshot_files(spark, folder),
                                      tables.listing_snapshots(spark, folder))


def file_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_arrival_lateness(tables.snapshot_files(spark, folder))


def late_lines_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return files.late_lines_by_day(tables.listing_snapshots(spark, folder),
                                   tables.snapshot_files(spark, folder))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return files.duplicate_key_audit(tables.listing_snapshots(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantined raw lines, written to their own table (a rerun replaces it) and read back."""
    target = target or _place(spark, folder, "quarantine")
    publish_version(spark, files.quarantine_bad_rows(tables.listing_snapshots(spark, folder)), target)
    return read_current(spark, target).select(*files.QUARANTINE_COLUMNS)


def delivery_withdrawal(spark: SparkSession, folder: str, names: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Take the files ``names`` out of the products table at ``target``; by default those that fail the manifest check."""
    manifest, lines = _deliveries(spark, folder)
    target = target or _place(spark, folder, "corrected_products", "snapshot_files")
    gone = corrections.faulty_files(manifest, lines) if names is None else spark.createDataFrame([(n,) for n in names], "file_name string")
    corrections.withdraw_files(spark, target, lines, gone)
    return corrections.withdrawal_report(spark, target, lines)


def published_figure_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All versions of the daily trend that readers could have seen, stored as a table (a rerun replaces it)."""
    target = target or _place(spark, folder, "figure_history", "snapshot_files")
    publish_version(spark, corrections.published_figure_history(*_deliveries(spark, folder)), target)
    return read_current(spark, target)


# -- monitoring and model ---------------------------------------------------------

def approx_daily_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_daily_distinct_products(tables.listing_snapshots(spark, folder))


def approx_discount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_discount_quantiles(products(spark, folder))


def approx_brand_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_brand_heavy_hitters(tables.listing_snapshots(spark, folder))


def sell_through_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.sell_through_model(products(spark, folder))


# -- pipelines ---------------------------------------------------------------------

def batch_report_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return pipelines.batch_report_run(spark, products(spark, folder), target or _place(spark, folder, "batch_reports"))


def dashboard_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return pipelines.dashboard_refresh(spark, products(spark, folder), target or _place(spark, folder, "dashboard"))


def findings_recheck(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return pipelines.findings_recheck(spark, products(spark, folder), target or _place(spark, folder, "findings"))


def brand_profile_lookup(spark: SparkSession, folder: str, brand: str = dashboard.DEFAULT_BRAND,
                         datasets: str | None = None) -> DataFrame:
    """One brand's profile from the stored dashboard datasets, which are made if there are none yet."""
    datasets = datasets or _place(spark, folder, "dashboard")
    if latest(spark, datasets) is None:
        dashboard_refresh(spark, folder, datasets)
    return pipelines.stored_brand_summary(spark, datasets, brand)


def products_layout_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return pipelines.publish_products_layout(spark, products(spark, folder), target or _place(spark, folder, "products_layout"))


#: The question that parameterized_sql answers if the caller asks none.
DISCOUNTED_ROWS = """SELECT product_id, snapshot_date, source_sort, price, discount_pct
FROM products WHERE brand = :brand AND discount_pct > :min_discount"""


def parameterized_sql(spark: SparkSession, folder: str, text: str = DISCOUNTED_ROWS,
                      params: dict[str, Any] | None = None) -> DataFrame:
    """What ``text`` asks about the table ``products``, with a value for each :name in it; repeated questions are read back."""
    if text == DISCOUNTED_ROWS:
        params = {"brand": dashboard.DEFAULT_BRAND, "min_discount": 75, **(params or {})}
    rows = products(spark, folder)
    version = current_version(spark, _place(spark, folder, "products"))
    return StoredAnswers(spark, _place(spark, folder, "answers"), rows, version).ask(text, params)


# -- relational database copy ------------------------------------------------------

def local_database() -> Connection:
    """A fresh in-memory embedded database, usable when executors share the
    driver's JVM (local mode).  On a cluster pass a real database connection."""
    name = work_name("pricelens")
    return Connection(url=f"jdbc:derby:memory:{name};create=true",
                      properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def copy_and_verify(spark: SparkSession, folder: str, conn: Connection | None = None,
                    table: str = publish.DEFAULT_TABLE) -> DataFrame:
    return publish.copy_and_verify(spark, products(spark, folder), conn or local_database(), table)


def _published(spark: SparkSession, folder: str, table: str) -> Connection:
    """A local database with a copy of the products table, for callers that name none."""
    conn = local_database()
    publish.copy_to_database(products(spark, folder), conn, table)
    return conn


def copy_reconciliation(spark: SparkSession, folder: str, conn: Connection | None = None,
                        table: str = publish.DEFAULT_TABLE) -> DataFrame:
    """Compare products with the copy that ``copy_and_verify`` left in the database, which is only read."""
    conn = conn or _published(spark, folder, table)
    return publish.reconcile(products(spark, folder), publish.read_copy(spark, conn, table))


def database_extract(spark: SparkSession, folder: str, conn: Connection | None = None,
                     table: str = publish.DEFAULT_TABLE, target: str | None = None) -> DataFrame:
    """Read the published copy back in parallel ranges and store the extract (a rerun replaces it)."""
    conn, target = conn or _published(spark, folder, table), target or _place(spark, folder, "database_extract")
    publish_version(spark, publish.extract_columns(publish.read_copy(spark, conn, table)), target)
    return read_current(spark, target)


# -- streaming ---------------------------------------------------------------------

def _streamed(spark: SparkSession, folder: str, target: str | None) -> str:
    """Take the snapshot lines that the streamed table doesn't have yet, and return where it lies.

    All streamed views read this one table.
    """
    target = target or _place(spark, folder, "streamed_products")
    stream_ingest.run_snapshot_stream(spark, tables.table_path(folder, "listing_snapshots"), target)
    return target


def stream_snapshot_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_ingest.products_view(spark, _streamed(spark, folder, target))


def products_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The streamed products table read back from a compaction of its micro-batches."""
    target = _streamed(spark, folder, target)
    stream_ingest.compact_products(spark, target)
    return stream_ingest.products_view(spark, target)


def stream_load_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_ingest.load_summary_view(spark, _streamed(spark, folder, target))


def stream_catalog_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_ingest.catalog_summary_view(spark, _streamed(spark, folder, target))


def stream_daily_trend(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_ingest.daily_trend_view(spark, _streamed(spark, folder, target))


def stream_product_rollup(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_ingest.product_rollup_view(spark, _streamed(spark, folder, target))


def stream_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_monitors.run_quarantine_stream(
        spark, tables.table_path(folder, "listing_snapshots"), target or _place(spark, folder, "streamed_quarantine"))


def stream_request_windows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return stream_monitors.run_request_window_stream(
        spark, tables.table_path(folder, "brand_requests"), target or _place(spark, folder, "request_windows", "brand_requests"))


# -- daily loads -------------------------------------------------------------------

def _deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.snapshot_files(spark, folder), tables.listing_snapshots(spark, folder)


def incremental_snapshot_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the deliveries that the table doesn't have yet and return it."""
    target = target or _place(spark, folder, "loaded_products", "snapshot_files")
    incremental.load_deliveries(spark, target, *_deliveries(spark, folder))
    return incremental.products_table(spark, target).select(*CORE_PRODUCT_COLUMNS)


def daily_catalog_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The daily job: load, quarantine, refresh the dashboard, and log what each day changed."""
    return incremental.daily_run(spark, target or _place(spark, folder, "daily_catalog", "snapshot_files"), *_deliveries(spark, folder))


def distinct_product_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How many different products each brand listed so far and lately, kept up with the daily loads."""
    loaded_root = target or _place(spark, folder, "loaded_products", "snapshot_files")
    loaded = incremental.load_deliveries(spark, loaded_root, *_deliveries(spark, folder))
    reach.update_listed_days(spark, f"{loaded_root}/listed_days", loaded_root, loaded)
    return reach.distinct_product_counts(spark, f"{loaded_root}/listed_days")
