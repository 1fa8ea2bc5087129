"""Streaming ingest of snapshot lines into the products table.

Lines may arrive in any order and in any number of micro-batches.  Each
micro-batch keeps the earliest line of each of its keys and adds those lines to the table
as a folder of its own.  Keeping the earliest line is a minimum, so folding the folders
together when the table is read gives the same rows as cleaning all lines at
once, and a micro-batch neither reads nor rewrites what is already there.  No
streaming state is needed, and all work is done in the JVM.

``compact_products`` folds the folders into one table now and then, which keeps
reads short.  Every view is a report over the current table, so late and
repeated lines correct it by themselves.  A micro-batch replayed after a failure replaces its own folder, and the
stream's checkpoint (``<root>/_checkpoint``) holds its progress: a restart neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.ingest import conform, first_arrivals_by_day, keep_first_arrival, normalise, with_discount
from pricelens.operators.rollup import product_rollup
from pricelens.plans.batch_reports import daily_trend
from pricelens.plans.dashboard import catalog_summary
from pricelens.plans.load import load_summary
from pricelens.schema import CORE_PRODUCT_COLUMNS, RAW_SNAPSHOT_SCHEMA
from pricelens.streaming.sources import file_stream, path_exists

#: What is stored for each key: the row and its place in arrival order.
STORED_COLUMNS = [*CORE_PRODUCT_COLUMNS, "source_file", "line_no"]


def read_snapshot_stream(spark: SparkSession, source: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot lines as a stream of the Parquet files at ``source``.

    ``source`` is a folder that receives new files, or a single file (then its
    folder is watched for that file name only).
    """
    return file_stream(spark, source, RAW_SNAPSHOT_SCHEMA, files_per_trigger)


def normalised_lines(raw: DataFrame) -> DataFrame:
    return with_discount(normalise(conform(raw)))


def _write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    (keep_first_arrival(batch.select(*STORED_COLUMNS))
     .write.mode("overwrite").parquet(f"{root}/changelog/batch_id={batch_id}"))
    (batch.sparkSession.range(1).select(F.lit(batch_id).alias("committed"))
     .write.mode("overwrite").parquet(f"{root}/committed/batch_id={batch_id}"))


def run_snapshot_stream(spark: SparkSession, source: str, root: str,
                        files_per_trigger: int | None = None) -> None:
    """Consume every file available under ``source`` and stop.

    Rerunning with the same ``root`` resumes from its checkpoint and takes
    only files not yet processed.
    """
    lines = normalised_lines(read_snapshot_stream(spark, source, files_per_trigger))
    query = (lines.writeStream
             .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _compacted_upto(spark: SparkSession, root: str) -> int | None:
    """The highest batch id folded into a finished compaction, if any."""
    if not path_exists(spark, f"{root}/compactions"):
        return None
    return spark.read.parquet(f"{root}/compactions").agg(F.max("folded_through")).first()[0]


def _stored_rows(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """Rows still to fold: the latest compaction plus later batches.

    ``batch_id`` is a partition column, so the batches a compaction already
    holds (and, with ``through``, batches after it) are pruned from the scan.
    """
    done = spark.read.parquet(f"{root}/committed").select("batch_id")
    rows = spark.read.parquet(f"{root}/changelog").join(done, "batch_id", "left_semi")
    if through is not None:
        rows = rows.where(F.col("batch_id") <= through)
    upto = _compacted_upto(spark, root)
    if upto is None:
        return rows.select(*STORED_COLUMNS)
    folded = spark.read.schema(rows.select(*STORED_COLUMNS).schema).parquet(f"{root}/compacted/upto={upto}")
    return folded.unionByName(rows.where(F.col("batch_id") > upto).select(*STORED_COLUMNS))


def compact_products(spark: SparkSession, root: str) -> int | None:
    """Fold the batches committed so far into one table partitioned by snapshot day.

    Folding the previous compaction together with the batches after it gives the
    same table as folding all batches, so each compaction reads only what is new
    since the last one, and that one's table.  The new table counts once it is recorded in ``compactions``:
    readers never see a half-written one, a failed run leaves the previous
    compaction in force, and rerunning it is safe, also while the stream runs.
    Folded batch folders are no longer read and can be removed by the table's
    retention policy.  Returns the highest batch id folded in, or None when no
    batch is committed yet.
    """
    if not path_exists(spark, f"{root}/committed"):
        return None
    upto = spark.read.parquet(f"{root}/committed").agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _compacted_upto(spark, root):
        return upto
    # ranges split a large day over many tasks while each task
    # holds few days, so files stay large and few
    (first_arrivals_by_day(_stored_rows(spark, root, upto))
     .write.mode("overwrite").partitionBy("snapshot_date")
     .parquet(f"{root}/compacted/upto={upto}"))
    (spark.range(1).select(F.lit(upto).alias("folded_through"))
     .write.mode("overwrite").parquet(f"{root}/compactions/upto={upto}"))
    return upto


def products_view(spark: SparkSession, root: str) -> DataFrame:
    """The current products table: per key, the earliest line that ever arrived."""
    return keep_first_arrival(_stored_rows(spark, root)).select(*CORE_PRODUCT_COLUMNS)


def load_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """The post-load check per listing order."""
    return load_summary(products_view(spark, root))


def catalog_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """The one-row catalog headline figures."""
    return catalog_summary(products_view(spark, root))


def daily_trend_view(spark: SparkSession, root: str) -> DataFrame:
    """The daily trend per listing order."""
    return daily_trend(products_view(spark, root))


def product_rollup_view(spark: SparkSession, root: str) -> DataFrame:
    """The current stock path and band of every product."""
    return product_rollup(products_view(spark, root)).select(
        "product_id", "first_inventory", "last_inventory", "max_inventory", "days_present", "avg_discount",
        "sold_anything", "restock_flag", "discount_bucket")
