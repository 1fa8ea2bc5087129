"""Correcting what was loaded and published: faulty files taken back, and every figure that readers saw."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.measures import DISCOUNT_SCALE, RATING_SCALE, round_sum_ratio, scaled
from pricelens.operators.ingest import ARRIVAL_ORDER, conform, first_arrivals_by_day, normalise, with_discount
from pricelens.plans.files import delivery_manifest_check
from pricelens.plans.incremental import run_date
from pricelens.schema import PRODUCT_KEY, PRODUCTS_COLUMN_NAMES, PRODUCTS_SCHEMA
from pricelens.sources.store import commit, latest


def _dated(lines: DataFrame) -> DataFrame:
    """The lines that have a key; those without a valid day have none."""
    return normalise(conform(lines), strict=False).where("snapshot_date IS NOT NULL")


# -- withdrawn files ----------------------------------------------------------------

def faulty_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_name) of the files with a delivery that its lines contradict."""
    checked = delivery_manifest_check(files, lines)
    return checked.where("NOT count_ok OR date_mismatch_rows > 0 OR sort_mismatch_rows > 0").select("file_name").distinct()


def _withdrawn(spark: SparkSession, root: str) -> DataFrame:
    version = latest(spark, root)
    reader = spark.read.schema("file_name string")
    return reader.parquet(f"{root}/{version.content['withdrawn']}") if version else spark.createDataFrame([], "file_name string")


def withdraw_files(spark: SparkSession, root: str, lines: DataFrame, names: DataFrame) -> None:
    """Take the files in ``names`` (file_name) out of the products table at ``root``, which is made if there is none yet.

    A key whose line goes gets its earliest line among the files that stay.  Only
    the snapshot days of newly withdrawn files are made anew; the other days keep their
    files.  Withdrawn files stay withdrawn, so the order of withdrawals doesn't matter.
    """
    base, folder = latest(spark, root), f"v={uuid.uuid4().hex}"
    names.select("file_name").union(_withdrawn(spark, root)).distinct().write.parquet(f"{root}/{folder}/withdrawn")
    gone = spark.read.schema("file_name string").parquet(f"{root}/{folder}/withdrawn")
    rows = _dated(lines)
    of_files = lambda some: F.col("source_file") == some["file_name"]
    staying = rows.join(gone, of_files(gone), "left_anti")
    days = dict(base.content["days"]) if base else {}
    if base:
        new = gone.join(_withdrawn(spark, root), "file_name", "left_anti")
        touched = [row[0] for row in rows.join(new, of_files(new), "left_semi").select("snapshot_date").distinct().collect()]
        staying = staying.where(F.col("snapshot_date").isin(touched))
        days = {day: place for day, place in days.items() if day not in map(str, touched)}
    (with_discount(first_arrivals_by_day(staying)).select(*PRODUCTS_COLUMN_NAMES).withColumn("_day", F.col("snapshot_date"))
     .write.partitionBy("_day").parquet(f"{root}/{folder}/products"))
    written = spark.read.schema("product_id long, _day date").parquet(f"{root}/{folder}/products").select("_day").distinct().collect()
    days |= {str(row["_day"]): f"{folder}/products/_day={row['_day']}" for row in written}  # one entry for each day of the calendar
    commit(spark, root, {"withdrawn": f"{folder}/withdrawn", "days": days}, base)


def corrected_products(spark: SparkSession, root: str) -> DataFrame:
    """The products table without the withdrawn files."""
    version = latest(spark, root)
    places = [f"{root}/{place}" for place in version.content["days"].values()] if version else []
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(*places) if places else spark.createDataFrame([], PRODUCTS_SCHEMA)


def withdrawal_report(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """For each file, whether it was withdrawn, and how many products rows it gives with all files and without the withdrawn."""
    gone = _withdrawn(spark, root).withColumn("withdrawn", F.lit(True))
    marked = lambda rows: rows.join(gone, F.col("source_file") == F.col("file_name"), "left").withColumn(
        "withdrawn", F.coalesce("withdrawn", F.lit(False))).drop("file_name")
    line = F.struct(*ARRIVAL_ORDER)
    kept = marked(_dated(lines).select(*PRODUCT_KEY, *ARRIVAL_ORDER)).repartition(*PRODUCT_KEY).groupBy(*PRODUCT_KEY).agg(
        F.min(line).alias("before"), F.min(F.when(~F.col("withdrawn"), line)).alias("after"))
    counts = (kept.groupBy(F.col("before.source_file").alias("was"), F.col("after.source_file").alias("now")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.inline(F.array(F.struct(F.col("was").alias("source_file"), F.col("n").alias("before"), F.lit(0).cast("long").alias("after")),
                                       F.struct(F.col("now").alias("source_file"), F.lit(0).cast("long").alias("before"), F.col("n").alias("after")))))
              .groupBy("source_file").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")))
    return (marked(lines.select("source_file").distinct()).join(counts, "source_file", "left")
            .select("source_file", "withdrawn", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after")))


# -- published figures --------------------------------------------------------------

#: What the daily trend averages: the column, its stored decimals and those of the mean.
_AVERAGED = {"avg_discount": ("discount_pct", DISCOUNT_SCALE, 1), "avg_rating": ("rating", RATING_SCALE, 3), "avg_inventory": ("inventory", 0, 0)}


def published_figure_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of the daily trend, with the day on which it was first published.

    A file counts from the UTC day of its first delivery.  The products table of each day is never
    made: each key tells on which days it came or changed its line, and what that
    added to the sums behind the figures.  Running sums then give the figures of all days.
    """
    first = files.groupBy("file_name").agg(F.min(run_date()).alias("published_date"))
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    values = {name: scaled(rated if column == "rating" else column, scale) for name, (column, scale, _) in _AVERAGED.items()}
    rows = with_discount(_dated(lines)).select(*PRODUCT_KEY, F.struct(*ARRIVAL_ORDER, *[v.alias(n) for n, v in values.items()]).alias("line"))
    arrived = (rows.join(first, F.col("line.source_file") == F.col("file_name"))
               .groupBy(*PRODUCT_KEY, "published_date").agg(F.min("line").alias("line")))
    earlier = Window.partitionBy(*PRODUCT_KEY).orderBy("published_date").rowsBetween(Window.unboundedPreceding, -1)
    moved = arrived.withColumn("old", F.min("line").over(earlier)).where("old IS NULL OR line < old")

    pair = ["snapshot_date", "source_sort"]
    added = {"products_listed": F.col("old").isNull().cast("long")}
    for name in _AVERAGED:
        new, old = F.col(f"line.{name}"), F.col(f"old.{name}")
        added[f"{name}_sum"] = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
        added[f"{name}_count"] = new.isNotNull().cast("long") - old.isNotNull().cast("long")
    daily = moved.groupBy(*pair, "published_date").agg(*[F.sum(change).alias(name) for name, change in added.items()])
    upto = Window.partitionBy(*pair).orderBy("published_date")
    totals = daily.select(*pair, "published_date", *[F.sum(name).over(upto).alias(name) for name in added])
    figures = totals.select(*pair, "published_date", "products_listed", *[
        round_sum_ratio(F.col(f"{name}_sum"), F.col(f"{name}_count"), scale, decimals).alias(name)
        for name, (_, scale, decimals) in _AVERAGED.items()])
    shown = F.struct("products_listed", *_AVERAGED)
    return (figures.withColumn("_shown", shown).withColumn("_before", F.lag("_shown").over(upto))
            .where(~F.col("_shown").eqNullSafe(F.col("_before"))).drop("_shown", "_before"))
