"""How many different products each brand, and the catalog, listed over any span of days.

Distinct counts of single days can't be added up, as most products are listed again
the next day.  So the listed days of each product are kept as bits, one number for each
product, brand and month.  A new day only sets its bits in the month that it belongs to.
Any count follows from the bits, and no day's products are read twice.

The months lie at one place each.  The commit names them, and for each day the folder of the
loaded products that its bits were taken from.  A day that was loaded again, because a file
arrived late, is known by its new folder, and its bits are set anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.incremental import stored
from pricelens.sources.store import Version, commit, latest

SCHEMA = "month date, brand string, product_id long, days long"


def listed_days(products: DataFrame) -> DataFrame:
    """The days on which ``products`` lists each product of a brand, as bits of a number for each month."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("snapshot_date") - 1)
    return (products.groupBy(F.trunc("snapshot_date", "month").alias("month"), "brand", "product_id")
            .agg(F.bit_or(bit).alias("days")))


def _months(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(*[f"{root}/{folder}" for folder in folders]) if folders else spark.createDataFrame([], SCHEMA)


def update_listed_days(spark: SparkSession, root: str, loaded_root: str, loaded: Version | None) -> Version | None:
    """Bring the bits at ``root`` up to the version ``loaded`` of the daily loads at ``loaded_root``.

    Reads the products of days that are new or were loaded again, and the bits of their months.
    """
    base = latest(spark, root)
    done = base.content if base else {"days": {}, "months": {}}
    now = loaded.content["products"] if loaded else {}
    days = sorted(day for day in now if done["days"].get(day) != now[day])
    if not days:
        return base
    months = {day[:7] for day in days}
    again = {month: sum(1 << int(day[8:]) - 1 for day in days if day[:7] == month) for month in months}
    replaced = F.create_map(*[F.lit(x) for month, bits in again.items() for x in (month, bits)])
    kept = (_months(spark, root, [done["months"][month] for month in months & done["months"].keys()])
            .withColumn("days", F.col("days").bitwiseAND(F.bitwise_not(replaced[F.date_format("month", "yyyy-MM")].cast("long")))))
    merged = (kept.unionByName(listed_days(stored(spark, loaded_root, "products", loaded, days)))
              .groupBy("month", "brand", "product_id").agg(F.bit_or("days").alias("days")).where("days != 0"))
    folder = f"update={uuid.uuid4().hex}"
    (merged.withColumn("_month", F.date_format("month", "yyyy-MM")).repartitionByRange("_month", "brand", "product_id")
     .write.partitionBy("_month").parquet(f"{root}/{folder}"))
    return commit(spark, root, {"days": now, "months": done["months"] | {month: f"{folder}/_month={month}" for month in months}}, base)


def _listed_within(first: Column, last: Column) -> Column:
    """Whether a row's bits have a day from ``first`` to ``last``."""
    low, high = F.greatest(F.datediff(first, "month"), F.lit(0)), F.least(F.datediff(last, "month"), F.lit(30))
    upto = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)
    return (high >= low) & (F.col("days").bitwiseAND(upto(high + 1) - upto(low)) != 0)


def distinct_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """(scope, brand, products, last_30_days, last_7_days, last_day): different products listed so far and lately.

    One row for each brand, null included, with the scope ``brand``, and one for all brands together with
    the scope ``catalog``.  The spans end with the last day of the catalog.
    """
    version = latest(spark, root)
    rows = _months(spark, root, list(version.content["months"].values()) if version else [])
    last = F.lit(max(version.content["days"]) if version else None).cast("date")
    spans = {"last_30_days": 30, "last_7_days": 7, "last_day": 1}
    rows = rows.select("brand", "product_id", *[_listed_within(F.date_sub(last, n - 1), last).alias(name) for name, n in spans.items()])
    both = (rows.withColumn("scope", F.lit("brand"))
            .unionByName(rows.withColumns({"scope": F.lit("catalog"), "brand": F.lit(None).cast("string")})))
    products = both.groupBy("scope", "brand", "product_id").agg(*[F.bool_or(name).alias(name) for name in spans])
    return products.groupBy("scope", "brand").agg(
        F.count("product_id").alias("products"),
        *[F.count_if(F.col(name) & F.col("product_id").isNotNull()).alias(name) for name in spans]).orderBy("scope", "brand")
