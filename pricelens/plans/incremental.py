"""Daily loads of newly delivered snapshot files, with a log of what each day changed.

A load takes the deliveries that it doesn't know yet, whenever they arrived, and loads each of
their files once.  It rewrites only the snapshot days that the new lines touch, and
commits all tables together.  A stopped load therefore leaves nothing behind, and the next one
starts from the last commit.

Everything stored is a function of the deliveries known so far.  A key keeps its earliest line
in arrival order (source_file, line_no), which no order of loading changes.  The log follows from the
day on which each file first arrived: for every snapshot day, ``changes`` counts the keys that each
run day added or gave another line.  Deliveries that turn up late for a day already run thus
correct the log from that day on.

The commit names the folders of these tables:

* ``products`` and ``arrivals`` (the key and place of every line), one folder for each snapshot day;
* ``changes``, the counts of each snapshot day by run day;
* ``deliveries``, ``files`` (counts of lines and the snapshot days of each file) and ``quarantine``, one folder for each load.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.dates import try_day
from pricelens.operators.ingest import conform, first_arrivals_by_day, normalise, with_discount
from pricelens.plans.files import QUARANTINE_COLUMNS, quarantine_reason
from pricelens.plans.pipelines import dashboard_refresh
from pricelens.schema import LINEAGE_COLUMNS, PRODUCT_KEY, PRODUCTS_SCHEMA, RAW_SNAPSHOT_SCHEMA
from pricelens.sources.store import Version, commit, latest, replace

_LINE = [T.StructField(name, kind) for name, kind in LINEAGE_COLUMNS]
_SCHEMAS = {
    "products": T.StructType([*PRODUCTS_SCHEMA, *_LINE]),
    "arrivals": T.StructType([*(PRODUCTS_SCHEMA[name] for name in PRODUCT_KEY), *_LINE]),
    "changes": "snapshot_date date, run_date date, new_keys long, replaced_keys long",
    "deliveries": "delivery_id long, file_name string, run_date date",
    "files": "file_name string, new_lines long, quarantined_lines long, days array<date>",
    "quarantine": T.StructType([*(RAW_SNAPSHOT_SCHEMA[name] for name in QUARANTINE_COLUMNS[:-1]), T.StructField("reason", T.StringType())]),
}
BY_DAY = ("products", "arrivals", "changes")


def run_date(received_at: str = "received_at") -> Column:
    """The UTC day of a time, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(received_at) / F.lit(86_400_000_000)).cast("int"))


def stored(spark: SparkSession, root: str, table: str, version: Version | None, days: list[str] | None = None) -> DataFrame:
    """A table as of ``version``; of those stored by snapshot day, only ``days`` if given."""
    folders = version.content[table] if version else {}
    if isinstance(folders, dict):
        folders = [folder for day, folder in folders.items() if days is None or day in days]
    reader = spark.read.schema(_SCHEMAS[table])
    return reader.parquet(*[f"{root}/{folder}" for folder in folders]) if folders else spark.createDataFrame([], _SCHEMAS[table])


def _changes(arrivals: DataFrame, first_day: DataFrame) -> DataFrame:
    """Keys that each run day added to a snapshot day, and those whose kept line it replaced."""
    line = (arrivals.join(first_day, F.col("source_file") == F.col("file_name"))
            .select(*PRODUCT_KEY, "run_date", "source_file", "line_no").repartition(*PRODUCT_KEY)  # the window needs it, too
            .groupBy(*PRODUCT_KEY, "run_date").agg(F.min(F.struct("source_file", "line_no")).alias("line")))
    before = Window.partitionBy(*PRODUCT_KEY).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    return (line.withColumn("kept", F.min("line").over(before)).groupBy("snapshot_date", "run_date")
            .agg(F.count_if(F.col("kept").isNull()).alias("new_keys"), F.count_if(F.col("line") < F.col("kept")).alias("replaced_keys")))


def _file_counts(checked: DataFrame) -> DataFrame:
    """For each file its lines, those with a reason to be set aside, and its snapshot days; repeated lines count once."""
    lines = (checked.groupBy("source_file", "line_no").agg(F.bool_or(F.col("reason").isNotNull()).alias("bad")).groupBy("source_file")
             .agg(F.count("line_no").alias("new_lines"), F.count_if(F.col("bad") & F.col("line_no").isNotNull()).alias("quarantined_lines")))
    days = (checked.select("source_file", try_day("snapshot_date").alias("day")).distinct()
            .groupBy("source_file").agg(F.collect_set("day").alias("days")))
    return lines.join(days, "source_file")


def load_deliveries(spark: SparkSession, root: str, files: DataFrame, lines: DataFrame) -> Version | None:
    """Load the deliveries of ``files`` that the tables at ``root`` don't have, and return the version that has them.

    ``lines`` holds the raw lines of all files.  Lines without a valid day have no key and go to the quarantine only.
    """
    base = latest(spark, root)
    known = stored(spark, root, "deliveries", base)
    folder = f"load={uuid.uuid4().hex}"
    store = lambda table, rows: rows.write.parquet(f"{root}/{folder}/{table}")
    read = lambda table: spark.read.schema(_SCHEMAS[table]).parquet(f"{root}/{folder}/{table}")

    store("deliveries", files.join(known, "delivery_id", "left_anti").select("delivery_id", "file_name", run_date().alias("run_date")))
    pending = read("deliveries")
    if pending.isEmpty():
        return base
    new_files = pending.select("file_name").distinct().join(known, "file_name", "left_anti")
    # Not stored in between: each step below reads the columns that it needs from the lines themselves.
    new_lines = conform(lines).join(new_files, F.col("source_file") == F.col("file_name"), "left_semi")
    checked = new_lines.withColumn("reason", quarantine_reason())
    store("quarantine", checked.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS).distinct())
    store("files", new_files.join(_file_counts(checked), F.col("file_name") == F.col("source_file"), "left").select(
        "file_name", F.coalesce("new_lines", F.lit(0)).alias("new_lines"), F.coalesce("quarantined_lines", F.lit(0)).alias("quarantined_lines"),
        F.coalesce("days", F.array().cast("array<date>")).alias("days")))

    # A known file may turn out to have arrived earlier, which changes the log of its snapshot days.
    first_day = lambda deliveries: deliveries.groupBy("file_name").agg(F.min("run_date").alias("run_date"))
    before, now = first_day(known), first_day(known.unionByName(pending))
    changed = now.join(before, ["file_name", "run_date"], "left_anti")
    every_file = stored(spark, root, "files", base).unionByName(read("files"))
    touched = every_file.join(changed, "file_name", "left_semi").select(F.explode("days").alias("day")).distinct()
    days = sorted(str(row["day"]) for row in touched.collect())  # one row for each day of the calendar at most

    def merge(table: str, merged: DataFrame) -> None:
        merged.withColumn("_day", F.col("snapshot_date")).write.partitionBy("_day").parquet(f"{root}/{folder}/{table}")

    if days:
        fresh = with_discount(normalise(new_lines, strict=False)).where("snapshot_date IS NOT NULL")
        together = lambda table: stored(spark, root, table, base, days).unionByName(fresh.select(*_SCHEMAS[table].names))
        merge("products", first_arrivals_by_day(together("products")))
        merge("arrivals", together("arrivals").repartitionByRange("snapshot_date", "product_id").distinct())
        merge("changes", _changes(spark.read.schema(_SCHEMAS["arrivals"]).parquet(f"{root}/{folder}/arrivals"), now).repartitionByRange("snapshot_date"))

    content = {table: dict(base.content[table]) if base else {} for table in BY_DAY}
    content |= {table: [*(base.content[table] if base else []), f"{folder}/{table}"] for table in _SCHEMAS if table not in BY_DAY}
    for table in BY_DAY:
        content[table] |= {day: f"{folder}/{table}/_day={day}" for day in days}
    return commit(spark, root, content, base)


def products_table(spark: SparkSession, root: str, version: Version | None = None) -> DataFrame:
    """The products table of all loaded deliveries."""
    return stored(spark, root, "products", version or latest(spark, root)).select(*PRODUCTS_SCHEMA.names)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all loaded files that fail a check, with the reason."""
    return stored(spark, root, "quarantine", latest(spark, root))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each day on which files arrived: what came, and what it changed in the products table."""
    version = latest(spark, root)
    deliveries, files, changes = (stored(spark, root, table, version) for table in ("deliveries", "files", "changes"))
    first_day = deliveries.groupBy("file_name").agg(F.min("run_date").alias("run_date"))
    parts = [
        deliveries.groupBy("run_date").agg(F.count(F.lit(1)).alias("deliveries")),
        first_day.join(files, "file_name").groupBy("run_date").agg(
            F.count(F.lit(1)).alias("new_files"), F.sum("new_lines").alias("new_lines"), F.sum("quarantined_lines").alias("quarantined_lines")),
        changes.groupBy("run_date").agg(F.sum("new_keys").alias("new_keys"), F.sum("replaced_keys").alias("replaced_keys"))]
    log = reduce(lambda a, b: a.join(b, "run_date", "left"), parts).fillna(0)
    upto = Window.partitionBy(F.lit(0)).orderBy("run_date")  # one row for each day
    return log.withColumn("products_rows", F.sum("new_keys").over(upto)).orderBy("run_date")


def daily_run(spark: SparkSession, root: str, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load what was delivered since the last run, refresh the dashboard and return the log of all days.

    The dashboard's datasets lie at ``<root>/dashboard``.  A run that stopped before they were
    refreshed is made up for by the next one.
    """
    version = load_deliveries(spark, root, files, lines)
    done = latest(spark, f"{root}/refreshed")
    if version and (done is None or done.content != version.number):
        dashboard_refresh(spark, products_table(spark, root, version), f"{root}/dashboard")
        replace(spark, f"{root}/refreshed", version.number)
    return run_log(spark, root)
