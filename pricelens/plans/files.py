"""Checks on raw deliveries: the file manifest, header layouts, arrival
lateness, repeated keys and rows that cannot be loaded.

Line-level inputs are first reduced per file or per key (never skewed: a file
holds at most a few thousand lines, a key a few copies), then joined to the
manifest, which has one row per delivered file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import day_text, try_day
from pricelens.schema import SNAPSHOT_COLUMN_NAMES, SORT_MODES

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def delivery_rank() -> Column:
    """Position of a delivery among deliveries of the same file, from 1."""
    w = Window.partitionBy("file_name").orderBy("received_at", "delivery_id")
    return F.row_number().over(w)


def hours_after_day_end(ts: Column, day: Column) -> Column:
    """Hours from the end of ``day`` (next midnight, UTC) to ``ts``.

    Computed on epoch microseconds, so it does not depend on the session
    time zone.
    """
    end = (F.unix_date(day).cast("long") + 1) * F.lit(_MICROS_PER_DAY)
    return (F.unix_micros(ts) - end).cast("double") / _MICROS_PER_HOUR


def delivery_manifest_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each delivery against its lines: counts, date and order agreement, repeats."""
    per_file = (lines.groupBy("source_file", day_text("snapshot_date").alias("_day"),
                              F.col("source_sort").alias("_sort"))
                .agg(F.count_distinct("line_no").alias("_lines")))
    joined = files.join(per_file, files["file_name"] == per_file["source_file"], "left")
    per_delivery = joined.groupBy("delivery_id").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("found_rows"),
        F.coalesce(F.sum(F.when(~F.col("_day").eqNullSafe(F.col("snapshot_date")), F.col("_lines"))),
                   F.lit(0)).alias("date_mismatch_rows"),
        F.coalesce(F.sum(F.when(~F.col("_sort").eqNullSafe(F.col("source_sort")), F.col("_lines"))),
                   F.lit(0)).alias("sort_mismatch_rows"),
    )
    ranked = files.select("delivery_id", "file_name", "row_count",
                          delivery_rank().cast("int").alias("delivery_number"))
    return (ranked.join(per_delivery, "delivery_id")
            .select("delivery_id", "file_name", "row_count",
                    F.col("found_rows").cast("long").alias("found_rows"),
                    (F.col("row_count") == F.col("found_rows")).alias("count_ok"),
                    F.col("date_mismatch_rows").cast("long").alias("date_mismatch_rows"),
                    F.col("sort_mismatch_rows").cast("long").alias("sort_mismatch_rows"),
                    "delivery_number")
            .orderBy("delivery_id"))


def header_layout_groups(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered files grouped by header layout, with files, deliveries and lines."""
    names = F.split(F.col("header"), ",")
    canonical = F.array(*[F.lit(c) for c in SNAPSHOT_COLUMN_NAMES])
    layouts = files.groupBy("header").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("deliveries"))
    lines_per_file = lines.groupBy("source_file").agg(F.count_distinct("line_no").alias("_lines"))
    file_headers = files.select("header", "file_name").distinct()
    lines_per_header = (file_headers.join(lines_per_file,
                                          file_headers["file_name"] == lines_per_file["source_file"])
                        .groupBy("header").agg(F.sum("_lines").alias("lines")))
    return (layouts.join(lines_per_header, "header", "left")
            .select("header", "files", "deliveries",
                    F.size(names).cast("int").alias("columns"),
                    F.filter(canonical, lambda c: ~F.array_contains(names, c)).alias("missing_columns"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))
            .orderBy("header"))


def file_arrival_lateness(files: DataFrame) -> DataFrame:
    """How late each delivery arrived after its listed day, and repeats."""
    day = F.to_date("snapshot_date")
    late = hours_after_day_end(F.col("received_at"), day)
    out = files.select(
        "delivery_id", "file_name", day.alias("day"), "source_sort", "received_at",
        late.alias("lateness_hours"),
        delivery_rank().cast("int").alias("delivery_rank"),
    )
    return (out.select("*", (F.col("delivery_rank") > 1).alias("is_repeat"),
                       F.col("file_name").contains("rescrape").alias("is_rescrape"),
                       (F.col("lateness_hours") > 24).alias("late"))
            .orderBy("delivery_id"))


def late_lines_by_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per day and order: clean keys first known only after 24 or 48 hours."""
    arrival = files.groupBy("file_name").agg(F.min("received_at").alias("_arrived"))
    keyed = (lines.select("product_id", try_day("snapshot_date").alias("snapshot_date"),
                          "source_sort", "source_file")
             .where(F.col("snapshot_date").isNotNull()))
    keys = (keyed.join(arrival, keyed["source_file"] == arrival["file_name"], "left")
            .groupBy("product_id", "snapshot_date", "source_sort")
            .agg(F.min("_arrived").alias("_arrived")))
    delay = hours_after_day_end(F.col("_arrived"), F.col("snapshot_date"))
    return (keys.groupBy("snapshot_date", "source_sort").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(delay > 24).alias("after_24h"),
        F.count_if(delay > 48).alias("after_48h"),
        F.count_if(F.col("_arrived").isNull()).alias("unknown_arrival"),
        F.max(delay).alias("max_delay_hours"),
    ).orderBy("snapshot_date", "source_sort"))


def duplicate_key_audit(lines: DataFrame) -> DataFrame:
    """Keys seen on more than one raw line, and whether the copies disagree.

    Identical copies of one line (same file and line number) count once.  Lines
    are shuffled once, and only those whose key came more than once are counted.  The
    distinct counts are planned as a two-level aggregate (per key and value,
    then per key), so a key repeated in a great many copies is never held as
    one set in memory.
    """
    key = ["product_id", "snapshot_date", "source_sort"]
    keyed = lines.select(
        "product_id", try_day("snapshot_date").alias("snapshot_date"), "source_sort",
        "source_file", "line_no", "price", "inventory").repartition(*key)
    repeated = keyed.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("_rows > 1")
    line = F.struct("source_file", "line_no")
    per_key = repeated.groupBy(*key).agg(
        F.count_distinct(line).cast("long").alias("copies"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.min(line).alias("_kept"),
        F.count_distinct("price").cast("long").alias("distinct_prices"),
        F.count_distinct("inventory").cast("long").alias("distinct_inventories"),
    ).where(F.col("copies") > 1)
    return (per_key.select(
        "product_id", "snapshot_date", "source_sort", "copies", "files",
        F.col("_kept.source_file").alias("kept_file"),
        F.col("_kept.line_no").alias("kept_line"),
        "distinct_prices", "distinct_inventories",
        ((F.col("distinct_prices") > 1) | (F.col("distinct_inventories") > 1)).alias("conflicting"),
    ).orderBy("product_id", "snapshot_date", "source_sort"))


def quarantine_reason(sorts=SORT_MODES) -> Column:
    """The first check a raw line fails, or null when it passes every check."""
    mrp, price = F.col("mrp"), F.col("price")
    return (F.when(try_day("snapshot_date").isNull(), "bad_date")
            .when(~F.coalesce(F.col("source_sort").isin(list(sorts)), F.lit(False)), "unknown_sort")
            .when(mrp.isNull() | price.isNull(), "no_price")
            .when(mrp <= 0, "bad_mrp")
            .when(price > mrp, "price_above_mrp"))


QUARANTINE_COLUMNS = ["source_file", "line_no", "product_id", "snapshot_date",
                      "source_sort", "reason"]


def quarantine_bad_rows(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot give a usable priced snapshot, with the reason.

    Depends on each line alone: a narrow filter, no shuffle.
    """
    return (lines.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))
