"""Raw snapshot lines → the clean ``products`` table.

Steps, all declarative so Catalyst prunes unused columns down to the scan:

1. conform: select the 30 snapshot columns by name under the explicit schema
   (absent optional columns become null);
2. normalise: the day from the first ten characters of snapshot_date (a
   malformed value fails the load), flags as 0/1;
3. de-duplicate: per key (product_id, day, source_sort) keep the earliest line in
   arrival order (source_file, line_no) -- a minimum per key, taken after the one
   shuffle, which also brings the rows into the order in which they are stored;
4. derive discount_pct = rint((mrp - price) / mrp * 100 * 10) / 10, never
   clamped, null when mrp is 0 or a price is missing.

The key is small (a product is seen at most a few times per day and order), so
the shuffle has no hot partitions even when one brand holds a third of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import strict_day, try_day
from pricelens.schema import (
    FLAG_COLUMNS, LINEAGE_COLUMNS, PRODUCT_KEY, PRODUCTS_COLUMN_NAMES,
    SNAPSHOT_COLUMNS,
)

ARRIVAL_ORDER = ["source_file", "line_no"]


def conform(raw: DataFrame) -> DataFrame:
    """Snapshot columns by name, cast to the declared types; missing ones null."""
    present = set(raw.columns)
    cols = []
    for name, dtype in SNAPSHOT_COLUMNS + LINEAGE_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def discount_pct(mrp: Column | str = "mrp", price: Column | str = "price") -> Column:
    """Percent off list price, one decimal, ties to even, not clamped."""
    m = F.col(mrp) if isinstance(mrp, str) else mrp
    p = F.col(price) if isinstance(price, str) else price
    ratio = F.when(m != 0, (m - p).cast("double") / m.cast("double"))
    return F.rint(ratio * 100 * 10) / 10


def normalise(rows: DataFrame, strict: bool = True) -> DataFrame:
    """Day as a date and flags as 0/1 on conformed raw lines."""
    day = strict_day("snapshot_date") if strict else try_day("snapshot_date")
    flags = {c: F.col(c).cast("int") for c in FLAG_COLUMNS}
    return rows.withColumns({"snapshot_date": day, **flags})


def keep_first_arrival(rows: DataFrame, key=PRODUCT_KEY, order=ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the earliest in ``order``.  Identical copies count once.

    The kept row is the minimum of (order..., values...) per key.  As an
    aggregate it combines map-side, so a key delivered in a great many copies
    is reduced inside every task before the shuffle instead of being gathered
    whole on one task, as a ranking window would.  Ties on ``order`` resolve
    to the smallest values, so the result does not depend on partitioning.
    """
    fields = [*order, *[c for c in rows.columns if c not in key and c not in order]]
    first = F.col("_first")
    return (rows.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_first"))
            .select(*key, *[first.getField(c).alias(c) for c in fields])
            .select(*rows.columns))


def first_arrivals_by_day(rows: DataFrame) -> DataFrame:
    """``keep_first_arrival`` for tables stored by day: the rows come out in ranges of (snapshot_date, product_id).

    Whole rows are shuffled once, for both the choice of a line and the layout,
    and only sorted afterwards, within one range at a time.  Sorting them before
    the shuffle would spill the input to disk once it outgrows the memory of the tasks.
    """
    ranges = rows.repartitionByRange("snapshot_date", "product_id")
    return keep_first_arrival(ranges, key=["snapshot_date", "product_id", "source_sort"])


def with_discount(rows: DataFrame) -> DataFrame:
    return rows.withColumn("discount_pct", discount_pct())


def clean_snapshots(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The products table (31 columns) from raw snapshot lines, in ranges of days as it is stored."""
    rows = normalise(conform(raw), strict=strict)
    return with_discount(first_arrivals_by_day(rows)).select(*PRODUCTS_COLUMN_NAMES)
