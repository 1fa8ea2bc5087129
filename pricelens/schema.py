"""Column layout of raw catalog snapshot lines and of the clean products table.

A raw snapshot line carries the 30 columns the scraper writes (product_id
through source_sort) plus where it came from (source_file, line_no).  The clean
``products`` table keeps the 30 columns, with the four flags stored as 0/1
integers and snapshot_date as a date, and adds the derived ``discount_pct``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 columns of a snapshot file, in the scraper's canonical order.
SNAPSHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("product_id", T.LongType()),
    ("brand", T.StringType()),
    ("gender", T.StringType()),
    ("category", T.StringType()),
    ("master_category", T.StringType()),
    ("sub_category", T.StringType()),
    ("article_type", T.StringType()),
    ("mrp", T.LongType()),
    ("price", T.LongType()),
    ("discount", T.LongType()),
    ("discount_type", T.DoubleType()),
    ("discount_display_label", T.StringType()),
    ("coupon_discount", T.DoubleType()),
    ("best_price", T.DoubleType()),
    ("rating", T.DoubleType()),
    ("rating_count", T.LongType()),
    ("list_views", T.LongType()),
    ("inventory", T.LongType()),
    ("available", T.BooleanType()),
    ("sizes", T.StringType()),
    ("has_multiple_sizes", T.BooleanType()),
    ("season", T.StringType()),
    ("is_fast_fashion", T.BooleanType()),
    ("promotion_tags", T.StringType()),
    ("has_promotion", T.BooleanType()),
    ("year", T.LongType()),
    ("preferred_delivery_tag", T.StringType()),
    ("delivery_promise", T.StringType()),
    ("snapshot_date", T.StringType()),
    ("source_sort", T.StringType()),
]

SNAPSHOT_COLUMN_NAMES = [name for name, _ in SNAPSHOT_COLUMNS]

# Flags that arrive as booleans and are stored as 0/1.
FLAG_COLUMNS = ["available", "has_multiple_sizes", "is_fast_fashion", "has_promotion"]

# Where a raw line came from; arrival order is (source_file, line_no).
LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
]

RAW_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SNAPSHOT_COLUMNS + LINEAGE_COLUMNS]
)

# Natural key of a clean snapshot.
PRODUCT_KEY = ["product_id", "snapshot_date", "source_sort"]

# The listing orders the scraper uses; popularity and recommended are organic.
SORT_MODES = ["popularity", "discount", "recommended"]
ORGANIC_SORTS = ["popularity", "recommended"]


def _products_type(name: str, dtype: T.DataType) -> T.DataType:
    if name in FLAG_COLUMNS:
        return T.IntegerType()
    if name == "snapshot_date":
        return T.DateType()
    return dtype


PRODUCTS_SCHEMA = T.StructType(
    [T.StructField(n, _products_type(n, t), True) for n, t in SNAPSHOT_COLUMNS]
    + [T.StructField("discount_pct", T.DoubleType(), True)]
)

PRODUCTS_COLUMN_NAMES = [f.name for f in PRODUCTS_SCHEMA.fields]

# The narrow products view used by the incremental and streaming loads.
CORE_PRODUCT_COLUMNS = [
    "product_id", "snapshot_date", "source_sort", "brand", "mrp", "price",
    "rating", "rating_count", "inventory", "discount_pct",
]

# Delivery manifest of raw files.
SNAPSHOT_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("source_sort", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("byte_size", T.LongType()),
])

BRAND_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_key", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("brand", T.StringType()),
])

SORT_MODES_SCHEMA = T.StructType([
    T.StructField("source_sort", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("is_organic", T.BooleanType()),
    T.StructField("menu_position", T.IntegerType()),
])
