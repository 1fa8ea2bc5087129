"""Products stored for the pages of single brands.

A brand's rows lie in one folder of ``GROUPS``, chosen by a hash of the brand, and next to each
other within it.  A page reads that folder only, and of its files those parts whose
statistics admit the brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schema import CORE_PRODUCT_COLUMNS
from pricelens.sources.store import publish_version, read_current

GROUPS = 64


def _group(brand: Column) -> Column:
    return F.pmod(F.xxhash64(brand), F.lit(GROUPS)).cast("int")


def publish_brand_pages(spark: SparkSession, products: DataFrame, root: str) -> None:
    """Replace the table at ``root``.  A large brand is dealt out to several files by day."""
    def write(rows: DataFrame, path: str) -> None:
        order = ["brand_group", "brand", "snapshot_date", "product_id"]
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("brand_group").parquet(path)

    publish_version(spark, products.select(*CORE_PRODUCT_COLUMNS, _group(F.col("brand")).alias("brand_group")), root, write)


def brand_rows(spark: SparkSession, root: str, brand: str) -> DataFrame:
    """The products rows of one brand, compared exactly."""
    rows = read_current(spark, root).where(F.col("brand_group") == _group(F.lit(brand)))
    return rows.where(F.col("brand") == brand).select(*CORE_PRODUCT_COLUMNS)
