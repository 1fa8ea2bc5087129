"""Readers for the workload's Parquet tables.

Each table is read under its explicit schema, so columns are matched by name
and a file written with another column order or fewer columns still loads
(absent columns read as null).  Reads are lazy: Catalyst prunes the columns a
query does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.schema import (
    BRAND_REQUESTS_SCHEMA, RAW_SNAPSHOT_SCHEMA, SNAPSHOT_FILES_SCHEMA,
    SORT_MODES_SCHEMA,
)

TABLE_SCHEMAS = {
    "listing_snapshots": RAW_SNAPSHOT_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "brand_requests": BRAND_REQUESTS_SCHEMA,
    "sort_modes": SORT_MODES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """A table is one Parquet file or folder named ``<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """A digest of a table's files (paths, sizes, modification times).

    Any rewrite of the table changes it, so stored results derived from the
    table can be reused exactly while it is unchanged.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    status = fs.getFileStatus(path)
    parts = []
    if status.isDirectory():
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    else:
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:32]


def listing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_snapshots")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def brand_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brand_requests")


def sort_modes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sort_modes")
