"""Builders of small made-up products and raw-line tables for the tests."""

from __future__ import annotations

import datetime

from pricelens.schema import PRODUCTS_SCHEMA, RAW_SNAPSHOT_SCHEMA

DAY0 = datetime.date(2026, 1, 12)


def day(offset: int) -> datetime.date:
    return DAY0 + datetime.timedelta(days=offset)


def products(spark, rows: list[dict]):
    """A products table; unspecified columns are null (flags 1, brand 'B')."""
    names = [f.name for f in PRODUCTS_SCHEMA.fields]
    defaults = {"brand": "B", "source_sort": "discount", "snapshot_date": DAY0}
    data = []
    for r in rows:
        full = {**defaults, **r}
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, PRODUCTS_SCHEMA)


def raw_lines(spark, rows: list[dict]):
    names = [f.name for f in RAW_SNAPSHOT_SCHEMA.fields]
    defaults = {"brand": "B", "source_sort": "discount", "snapshot_date": "2026-01-12",
                "source_file": "f.csv", "line_no": 1, "mrp": 1000, "price": 500}
    data = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_SNAPSHOT_SCHEMA)
