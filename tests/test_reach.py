"""Distinct counts kept as bits of listed days, and the comparison of two tables by key ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.plans import incremental, oracle, reach
from pricelens.sources import store, tables

from compare import assert_same, duck
from fixtures import day, products


def _load(spark, root, rows):
    """A new version of loaded products at ``root`` with ``rows`` (day offset, brand, product) in place of their days."""
    base = store.latest(spark, root)
    days = dict(base.content["products"]) if base else {}
    for offset in {r[0] for r in rows}:
        folder = f"day{offset}-{len(list(rows))}-{base.number if base else 0}"
        lines = products(spark, [{"snapshot_date": day(offset), "brand": b, "product_id": p} for o, b, p in rows if o == offset])
        lines.withColumns({"source_file": F.lit("f"), "line_no": F.lit(1).cast("long")}).write.parquet(f"{root}/{folder}")
        days[str(day(offset))] = folder
    return store.commit(spark, root, {"products": days}, base)


def _plain(rows):
    last = max(r[0] for r in rows)
    found = {}
    for scope in ("brand", "catalog"):
        for brand in {b for _, b, _ in rows} if scope == "brand" else {None}:
            own = [(o, p) for o, b, p in rows if scope == "catalog" or b == brand]
            found[scope, brand] = tuple(len({p for o, p in own if p is not None and last - o < n}) for n in (10_000, 30, 7, 1))
    return found


def _counts(spark, root):
    return {(r[0], r[1]): tuple(r[2:]) for r in reach.distinct_product_counts(spark, root).collect()}


def test_new_and_repeated_days_change_the_counts(spark, tmp_path):
    rng = random.Random(4)
    loaded, root = str(tmp_path / "loaded"), str(tmp_path / "bits")
    rows = lambda offsets: [(o, rng.choice(["A", "B", None]), rng.choice([*range(9), None])) for o in offsets for _ in range(4)]
    first = rows([0, 3, 18, 19, 20, 40])  # three months
    reach.update_listed_days(spark, root, loaded, _load(spark, loaded, first))
    assert _counts(spark, root) == _plain(first)
    late = rows([3, 44])  # one day again with other rows, and a new one
    version = reach.update_listed_days(spark, root, loaded, _load(spark, loaded, late))
    assert _counts(spark, root) == _plain([r for r in first if r[0] != 3] + late)
    assert reach.update_listed_days(spark, root, loaded, store.latest(spark, loaded)) == version


def test_only_new_days_are_read(spark, tmp_path, monkeypatch):
    loaded, root = str(tmp_path / "loaded"), str(tmp_path / "bits")
    reach.update_listed_days(spark, root, loaded, _load(spark, loaded, [(0, "A", 1), (1, "A", 2)]))
    asked = []
    monkeypatch.setattr(reach, "stored", lambda *args: asked.append(args[-1]) or incremental.stored(*args))
    reach.update_listed_days(spark, root, loaded, _load(spark, loaded, [(2, "A", 2)]))
    assert asked == [[str(day(2))]]


def test_counts_without_loads(spark, tmp_path):
    assert reach.update_listed_days(spark, str(tmp_path), str(tmp_path), None) is None
    assert _counts(spark, str(tmp_path)) == {}


def test_counts_match_the_reference(spark, sf0001, tmp_path):
    found = jobs.distinct_product_counts(spark, sf0001, str(tmp_path))
    assert_same(found, duck(sf0001), oracle.reference_sql("distinct_product_counts"))


def _compared(source, target):
    """Counts of each listing order, key by key."""
    found = {}
    for sort in {k[2] for k in source} | {k[2] for k in target}:
        s, t = ({k: v for k, v in side.items() if k[2] == sort} for side in (source, target))
        counts = len(s), len(t), len(s.keys() - t.keys()), len(t.keys() - s.keys()), sum(s[k] != t[k] for k in s.keys() & t.keys())
        found[sort] = (*counts, counts[2:] == (0, 0, 0))
    return found
