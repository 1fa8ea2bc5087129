"""Daily loads end in the same tables and the same log however they are split, stopped or repeated."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators.ingest import clean_snapshots
from pricelens.plans import incremental
from pricelens.plans.files import quarantine_bad_rows
from pricelens.schema import CORE_PRODUCT_COLUMNS
from pricelens.sources import store, tables

from compare import rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_incremental_load_resumes_and_converges(spark, sf0001, tmp_path):
    files = tables.snapshot_files(spark, sf0001)
    lines = tables.listing_snapshots(spark, sf0001)
    delivered = lines.join(files.select(F.col("file_name").alias("source_file")).distinct(),
                           "source_file", "left_semi")
    expected = _sorted(clean_snapshots(delivered).select(*CORE_PRODUCT_COLUMNS))
    table = lambda root: _sorted(incremental.products_table(spark, root).select(*CORE_PRODUCT_COLUMNS))

    root = str(tmp_path / "a")
    incremental.load_deliveries(spark, root, files.where("delivery_id % 3 = 0"), lines)
    assert len(table(root)) < len(expected)
    version = incremental.load_deliveries(spark, root, files, lines)
    assert table(root) == expected
    assert incremental.load_deliveries(spark, root, files, lines) == version  # nothing is due

    other = str(tmp_path / "b")
    incremental.load_deliveries(spark, other, files, lines)
    assert table(other) == expected
    assert _sorted(incremental.run_log(spark, other)) == _sorted(incremental.run_log(spark, root))
    assert _sorted(incremental.quarantine_table(spark, root)) == _sorted(quarantine_bad_rows(delivered).distinct())


@pytest.fixture(scope="module")
def deliveries(spark):
    """Files made up for the test that arrive in any order, some twice, and list the same products."""
    rng = random.Random(12)
    names = [f"day{d}/{k}.csv" for d in range(4) for k in range(3)]
    lines = [(name, n, rng.randint(1, 9), f"2026-01-{10 + int(name[3]) + rng.choice([0, 0, 0, 1]):02d}" if rng.random() > 0.1 else "soon",
              "discount", rng.choice([100, 100, 100, None]), rng.choice([50, 70, 150])) for name in names for n in range(1, 9)]
    files = [(i, rng.choice([*names, "never/listed.csv"]), datetime.datetime(2026, 1, rng.randint(12, 17), rng.randint(0, 23), tzinfo=datetime.timezone.utc))
             for i in range(16)]
    frame = spark.createDataFrame(lines + lines[:20], "source_file string, line_no long, product_id long, snapshot_date string, source_sort string, mrp long, price long")
    return lines, files, frame, spark.createDataFrame(files, "delivery_id long, file_name string, received_at timestamp")


def plain_log(lines: list[tuple], files: list[tuple]) -> list[tuple]:
    """The log by loading one day after the other."""
    log, seen, kept = [], set(), {}
    for day in sorted({received.date() for _, _, received in files}):
        today = [name for _, name, received in files if received.date() == day]
        new = set(today) - seen
        seen |= new
        fresh = [line for line in lines if line[0] in new]
        bad = sum(date == "soon" or mrp is None or price > mrp for _, _, _, date, _, mrp, price in fresh)
        before = dict(kept)
        for name, n, product, date, *_ in fresh:
            if date != "soon":
                kept[product, date] = min(kept.get((product, date), (name, n)), (name, n))
        log.append((day, len(today), len(new), len(fresh), bad, len(kept) - len(before), sum(kept[k] != line for k, line in before.items()), len(kept)))
    return log


@pytest.mark.parametrize("parts", [1, 5])
def test_the_log_is_that_of_loading_day_after_day(spark, deliveries, tmp_path, parts):
    lines, files, all_lines, all_files = deliveries
    expected = plain_log(lines, files)
    assert sum(r[6] for r in expected) > 0
    for part in range(parts):  # later parts bring deliveries of days already run
        incremental.load_deliveries(spark, str(tmp_path), all_files.where(F.col("delivery_id") * 7 % parts <= part), all_lines)
    assert list(map(tuple, incremental.run_log(spark, str(tmp_path)).collect())) == expected


def test_a_daily_run_makes_up_for_a_stopped_one(spark, deliveries, tmp_path):
    _, _, lines, files = deliveries
    root = str(tmp_path)
    incremental.load_deliveries(spark, root, files, lines)  # stopped before the dashboard was refreshed
    log = incremental.daily_run(spark, root, files, lines)
    dashboard = store.current_version(spark, f"{root}/dashboard")
    assert spark.read.parquet(f"{dashboard}/catalog_summary").first()["total_products"] == incremental.products_table(spark, root).select("product_id").distinct().count()
    assert _sorted(incremental.daily_run(spark, root, files, lines)) == _sorted(log)
    assert store.current_version(spark, f"{root}/dashboard") == dashboard


def test_no_deliveries(spark, deliveries, tmp_path):
    _, _, lines, files = deliveries
    assert incremental.daily_run(spark, str(tmp_path), files.limit(0), lines).collect() == []
