"""Large tables are shuffled once for each thing that a job needs together, and are not sorted before that."""

from __future__ import annotations

import re

import pytest

from pricelens.operators.ingest import clean_snapshots
from pricelens.plans import catalog, corrections, files, incremental, pricing

from fixtures import day, products, raw_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(df, column: str = "product_id") -> list[str]:
    """The shuffles of ``df`` that deal rows out by ``column``, among others."""
    found = re.findall(r"Exchange (\w+\(.*?\)), ([A-Z_]+)", _plan(df))
    return [re.sub(r"#\d+L?", "", by) + " " + why for by, why in found if column in by]


@pytest.fixture(scope="module")
def lines(spark):
    return raw_lines(spark, [dict(source_file=f"f{n % 3}", line_no=n // 2, product_id=n % 4, price=n % 5, inventory=n % 2, snapshot_date="2026-01-12")
                             for n in range(24)])


def test_products_are_cleaned_and_laid_out_by_one_shuffle(lines):
    shuffles = _shuffles(clean_snapshots(lines))
    assert len(shuffles) == 1 and shuffles[0].startswith("rangepartitioning(snapshot_date")


def test_lines_of_a_file_are_counted_without_copying_them(spark):
    checked = spark.createDataFrame(
        [("a", 1, "2026-01-12", None), ("a", 1, "2026-01-12", "no_price"), ("a", 2, "2026-01-13", None), ("b", None, "soon", "bad_date")],
        "source_file string, line_no long, snapshot_date string, reason string")
    counts = incremental._file_counts(checked)
    assert "Expand" not in _plan(counts)
    assert {r["source_file"]: (r["new_lines"], r["quarantined_lines"], len(r["days"])) for r in counts.collect()} == {"a": (2, 1, 2), "b": (0, 0, 0)}


def test_listing_churn_shuffles_by_product_only(spark):
    rows = products(spark, [dict(product_id=1, snapshot_date=day(n)) for n in range(4)])
    assert {s.split(",")[0] for s in _shuffles(catalog.daily_listing_churn(rows))} == {"hashpartitioning(product_id"}
    assert all(s.endswith("REPARTITION_BY_COL") for s in _shuffles(catalog.daily_listing_churn(rows)))


def test_withdrawals_are_reported_without_sorting_lines_first(spark, lines, tmp_path):
    report = corrections.withdrawal_report(spark, str(tmp_path), lines)
    assert [s.split()[-1] for s in _shuffles(report)] == ["REPARTITION_BY_COL"]


def test_stock_around_price_moves_takes_one_shuffle_by_product(spark):
    rows = products(spark, [dict(product_id=1, snapshot_date=day(n), price=9 - n, inventory=9 - n) for n in range(4)])
    assert len(_shuffles(pricing.price_move_stock_response(rows))) == 1


def test_only_lines_of_repeated_keys_are_counted(lines):
    audit = files.duplicate_key_audit(lines)
    assert len([s for s in _shuffles(audit) if s.endswith("REPARTITION_BY_COL")]) == 1
    assert 0 < _plan(audit).find("Expand") < _plan(audit).find("Filter (_rows")  # a plan lists its last step first
