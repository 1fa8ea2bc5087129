"""Files taken back in any order leave the table that the remaining files give; published figures can be reproduced."""

from __future__ import annotations

import datetime

from pricelens import jobs
from pricelens.operators.ingest import clean_snapshots
from pricelens.plans import corrections
from pricelens.plans.batch_reports import daily_trend

from compare import rows_of_spark
from fixtures import raw_lines


def _table(df):
    return sorted(rows_of_spark(df), key=str)


def _lines(spark):
    """Made-up lines of four files: f1 to f3 list one product on one day, and only f3 lists the second day."""
    return raw_lines(spark, [
        dict(source_file=f"f{n}", line_no=line, product_id=product, price=100 * n, snapshot_date=day, inventory=n)
        for n, line, product, day in ((1, 1, 7, "2026-01-12"), (2, 1, 7, "2026-01-12"), (3, 1, 7, "2026-01-12 08:00"),
                                      (3, 2, 7, "2026-01-13"), (2, 2, 8, "2026-01-12"), (4, 1, 9, "someday"), (4, 2, 9, "2026-01-14"))])


def test_withdrawals_together_one_by_one_or_twice(spark, tmp_path):
    lines = _lines(spark)
    names = lambda *files: spark.createDataFrame([(f,) for f in files], "file_name string")
    staying = lines.where("source_file NOT IN ('f1', 'f3') AND snapshot_date <> 'someday'")
    corrections.withdraw_files(spark, str(tmp_path / "together"), lines, names("f1", "f3"))
    for file in ("f3", "f1", "f3", "unknown"):
        corrections.withdraw_files(spark, str(tmp_path / "single"), lines, names(file))
    expected = _table(clean_snapshots(staying))
    for root in ("together", "single"):
        assert _table(corrections.corrected_products(spark, str(tmp_path / root))) == expected
        report = corrections.withdrawal_report(spark, str(tmp_path / root), lines)
        assert _table(report) == [("f1", True, 1, 0), ("f2", False, 1, 2), ("f3", True, 1, 0), ("f4", False, 1, 1)]


def test_withdrawing_every_file_and_no_file(spark, tmp_path):
    lines = _lines(spark).where("snapshot_date <> 'someday'")
    none, every = lines.where("false").selectExpr("source_file file_name"), lines.selectExpr("source_file file_name")
    corrections.withdraw_files(spark, str(tmp_path), lines, none)
    assert _table(corrections.corrected_products(spark, str(tmp_path))) == _table(clean_snapshots(lines))
    corrections.withdraw_files(spark, str(tmp_path), lines, every)
    assert corrections.corrected_products(spark, str(tmp_path)).isEmpty()


def test_latest_figures_equal_the_trend_of_all_delivered_files(spark, sf0001):
    files, lines = jobs._deliveries(spark, sf0001)
    history = corrections.published_figure_history(files, lines)
    latest = {}
    for row in sorted(history.collect(), key=lambda r: r.published_date):
        latest[row.snapshot_date, row.source_sort] = tuple(row)[3:]
    delivered = lines.join(files.selectExpr("file_name source_file").distinct(), "source_file", "left_semi")
    assert latest == {tuple(r)[:2]: tuple(r)[2:] for r in daily_trend(clean_snapshots(delivered, strict=False)).collect()}


def test_late_file_adds_a_version_and_a_repeat_does_not(spark):
    at = lambda d: datetime.datetime(2026, 1, d, 12, tzinfo=datetime.timezone.utc)
    files = spark.createDataFrame([("f2", at(12)), ("f2", at(13)), ("f1", at(15))], "file_name string, received_at timestamp")
    found = corrections.published_figure_history(files, _lines(spark)).orderBy("published_date").collect()
    # f1 came late, but stands before f2 in arrival order, so its line is the kept one from then on
    assert [(r.published_date.day, r.products_listed, r.avg_discount) for r in found] == [(12, 2, 80.0), (15, 2, 85.0)]
