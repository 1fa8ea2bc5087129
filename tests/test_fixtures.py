"""Hand-built edge cases: band edges, discount rounding, stock paths,
continuity cohorts, brand rules, box statistics and brand parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import bands, measures
from pricelens.operators import ingest
from pricelens.operators.quantiles import box_statistics
from pricelens.plans import batch_reports as batch, catalog
from pricelens.plans import dashboard

from fixtures import day, products, raw_lines


def test_band_edges(spark):
    values = [-5.0, 0.0, 39.9, 40.0, 60.0, 75.0, 75.1, 100.0, 105.0, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = df.select(
        "p",
        bands.band_inclusive("p").alias("a"),
        bands.band_left_closed("p").alias("b"),
        bands.band_right_closed("p").alias("c"),
    ).collect()
    table = {r.p: (r.a, r.b, r.c) for r in got}
    assert table[-5.0] == ("<40%", "<40%", None)
    assert table[0.0] == ("<40%", "<40%", None)
    assert table[39.9] == ("<40%", "<40%", "<40%")
    assert table[40.0] == ("40-60%", "40-60%", "<40%")
    assert table[60.0] == ("40-60%", "60-75%", "40-60%")
    assert table[75.0] == ("60-75%", "75%+", "60-75%")
    assert table[75.1] == ("75%+", "75%+", "75%+")
    assert table[100.0] == ("75%+", "75%+", "75%+")
    assert table[105.0] == ("75%+", "75%+", None)
    assert table[None] == (None, "75%+", None)


@pytest.mark.parametrize("mrp,price,expected", [
    (1000, 600, 40.0), (400, 351, 12.2), (2000, 721, 64.0), (1000, 1000, 0.0),
    (1000, 1050, -5.0), (0, 0, None), (0, 100, None), (None, 100, None), (100, None, None),
])
def test_discount_derivation(spark, mrp, price, expected):
    df = spark.createDataFrame([(mrp, price)], "mrp long, price long")
    (got,) = df.select(ingest.discount_pct()).first()
    assert got == expected


def test_exact_mean_rounds_ties_away_from_zero(spark):
    # 0.05 and -0.05 are exact ties at one decimal; float sums would drift
    df = spark.createDataFrame([(0.1,), (0.0,), (-0.1,), (0.0,)], "x double")
    pos = spark.createDataFrame([(0.1,), (0.0,)], "x double")
    neg = spark.createDataFrame([(-0.1,), (0.0,)], "x double")
    assert pos.agg(measures.mean_rounded("x", 1, 2)).first()[0] == 0.1
    assert neg.agg(measures.mean_rounded("x", 1, 2)).first()[0] == -0.1
    assert df.agg(measures.mean_rounded("x", 1, 2)).first()[0] == 0.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(measures.mean_rounded("x", 1, 2)).first()[0] is None


def test_ingest_keeps_earliest_line_per_key_and_rejects_bad_dates(spark):
    raw = raw_lines(spark, [
        {"product_id": 1, "source_file": "a.csv", "line_no": 2, "price": 400},
        {"product_id": 1, "source_file": "a.csv", "line_no": 1, "price": 500, "available": True},
        {"product_id": 1, "source_file": "a.csv", "line_no": 1, "price": 500, "available": True},
        {"product_id": 1, "source_file": "b.csv", "line_no": 1, "price": 300,
         "snapshot_date": "2026-01-12 10:00:00"},
        {"product_id": 1, "source_file": "a.csv", "line_no": 3, "price": 500,
         "source_sort": "popularity", "available": False},
        {"product_id": 2, "source_file": "b.csv", "line_no": 2, "price": 700,
         "snapshot_date": "2026-01-13T08:00:00"},
    ])
    out = {(r.product_id, str(r.snapshot_date), r.source_sort): r
           for r in ingest.clean_snapshots(raw).collect()}
    assert len(out) == 3
    assert out[(1, "2026-01-12", "discount")].price == 500
    assert out[(1, "2026-01-12", "discount")].available == 1
    assert out[(1, "2026-01-12", "popularity")].available == 0
    assert out[(2, "2026-01-13", "discount")].available is None
    bad = raw_lines(spark, [{"product_id": 3, "snapshot_date": "2026-13-45"}])
    with pytest.raises(Exception, match="unparseable snapshot_date"):
        ingest.clean_snapshots(bad).collect()


def _path(pid, inventories, sort="discount"):
    return [{"product_id": pid, "snapshot_date": day(i), "source_sort": sort,
             "inventory": inv, "mrp": 1000, "price": 500, "discount_pct": 50.0}
            for i, inv in enumerate(inventories)]


def _listed(pid, days, rating=4.0, sorts=("discount",), discount=50.0, brand="B"):
    return [{"product_id": pid, "snapshot_date": day(d), "source_sort": s, "rating": rating,
             "rating_count": 3, "discount_pct": discount, "brand": brand, "price": 500,
             "mrp": 1000, "inventory": 5}
            for d in range(days) for s in sorts]


def test_continuity_cohorts_and_stable_vs_transient(spark):
    rows = (_listed(1, 4, sorts=("discount", "popularity", "recommended"))
            + _listed(2, 5) + _listed(3, 14) + _listed(4, 20) + _listed(5, 21)
            + _listed(6, 16, rating=0.0))
    df = products(spark, rows)
    cohorts = {r.continuity_cohort: r.unique_products for r in batch.continuity_cohorts(df).collect()}
    assert cohorts == {"Transient (1-4d)": 1, "Short (5-9d)": 1, "Medium (10-14d)": 1,
                       "Stable (15-20d)": 2, None: 1}
    order = [r.continuity_cohort for r in batch.continuity_cohorts(df).collect()]
    assert order[-1] is None
    svt = {(r.disc_bucket, r.cohort): r.unique_products
           for r in batch.stable_vs_transient(df).collect()}
    assert svt == {("40-60%", "Transient (1-4d)"): 1, ("40-60%", "Stable (15-20d)"): 1}


def test_row_weighted_cohort_mean(spark):
    rows = ([{"product_id": 1, "snapshot_date": day(d), "discount_pct": 80.0} for d in range(3)]
            + [{"product_id": 2, "snapshot_date": day(0), "discount_pct": 40.0}])
    (r,) = batch.continuity_cohorts(products(spark, rows)).collect()
    assert r.avg_discount_pct == 70.0


def _brand(name, pid, sort="discount"):
    return {"product_id": pid, "brand": name, "source_sort": sort, "discount_pct": 80.0,
            "rating": 4.0, "rating_count": 1, "price": 100, "mrp": 500}


def test_discount_only_brands_not_in_semantics(spark):
    rows = ([_brand("A", i) for i in range(3)] + [_brand("B2", 10 + i) for i in range(2)]
            + [_brand("C", 20 + i) for i in range(3)] + [_brand("C", 20, "popularity")])
    got = [r.brand for r in batch.discount_only_brands(products(spark, rows)).collect()]
    assert got == ["A"]
    with_null = rows + [{**_brand(None, 99, "popularity")}]
    assert batch.discount_only_brands(products(spark, with_null)).count() == 0


def test_top_brands_ties_do_not_extend(spark):
    rows = [_brand(f"brand{i:02d}", i) for i in range(12)]
    got = [r.brand for r in batch.top_brands_by_sort(products(spark, rows)).collect()]
    assert got == [f"brand{i:02d}" for i in range(10)]


def test_unique_prices_are_per_brand(spark):
    fixed = [{"product_id": i, "brand": "F", "mrp": 4999, "price": 499, "discount_pct": 90.0,
              "snapshot_date": day(d)} for i in range(5) for d in range(3)]
    five = [{"product_id": 10 + i, "brand": "G", "mrp": 1000, "price": 100 * (i + 1),
             "discount_pct": 50.0, "rating": 0.0} for i in range(5)]
    got = {r.brand: r for r in dashboard.list_price_detector(products(spark, fixed + five)).collect()}
    assert got["F"].unique_prices_seen == 1 and got["F"].discount_range == 0.0
    assert got["G"].unique_prices_seen == 5 and got["G"].avg_rating is None
    scatter = [r.brand for r in dashboard.brand_discount_vs_rating(products(spark, fixed + five)).collect()]
    assert "G" not in scatter


def test_box_statistics_type5(spark):
    df = spark.createDataFrame([("s", v) for v in [10, 20, 30, 40, 50, 60, 70, 200]],
                               "g string, v long")
    r = box_statistics(df, ["g"], "v").first()
    assert (r.n, r.q1, r.median, r.q3) == (8, 25.0, 45.0, 65.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (10.0, 70.0, 1)
    one = spark.createDataFrame([("s", 5)], "g string, v long")
    r1 = box_statistics(one, ["g"], "v").first()
    assert (r1.n, r1.q1, r1.median, r1.q3, r1.outliers) == (1, 5.0, 5.0, 5.0, 0)


def test_brand_parameter_is_a_value(spark):
    # made-up brand names, including text shaped like an injection attempt
    rows = ([_brand("O'Neil & Co", i) for i in range(2)] + [_brand("Other", 5)])
    df = products(spark, rows)
    assert dashboard.brand_trend(df, "O'Neil & Co").first().products_listed == 2
    assert dashboard.brand_trend(df, "x' OR '1'='1").count() == 0
    assert dashboard.brand_trend(df, "%").count() == 0
    summary = dashboard.brand_summary(df, "x' OR '1'='1").collect()
    assert len(summary) == 1
    assert summary[0].avg_discount is None
    assert (summary[0].unique_products, summary[0].unique_prices_seen, summary[0].days_appeared) == (0, 0, 0)


def test_flag_percent_counts_nulls_in_denominator(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "f int")
    assert df.agg(measures.flag_percent(F.col("f"))).first()[0] == 33.3


def test_products_per_discount_band(spark):
    rows = [(1, 10.0), (1, 40.0), (2, 40.0), (2, 60.0), (3, 75.0), (3, 75.1), (4, None), (4, None)]
    df = products(spark, [{"product_id": p, "discount_pct": d, "snapshot_date": day(i)} for i, (p, d) in enumerate(rows)])
    assert [tuple(r) for r in batch.discount_distribution(df).collect()] == [
        (None, 1, 25.0), ("<40%", 1, 12.5), ("40-60%", 2, 37.5), ("60-75%", 1, 12.5), ("75%+", 1, 12.5)]
    assert [tuple(r) for r in dashboard.discount_band_products(df).collect()] == [
        ("<40%", 1), ("40–60%", 2), ("60–75%", 1), ("75%+", 1), (None, 1)]


def test_discount_bands_of_each_day(spark):
    rows = [(1, 10.0, 0), (1, 39.9, 0), (2, 60.0, 0), (3, None, 0), (1, 76.0, 1)]
    df = products(spark, [{"product_id": p, "discount_pct": d, "snapshot_date": day(i)} for p, d, i in rows])
    assert [tuple(r) for r in catalog.daily_discount_distribution(df).collect()] == [
        (day(0), "discount", None, 1, 1, 25.0), (day(0), "discount", "40-60%", 1, 1, 25.0), (day(0), "discount", "<40%", 1, 2, 50.0),
        (day(1), "discount", "75%+", 1, 1, 100.0)]
