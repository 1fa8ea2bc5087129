"""Price, offer and stock reports on small made-up products."""

from __future__ import annotations

import statistics

import pytest

from pricelens.operators.quantiles import median_by_bins
from pricelens.plans import pipelines, pricing

from fixtures import day, products


def test_index_follows_only_products_of_both_days(spark):
    rows = [dict(product_id=1, snapshot_date=day(d), price=p, mrp=1000) for d, p in ((0, 100), (3, 200), (4, 200))]
    rows += [dict(product_id=2, snapshot_date=day(d), price=p, mrp=m) for d, p, m in ((0, 100, 500), (3, 50, 2000))]
    rows += [dict(product_id=3, snapshot_date=day(3), price=9999, mrp=9999),  # appears: no match yet
             dict(product_id=3, snapshot_date=day(4), price=0, mrp=9999),  # no usable price
             dict(product_id=4, snapshot_date=day(9), price=5, mrp=5)]  # no match at all
    found = [tuple(r) for r in pricing.matched_price_index(products(spark, rows)).collect()]
    assert [r[:2] for r in found] == [(day(0), 0), (day(3), 2), (day(4), 1), (day(9), 0)]
    assert [r[2] for r in found] == pytest.approx([100, 100, 100, 100])
    assert [r[3] for r in found] == pytest.approx([100, 200, 200, 200])


@pytest.mark.parametrize("text,offers", [
    (None, []), ("  ", []), ("[ ]", []),
    ("['Buy 1, Get 1']", ["Buy 1, Get 1"]),
    ("""[ "Men's Week" ,'New',  'New' ]""", ["Men's Week", "New"]),
    (r"['it\'s on', 'a \\ b', '']", ["it's on", r"a \ b", ""]),
    ("['a\nb']", ["a\nb"]),
    ("Sale", ["Sale"]), ("['open", ["['open"]), ("['a' 'b']", ["['a' 'b']"]), ("['a',]", ["['a',]"]),
])
def test_offers_in_a_list(spark, text, offers):
    (found,) = spark.createDataFrame([(text,)], "t string").select(pricing.offers("t")).first()
    assert found == offers


def test_long_lists_of_offers(spark):
    names = [f"offer {i} " + "x" * 2000 for i in range(3000)]
    (found,) = spark.createDataFrame([(str(names),)], "t string").select(pricing.offers("t")).first()
    assert found == names


def test_median_of_many_values_by_bins(spark):
    values = {"a": [1.5, 1.5, 2.25, 90.0], "b": [-3.5], "c": [0.1, 0.2, 0.3, 7.0, 7.0], None: [5.0, 1000.0]}
    table = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("a", None), ("d", None)], "g string, v double")
    found = {r.g: r.m for r in median_by_bins(table, ["g"], "v", "m").collect()}
    assert found == {g: statistics.median(vs) for g, vs in values.items()}


def test_restock_takes_no_sales_back(spark):
    stock = [10, 7, 20, 18]
    rows = [dict(product_id=1, snapshot_date=day(d), inventory=n, price=50, mrp=100) for d, n in enumerate(stock)]
    rows += [dict(product_id=2, snapshot_date=day(0), inventory=5, price=1, mrp=1, brand="single day")]
    assert [tuple(r) for r in pricing.brand_revenue_estimate(products(spark, rows)).collect()] == [("B", 1, 5, 250, 500, 50.0)]


def test_speed_of_stock_around_a_price_cut(spark):
    rows = [dict(product_id=1, snapshot_date=day(d), inventory=n, price=p) for d, n, p in ((0, 100, 50), (2, 98, 40), (3, 90, 40))]
    assert [tuple(r) for r in pricing.price_move_stock_response(products(spark, rows)).collect()] == [("cut", 1, 1, 1.0, 8.0, 100.0)]


def test_findings_without_products(spark, tmp_path):
    found = {r.finding: (r.stated, r.measured) for r in pipelines.findings_recheck(spark, products(spark, []), str(tmp_path / "f")).collect()}
    assert found == {name: (stated, 0.0 if name == "discount_only_brands" else None) for name, stated in pipelines.FINDINGS.items()}


def test_findings_of_a_small_catalog(spark, tmp_path):
    rows = [dict(product_id=i, snapshot_date=day(d), discount_pct=80.0 if i < 3 else 50.0, inventory=9 - d * (i == 1), price=5, mrp=9, rating_count=4)
            for i in range(1, 5) for d in range(2)]
    found = {r.finding: r.measured for r in pipelines.findings_recheck(spark, products(spark, rows), str(tmp_path / "f")).collect()}
    assert (found["products_above_70"], found["deep_sell_through"], found["median_discount"]) == (50.0, 50.0, 65.0)
    assert (found["discount_sort_reviews"], found["popularity_reviews"], found["transient_discount"]) == (4.0, None, 65.0)
    assert found["discount_only_brands"] == 1.0
