"""Parameters bind as values in SQL over the products table (made-up rows)."""

from __future__ import annotations

from pricelens.sources.sql import run_query

from fixtures import products

QUERY = "SELECT COUNT(*) AS n FROM products WHERE brand = :brand"


def test_parameter_is_a_value(spark):
    df = products(spark, [{"product_id": 1, "brand": "O'Neil & Co"},
                          {"product_id": 2, "brand": "Other"}])
    assert run_query(spark, df, QUERY, {"brand": "O'Neil & Co"}).first().n == 1
    assert run_query(spark, df, QUERY, {"brand": "x' OR '1'='1"}).first().n == 0
    assert run_query(spark, df, QUERY, {"brand": "%"}).first().n == 0
