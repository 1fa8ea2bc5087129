"""Brand pages answer the brand profile from the stored dashboard datasets,
with the same result as computing it from the products table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators.ingest import clean_snapshots
from pricelens.plans import dashboard, pipelines
from pricelens.sources import tables

from compare import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_stored_brand_summary_equals_brand_summary(spark, request, folder):
    products = clean_snapshots(tables.listing_snapshots(spark, request.getfixturevalue(folder)))
    root = tempfile.mkdtemp(prefix="pricelens-dash-")
    counts = pipelines.dashboard_refresh(spark, products, root)
    # the lookup table is stored beside the datasets, not reported as one
    assert sorted(r[0] for r in counts.collect()) == sorted(dashboard.DASHBOARD_DATASETS)

    ranked = (products.where(F.col("brand").isNotNull()).groupBy("brand").count()
              .orderBy(F.col("count").desc(), "brand").collect())
    brands = [ranked[0]["brand"], ranked[-1]["brand"], "no such brand", ""]
    for brand in brands:
        assert rows_of_spark(pipelines.stored_brand_summary(spark, root, brand)) == \
            rows_of_spark(dashboard.brand_summary(products, brand)), brand
