"""Brand texts, approximate figures and the sell-through model against plain versions of the same."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from pricelens import jobs
from pricelens.plans import brands, monitoring
from pricelens.sources import tables

from fixtures import day, products


def test_brand_texts_linked_through_chains_of_products(spark):
    rng = random.Random(3)
    chain = [(i, f"b{i + step:03d}") for i in range(40) for step in (0, 1)]  # 41 texts in one chain
    loose = [(1000 + rng.randrange(60), f"c{rng.randrange(50):02d}") for _ in range(60)] + [(5000, "alone"), (5001, None)]
    found = {r.brand: (r.canonical, r.component_size, r.products) for r in
             brands.brand_alias_components(products(spark, [dict(product_id=p, brand=b) for p, b in chain + loose])).collect()}
    groups = {b: {b} for _, b in chain + loose if b}
    of_product = defaultdict(set)
    for product, brand in chain + loose:
        if brand:
            of_product[product].add(brand)
    for linked in of_product.values():
        whole = set().union(*(groups[b] for b in linked))
        groups.update(dict.fromkeys(whole, whole))
    own = Counter(b for linked in of_product.values() for b in linked)
    assert found == {b: (min(whole), len(whole), own[b]) for b, whole in groups.items()}


def test_spelling_variants_and_requests(spark):
    texts = ["Vell Mora", "vell  mora ", "VELL MORA", "VELL MORA", "Éclat", "eclat", " ", "50% off_"]
    table = products(spark, [dict(product_id=i, brand=b) for i, b in enumerate(texts)])
    variants = {r.norm_brand: (r.variants, r.variant_list, r.products, r.rows) for r in brands.brand_spelling_variants(table).collect()}
    assert variants["vell mora"] == (3, ["VELL MORA", "Vell Mora", "vell  mora "], 4, 4)
    assert set(variants) == {"vell mora", "éclat", "eclat", "", "50% off_"}
    asked = ["Vell Mora", "vell mora", "ÉCLAT", "  ", " ", "50% off%", "%", None, "' OR 1=1"]
    requests = spark.createDataFrame([(i, datetime.datetime(2026, 1, 1), b) for i, b in enumerate(asked)],
                                     "request_id long, requested_at timestamp, brand string")
    assert [(r.resolved_brand, r.match) for r in brands.request_brand_resolution(table, requests).collect()] == [
        ("Vell Mora", "exact"), ("VELL MORA", "normalized"), ("Éclat", "normalized"), (None, "none"), (" ", "exact"),
        (None, "none"), (None, "none"), (None, "null"), (None, "none")]


def test_approximate_figures_stay_within_their_errors(spark, sf001):
    lines = tables.listing_snapshots(spark, sf001)
    rows = lines.select("snapshot_date", "source_sort", "product_id", "brand").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r.snapshot_date[:10], r.source_sort].add(r.product_id)
    found = {(str(r.snapshot_date), r.source_sort): r.approx_products for r in monitoring.approx_daily_distinct_products(lines).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - len(ids)) <= 0.03 * len(ids) for k, ids in exact.items())
    counts = Counter(r.brand for r in rows if r.brand is not None)
    heavy = {r.brand: r.est_rows for r in monitoring.approx_brand_heavy_hitters(lines).collect()}
    assert heavy == {b: n for b, n in counts.items() if n >= 0.01 * sum(counts.values())}
    table = jobs.products(spark, sf001)
    values = defaultdict(list)
    for r in table.where("discount_pct IS NOT NULL").select("source_sort", "discount_pct").collect():
        values[r.source_sort].append(r.discount_pct)
    for r in monitoring.approx_discount_quantiles(table).collect():
        seen = values.pop(r.source_sort)
        assert (r.n, r.min_value, r.max_value) == (len(seen), min(seen), max(seen))
        for q, v in ((0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert sum(x <= v for x in seen) >= int((q - 0.01) * r.n) and sum(x >= v for x in seen) >= int((1 - q - 0.01) * r.n)
    assert not values
