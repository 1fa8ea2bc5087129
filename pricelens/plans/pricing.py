"""What products really cost: price indexes, peers, raised list prices, and what prices do to stock.

The discount that a listing shows depends on its list price, which the seller
sets.  These reports judge discounts by selling prices and stock instead.

Each reduces the listings to one value per product, or per product and day,
first.  Brands, bands and offers, of which one may hold a third of all rows, only
add up those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.bands import band_right_closed
from pricelens.functions.measures import DISCOUNT_SCALE, scaled
from pricelens.operators.quantiles import histogram_ranks, join_on_groups, median_by_bins, type5_quantiles
from pricelens.operators.rollup import last_value, mean_discount_unrounded, product_rollup
from pricelens.operators.sequences import SERIES

#: One offer in quotes; a backslash makes the next character part of it.
_OFFER = r"""(?s:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_OFFER_LIST = rf"^\s*\[\s*(?:{_OFFER}\s*(?:,\s*{_OFFER}\s*)*+)?\]\s*$"


def _percent(part: Column, whole: Column) -> Column:
    """part / whole in percent, unrounded; null if ``whole`` is 0."""
    return F.when(whole != 0, part / whole * 100)


def daily_series(products: DataFrame, usable: Column, *values: str) -> DataFrame:
    """(product_id, snapshot_date, ``values``) from each product's first usable listing order of a day.

    All rows of a product are on one task, so steps along its days need no other shuffle.
    """
    rows = products.where(usable).select("product_id", "snapshot_date", "source_sort", *values).repartition("product_id")
    return (rows.groupBy("product_id", "snapshot_date")
            .agg(F.min_by(F.struct(*values), "source_sort").alias("_row"))
            .select("product_id", "snapshot_date", "_row.*"))


def _by_day() -> Window:
    return Window.partitionBy("product_id").orderBy("snapshot_date")


def matched_price_index(products: DataFrame) -> DataFrame:
    """Daily indexes of selling and list prices over the products listed on both of two neighbouring days.

    An index moves by the geometric mean of its products' price ratios, so each
    product weighs the same, and those that appear or vanish don't move it.
    The first day is 100.
    """
    before = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(F.lit(0)).orderBy("snapshot_date")
    prices = ("price", "mrp")
    steps = daily_series(products, (F.col("price") > 0) & (F.col("mrp") > 0), *prices).select(
        F.col("snapshot_date").alias("day"), F.lag("snapshot_date").over(_by_day()).alias("seen"),
        *[F.log(F.col(p) / F.lag(p).over(_by_day())).alias(p) for p in prices])
    # From here on there is at most one row for each pair of days.
    pairs = (steps.groupBy("day", "seen").agg(F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(p) for p in prices])
             .withColumn("matched", F.coalesce(F.col("seen") == F.max("day").over(before), F.lit(False))))
    days = pairs.groupBy(F.col("day").alias("snapshot_date")).agg(
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).alias("matched_products"),
        *[F.coalesce(F.max(F.when(F.col("matched"), F.col(p) / F.col("n"))), F.lit(0.0)).alias(p) for p in prices])
    return days.select("snapshot_date", "matched_products", (F.exp(F.sum("price").over(upto)) * 100).alias("price_index"),
                       (F.exp(F.sum("mrp").over(upto)) * 100).alias("list_price_index")).orderBy("snapshot_date")


def discount_vs_peer_price(products: DataFrame) -> DataFrame:
    """For each discount band, what its products cost in percent of the median product of their gender and article type."""
    peers = ["gender", "article_type"]
    # Prices are counted in halves, so that the median of two whole prices is whole, too.
    per = products.groupBy("product_id").agg(
        (F.median("price") * 2).cast("long").alias("halves"), mean_discount_unrounded().alias("avg_discount"),
        *[last_value(name).alias(name) for name in peers],
    ).where("halves IS NOT NULL").withColumn("discount_bucket", band_right_closed("avg_discount"))
    usual = type5_quantiles(histogram_ranks(per, peers, "halves"), peers, "halves", {"usual": (1, 2)}).drop("n")
    compared = join_on_groups(per, usual, peers).select(
        "discount_bucket", (F.col("halves") < F.col("usual")).alias("cheaper"), _percent(F.col("halves"), F.col("usual")).alias("ratio"))
    bands = compared.groupBy("discount_bucket").agg(
        F.count(F.lit(1)).alias("products"), _percent(F.count_if("cheaper"), F.count(F.lit(1))).alias("cheaper_pct"))
    middle = median_by_bins(compared, ["discount_bucket"], "ratio", "price_vs_peers_pct")
    return join_on_groups(bands, middle, ["discount_bucket"]).select("discount_bucket", "products", "price_vs_peers_pct", "cheaper_pct")


def brand_revenue_estimate(products: DataFrame) -> DataFrame:
    """What each brand's falling stock brought in, and how much of its list value the discounts gave away.

    Stock that fell from one listed day to the next counts as sold at the earlier day's
    price, by the brand of that day.  A restock takes nothing back.
    """
    values = ("inventory", "price", "mrp")
    usable = F.col("inventory").isNotNull() & F.col("price").isNotNull() & F.col("mrp").isNotNull()
    series = daily_series(products, usable, "brand", *values)
    pairs = series.withColumn("next", F.lead("inventory").over(_by_day())).where("next IS NOT NULL")
    units = F.greatest(F.col("inventory") - F.col("next"), F.lit(0))
    per = pairs.groupBy("brand", "product_id").agg(
        F.sum(units).alias("units"), F.sum(units * F.col("price")).alias("paid"), F.sum(units * F.col("mrp")).alias("listed"))
    return per.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").alias("units_sold"), F.sum("paid").alias("revenue"),
        F.sum("listed").alias("list_value"), _percent(F.sum("listed") - F.sum("paid"), F.sum("listed")).alias("given_away_pct"))


def markup_behind_discount(products: DataFrame) -> DataFrame:
    """Each time a product's discount deepened in a listing order although its price didn't fall."""
    values = ("mrp", "price", "discount_pct")
    series = Window.partitionBy(*SERIES).orderBy("snapshot_date")
    rows = products.where("discount_pct IS NOT NULL").select(
        *SERIES, "snapshot_date", F.lag("snapshot_date").over(series).alias("prev_date"), "brand",
        *[column for v in values for column in (F.lag(v).over(series).alias(f"prev_{v}"), F.col(v))])
    return rows.where("discount_pct > prev_discount_pct AND price >= prev_price")


def offers(text: Column | str) -> Column:
    """The different offers in the text of a list, such as ``['Buy 1 Get 1', "Men's Week"]``.

    Null, blank text and an empty list have none.  Text that isn't such a list is one offer.
    """
    text = F.col(text) if isinstance(text, str) else text
    inside = F.transform(F.regexp_extract_all(text, F.lit(_OFFER), F.lit(0)),
                         lambda quoted: F.regexp_replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), r"(?s)\\(.)", "$1"))
    return (F.when(text.isNull() | text.rlike(r"^\s*$"), F.array().cast("array<string>"))
            .when(text.rlike(_OFFER_LIST), F.array_distinct(inside)).otherwise(F.array(text)))


def promotion_offer_effect(products: DataFrame) -> DataFrame:
    """For each offer shown on listings, and for none: how many products have it, their discount, and how many sell."""
    discount = scaled("discount_pct", DISCOUNT_SCALE)
    shown = products.select("product_id", discount.alias("discount"), F.explode_outer(offers("promotion_tags")).alias("offer"))
    per = shown.groupBy("product_id", "offer").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("discount").alias("total"), F.count("discount").alias("known"))
    sold = product_rollup(products).select("product_id", "sold_anything")
    return per.join(sold, "product_id").groupBy("offer").agg(
        F.sum("rows").alias("listings"), F.count(F.lit(1)).alias("products"),
        F.when(F.sum("known") > 0, F.sum("total") / (F.sum("known") * 10 ** DISCOUNT_SCALE)).alias("avg_discount"),
        _percent(F.sum("sold_anything"), F.count(F.lit(1))).alias("sell_through_pct"))


def price_move_stock_response(products: DataFrame) -> DataFrame:
    """How fast stock falls before and after a product's price is cut, raised or left alone."""
    series = daily_series(products, F.col("price").isNotNull() & F.col("inventory").isNotNull(), "price", "inventory")

    def speed(start: tuple[Column, Column], end: tuple[Column, Column]) -> Column:
        return F.greatest(start[1] - end[1], F.lit(0)) / F.datediff(end[0], start[0])

    now = F.col("snapshot_date"), F.col("inventory")
    earlier, later = (tuple(step(c).over(_by_day()) for c in ("snapshot_date", "inventory")) for step in (F.lag, F.lead))
    change = F.col("price") - F.lag("price").over(_by_day())
    cases = series.select(
        "product_id", F.when(change < 0, "cut").when(change > 0, "rise").when(change == 0, "same").alias("move"),
        speed(earlier, now).alias("before"), speed(now, later).alias("after")).where("before IS NOT NULL AND after IS NOT NULL")
    per = cases.groupBy("move", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("before").alias("before"), F.sum("after").alias("after"),
        F.count_if(F.col("after") > F.col("before")).alias("faster"))
    n = F.sum("n")
    return per.groupBy("move").agg(
        n.alias("cases"), F.count(F.lit(1)).alias("products"), (F.sum("before") / n).alias("units_per_day_before"),
        (F.sum("after") / n).alias("units_per_day_after"), _percent(F.sum("faster"), n).alias("faster_pct"))
