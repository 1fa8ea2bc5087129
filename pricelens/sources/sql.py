"""Parameterised SQL over the products table, with stored answers.

Dashboard queries bind their parameters (a brand, say) as named markers, so a
value is never spliced into the query text: quotes and wildcards in a brand
name stay plain characters.

``StoredAnswers`` keeps each answer under its text, its values and the version of
the table, so a question that returns is read back, and one about a table that
was replaced since is answered anew.
"""

from __future__ import annotations

import hashlib
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.store import latest, publish_version, read_current

#: Expressions whose value depends on when they are evaluated.
_CLOCK = re.compile(r"\b(now|current_date|current_timestamp|current_time|curdate|localtimestamp|unix_timestamp)\b", re.IGNORECASE)


def run_query(spark: SparkSession, products: DataFrame, text: str,
              params: dict[str, Any] | None = None, view: str = "products") -> DataFrame:
    """Run ``text`` with ``:name`` markers bound from ``params``.

    ``products`` is visible to the query as ``view``.
    """
    products.createOrReplaceTempView(view)
    return spark.sql(text, args=params or {})


class StoredAnswers:
    """Answers to questions about one table, stored below ``root``.

    ``version`` names the state of the table; it has to change whenever the rows do.
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, version: str) -> None:
        self.spark, self.root, self.products, self.version = spark, root, products, version

    def ask(self, text: str, params: dict[str, Any] | None = None) -> DataFrame:
        """The rows and columns that ``text`` asks for, in its order if it gives one.

        A marker without a value is an error, as in ``run_query``.  Answers that depend on chance or the time of
        day are not stored.
        """
        params = params or {}
        values = sorted((name, type(value).__name__, repr(value)) for name, value in params.items())
        zone = self.spark.conf.get("spark.sql.session.timeZone")
        place = f"{self.root}/{hashlib.sha256(repr((text, values, zone, self.version)).encode()).hexdigest()}"
        answer = run_query(self.spark, self.products, text, params)
        plan = answer._jdf.queryExecution().analyzed()
        if not plan.deterministic() or _CLOCK.search(text):
            return answer
        # Positions stand in for names, which may repeat; the row's place keeps an order that the text asks for.
        if latest(self.spark, place) is None:
            numbered = answer.toDF(*[f"c{i}" for i in range(len(answer.columns))])
            publish_version(self.spark, numbered.withColumn("place", F.monotonically_increasing_id()), place)
        stored = read_current(self.spark, place)
        if answer._jdf.queryExecution().optimizedPlan().outputOrdering().nonEmpty():
            stored = stored.orderBy("place")
        return stored.drop("place").toDF(*answer.columns)
