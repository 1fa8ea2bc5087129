"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each report has a ``sql/<report>.sql`` file that reads a ``products`` relation;
``reference_sql`` prefixes it with the products definition from
``sql/products.sql`` so the text runs directly over ``listing_snapshots`` (and
the other raw tables) registered under their names.  The tests compare every
Spark report with its reference SQL.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


# jobs whose result is stated by reference SQL named for what it computes
# rather than after the job (streamed and copied variants of batch results)
SHARED_SQL = {
    "incremental_snapshot_load": "delivered_snapshot_rows",
    "stream_snapshot_ingest": "products_core",
    "stream_load_summary": "load_summary",
    "stream_catalog_summary": "catalog_summary",
    "stream_product_rollup": "product_stock_bands",
    "stream_daily_trend": "daily_trend",
    "stream_quarantine": "quarantine_bad_rows",
    "stream_request_windows": "request_windows",
}


def available() -> list[str]:
    """Names of the SQL files (each a report or a shared result)."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and f != "products.sql")


# SQL files that state a shared result and are not themselves a job
SHARED_ONLY = {"products_core", "product_stock_bands", "delivered_snapshot_rows",
               "request_windows"}


def checked_jobs() -> dict[str, str]:
    """Job name -> reference SQL name, for every job that has reference SQL."""
    jobs = {name: name for name in available() if name not in SHARED_ONLY}
    jobs.update(SHARED_SQL)
    return jobs


def reference_sql(name: str) -> str:
    """The full DuckDB statement for report ``name`` over the raw tables."""
    body = _read(name)
    if not re.search(r"\bproducts\b", body):
        return body
    products = _read("products")
    if re.match(r"(?is)^\s*with\s", body):
        return f"WITH products AS (\n{products}\n),\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return f"WITH products AS (\n{products}\n)\n{body}"
