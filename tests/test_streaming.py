"""Streams consume split, out-of-order input in several micro-batches and
restarts, and end equal to the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators.ingest import clean_snapshots
from pricelens.plans.dashboard import catalog_summary
from pricelens.plans.batch_reports import daily_trend
from pricelens.plans.files import quarantine_bad_rows
from pricelens.plans.load import load_summary
from pricelens.sources import tables
from pricelens.streaming import monitors

from pricelens.plans.oracle import reference_sql

from compare import assert_same, duck, rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def split_lines(spark, sf0001):
    """The raw lines cut into six files, later files holding earlier lines, so
    the stream sees replacements arrive after the rows they replace."""
    lines = tables.listing_snapshots(spark, sf0001)
    parts = tempfile.mkdtemp(prefix="pricelens-split-")
    bucket = (F.abs(F.xxhash64("source_file", "line_no")) % 6).cast("int")
    ordered = lines.withColumn("_part", 5 - bucket)
    for i in range(6):
        (ordered.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(parts, f"stage{i}")))
    return lines, parts


def _feed(parts, landing, stages):
    os.makedirs(landing, exist_ok=True)
    for i in stages:
        src = os.path.join(parts, f"stage{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"s{i}-{name}"))


def test_quarantine_stream_appends_exactly_once(spark, split_lines):
    lines, parts = split_lines
    work = tempfile.mkdtemp(prefix="pricelens-quarantine-")
    landing, target = os.path.join(work, "landing"), os.path.join(work, "q")
    _feed(parts, landing, [0, 1])
    monitors.run_quarantine_stream(spark, landing, target, files_per_trigger=1)
    _feed(parts, landing, [2, 3, 4, 5])
    got = monitors.run_quarantine_stream(spark, landing, target, files_per_trigger=1)
    assert _sorted(got) == _sorted(quarantine_bad_rows(lines))


def test_request_window_stream_restarts_and_matches_reference(spark, sf0001):
    """Requests cut into files that arrive out of time order, over two runs."""
    requests = tables.brand_requests(spark, sf0001)
    work = tempfile.mkdtemp(prefix="pricelens-requests-")
    parts, landing = os.path.join(work, "parts"), os.path.join(work, "landing")
    bucket = (F.abs(F.xxhash64("request_id")) % 4).cast("int")
    for i in range(4):
        (requests.where(bucket == 3 - i).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(parts, f"stage{i}")))
    target = os.path.join(work, "windows")
    _feed(parts, landing, [0, 1])
    monitors.run_request_window_stream(spark, landing, target, files_per_trigger=1)
    _feed(parts, landing, [2, 3])
    got = monitors.run_request_window_stream(spark, landing, target, files_per_trigger=1)
    assert_same(got, duck(sf0001), reference_sql("request_windows"))
