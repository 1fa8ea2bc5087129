"""Tables are replaced as a whole, and jobs can be called again on one target."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.sources import store
from pricelens.sources.sql import StoredAnswers

from compare import rows_of_spark
from fixtures import products


def _sorted(df):
    return sorted(map(str, rows_of_spark(df)))


def test_a_second_writer_is_noticed(spark, tmp_path):
    root = str(tmp_path)
    first = store.commit(spark, root, "a", None)
    second = store.commit(spark, root, "b", first)
    with pytest.raises(store.TableChanged):
        store.commit(spark, root, "c", first)
    assert store.latest(spark, root) == second


def test_loads_at_the_same_time_leave_one_whole_table(spark, tmp_path):
    root = str(tmp_path)
    store.publish_version(spark, spark.range(5), root)

    def load(n: int) -> int:
        store.publish_version(spark, spark.range(10 * n), root)
        return store.read_current(spark, root).count()  # readers find a whole table at any time

    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(load, range(1, 7))) <= {10 * n for n in range(1, 7)}
    assert store.latest(spark, root).number == 7


@pytest.mark.parametrize("job", [
    jobs.ingest_snapshots, jobs.price_history_intervals, jobs.quarantine_bad_rows, jobs.batch_report_run, jobs.dashboard_refresh,
    jobs.products_layout_publish, jobs.incremental_snapshot_load, jobs.daily_catalog_run, jobs.stream_snapshot_ingest, jobs.stream_load_summary,
    jobs.stream_quarantine, jobs.stream_request_windows, jobs.products_compaction], ids=lambda job: job.__name__)
def test_jobs_can_be_called_again_on_one_target(spark, sf0001, tmp_path, job):
    first = _sorted(job(spark, sf0001, target=str(tmp_path)))
    assert first and _sorted(job(spark, sf0001, target=str(tmp_path))) == first


def test_answers_are_stored_until_the_table_changes(spark, tmp_path):
    text = "SELECT product_id AS x, product_id AS x, price FROM products WHERE brand = :brand ORDER BY price DESC"
    rows = products(spark, [{"product_id": i, "brand": "O'Neil: %", "price": i * 7 % 5} for i in range(5)])
    ask = lambda frame, version, *question: list(map(tuple, StoredAnswers(spark, str(tmp_path), frame, version).ask(*question).collect()))
    expected = [(i, i, i * 7 % 5) for i in sorted(range(5), key=lambda i: -(i * 7 % 5))]
    assert ask(rows, "1", text, {"brand": "O'Neil: %"}) == expected
    assert ask(rows.limit(0), "1", text, {"brand": "O'Neil: %"}) == expected  # read back
    assert ask(rows, "1", text, {"brand": "' OR 1=1 --"}) == []
    assert ask(rows.where("price > 3"), "2", text, {"brand": "O'Neil: %"}) == expected[:1]
    assert ask(rows, "1", text, {"brand": None}) == []
    with pytest.raises(Exception, match="brand"):
        ask(rows, "1", text)
    chance = "SELECT count(*) FROM products WHERE rand() >= 0"
    assert ask(rows, "1", chance) == [(5,)] and ask(rows.limit(2), "1", chance) == [(2,)]
