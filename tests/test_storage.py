"""Stored tables survive reruns and half-finished writes without doubling rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kitchenledger.plans import preparation, reports
from kitchenledger.sources.store import TableStore
from kitchenledger.streaming.changelog import BatchLog
from kitchenledger.streaming.jobs import RATING_LOG, current_ratings
from tests.sqlcheck import duckdb_rows


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_replace_reads_newest_committed_version(spark):
    store = fresh_store(spark)
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    # A version without a commit marker, as left by a job that died half way, is never read.
    broken = os.path.join(store.path("t"), "v-99999999999999999999-deadbeef")
    os.makedirs(broken)
    spark.range(100).write.parquet(os.path.join(broken, "data"))
    assert store.read("t").count() == 5


def test_batches_are_appended_once(spark):
    store = fresh_store(spark)
    assert store.append_batch("b", "2024-01-01", spark.range(2))
    assert not store.append_batch("b", "2024-01-01", spark.range(7))
    assert store.append_batch("b", "2024-01-02", spark.range(3))
    assert store.read_batches("b", "id long").count() == 5


def test_append_rating_batches_resumes_after_a_stop(spark, sf_tiny, monkeypatch):
    store = fresh_store(spark)
    append, written = store.append_batch, []

    def stopping(name, batch, df):
        if len(written) >= 20:
            raise RuntimeError("stopped half way")
        written.append(batch)
        return append(name, batch, df)

    monkeypatch.setattr(store, "append_batch", stopping)
    with pytest.raises(RuntimeError, match="half way"):
        preparation.append_rating_batches(spark, sf_tiny, store=store)
    kept = set(store.committed_batches(preparation.RATING_BATCHES))
    assert kept == set(written) and kept

    resumed = []
    monkeypatch.setattr(store, "append_batch", lambda name, batch, df: resumed.append(batch) or append(name, batch, df))
    once = preparation.append_rating_batches(spark, sf_tiny, store=store)
    assert not kept & set(resumed)
    in_order = sorted(kept | set(resumed))
    assert set(in_order[:16]) <= kept  # neighbouring dates are appended eight at a time, earliest first
    done = len(resumed)
    twice = preparation.append_rating_batches(spark, sf_tiny, store=store)
    assert len(resumed) == done
    _, expected = duckdb_rows(preparation.APPENDED_RATINGS_SQL, sf_tiny)
    assert sorted(map(tuple, once.collect())) == sorted(expected)
    assert sorted(map(tuple, twice.collect())) == sorted(expected)


def test_prepare_delivery_tables_counts_match_a_rerun(spark, sf_tiny):
    first = dict(preparation.prepare_delivery_tables(spark, sf_tiny).collect())
    second = dict(preparation.prepare_delivery_tables(spark, sf_tiny).collect())
    assert first == second
    assert set(first) == {"order_lines", "deliveries", "recipes", "ratings"}
    assert first["order_lines"] == spark.read.parquet(f"{sf_tiny}/customer_orders.parquet").count()


def test_report_runs_store_every_answer(spark, sf_tiny):
    loyalty_counts = dict(reports.run_loyalty_questions(spark, sf_tiny).collect())
    assert len(loyalty_counts) == 12 and loyalty_counts["best_seller"] == 1
    delivery_counts = dict(reports.run_delivery_questions(spark, sf_tiny).collect())
    assert len(delivery_counts) == 23 and delivery_counts["net_revenue"] == 1
    again = dict(reports.run_delivery_questions(spark, sf_tiny).collect())
    assert again == delivery_counts


def test_extend_recipes_adds_one_product(spark, sf_tiny):
    extended = preparation.extend_recipes_job(spark, sf_tiny)
    again = preparation.extend_recipes_job(spark, sf_tiny)
    assert extended.count() == again.count()
    toppings = spark.read.parquet(f"{sf_tiny}/pizza_toppings.parquet").select("topping_id").distinct().count()
    new_id = spark.read.parquet(f"{sf_tiny}/pizza_names.parquet").agg(F.max("pizza_id")).first()[0] + 1
    assert extended.where(F.col("pizza_id") == new_id).count() == toppings


def test_newest_rows_of_a_batch_log(spark):
    schema = spark.createDataFrame([], "k long, v long").schema
    log = BatchLog(fresh_store(spark), "t", schema)
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (3, 31), (3, 32)]]
    for batch_id, rows in enumerate(batches):
        log.append(spark.createDataFrame(rows, schema), batch_id)
    log.append(spark.createDataFrame([(9, 9)], schema), 3)  # a replayed batch changes nothing
    assert sorted(map(tuple, log.newest("k").collect())) == [(1, 11), (2, 21), (3, 31), (3, 32)]
    assert sorted(map(tuple, log.newest("k", where=F.col("k") < 3).collect())) == [(1, 11), (2, 21)]
    assert log.rows().count() == 7


def test_latest_then_highest_rating_wins(spark):
    T = dt.datetime
    log = [
        (1, T(2024, 1, 2), 3),
        (1, T(2024, 1, 1), 5),  # older, loses
        (2, T(2024, 1, 1), 5),
        (2, T(2024, 1, 1), 4),  # same time, lower rating, loses
        (3, T(2024, 1, 3), 1),
        (3, T(2024, 1, 4), 2),
    ]
    assert sorted(map(tuple, current_ratings(spark.createDataFrame(log, RATING_LOG)).collect())) == [(1, 3), (2, 5), (3, 2)]
