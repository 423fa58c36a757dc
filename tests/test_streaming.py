"""Streams fed in several files, with late rows and a restart, end where the batch answers are."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kitchenledger.operators import cleaning, loyalty, pricing
from kitchenledger.operators.sessions import ORDER_SESSIONS_SQL, order_sessions
from kitchenledger.plans import inputs
from kitchenledger.sources import schemas
from kitchenledger.sources.store import TableStore
from kitchenledger.streaming import jobs
from kitchenledger.streaming.changelog import BatchLog
from tests.sqlcheck import assert_same_rows, duckdb_rows, normalised


def land_in_parts(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files of randomly drawn rows, so every file
    holds rows that arrive late relative to rows of earlier files."""
    ordered = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(F.rand(7))))
    paths = []
    for slot in range(1, parts + 1):
        path = os.path.join(folder, f"part-{slot:03d}")
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(spark, sf_tiny):
    def make(name: str, schema):
        root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
        parts = land_in_parts(spark.read.schema(schema).parquet(f"{sf_tiny}/{name}.parquet"), os.path.join(root, "staged"), 4)
        target = os.path.join(root, name)
        os.makedirs(target)
        return parts, target

    return make


def publish(parts: list[str], target: str) -> None:
    """Move staged part files into the landing folder, as an upstream writer would."""
    for part in parts:
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(target, f"{os.path.basename(part)}-{name}"))


def store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))


def same(df, expected_df):
    assert normalised(map(tuple, df.collect())) == normalised(map(tuple, expected_df.collect()))


def test_hourly_volume_counts_late_rows_after_restart(spark, sf_tiny, landing):
    parts, target = landing("customer_orders", schemas.CUSTOMER_ORDERS)
    s = store(spark)
    publish(parts[:2], target)
    jobs.hourly_volume_stream(spark, target, s, max_files_per_trigger=1)
    publish(parts[2:], target)  # restart with more files, including late rows
    result = jobs.hourly_volume_stream(spark, target, s, max_files_per_trigger=1)
    columns, expected = duckdb_rows(jobs.HOURLY_VOLUME_WINDOWS_SQL, sf_tiny)
    assert normalised(map(tuple, result.collect())) == normalised(expected)


def test_order_lines_ingest_has_each_row_once(spark, sf_tiny, landing):
    parts, target = landing("customer_orders", schemas.CUSTOMER_ORDERS)
    s = store(spark)
    publish(parts[:1], target)
    jobs.ingest_order_lines_stream(spark, target, s, max_files_per_trigger=1)
    publish(parts[1:], target)
    jobs.ingest_order_lines_stream(spark, target, s, max_files_per_trigger=1)
    result = jobs.ingest_order_lines_stream(spark, target, s)
    same(result, inputs.lines(spark, sf_tiny))


def test_loyalty_points_stream_matches_batch(spark, sf_tiny, landing):
    parts, target = landing("purchases", schemas.PURCHASES)
    s = store(spark)
    menu = inputs.raw(spark, sf_tiny, "menu")
    publish(parts[:3], target)
    jobs.loyalty_points_stream(spark, target, menu, s, max_files_per_trigger=2)
    publish(parts[3:], target)
    result = jobs.loyalty_points_stream(spark, target, menu, s, max_files_per_trigger=2)
    same(result, loyalty.loyalty_points(inputs.raw(spark, sf_tiny, "purchases"), menu))


def test_ratings_upsert_and_report_ignore_arrival_order(spark, sf_tiny, landing):
    parts, target = landing("ratings", schemas.RATINGS)
    runs = inputs.runs(spark, sf_tiny)
    lines = inputs.lines(spark, sf_tiny)
    publish(list(reversed(parts))[:2], target)  # newest ratings first
    s_up, s_rep = store(spark), store(spark)
    jobs.ratings_upsert_stream(spark, target, runs, s_up, max_files_per_trigger=1)
    jobs.delivery_report_stream(spark, target, lines, runs, s_rep, max_files_per_trigger=1)
    publish(list(reversed(parts))[2:], target)
    upserted = jobs.ratings_upsert_stream(spark, target, runs, s_up, max_files_per_trigger=1)
    report = jobs.delivery_report_stream(spark, target, lines, runs, s_rep, max_files_per_trigger=1)
    rated = cleaning.load_ratings(inputs.raw(spark, sf_tiny, "ratings"), runs)
    same(upserted, rated)
    same(report, pricing.delivery_report(lines, runs, rated))


def test_order_sessions_batch_and_stream(spark, sf_tiny, landing):
    _, expected = duckdb_rows(ORDER_SESSIONS_SQL, sf_tiny)
    batch = order_sessions(inputs.raw(spark, sf_tiny, "customer_orders"))
    assert normalised(map(tuple, batch.collect())) == normalised(expected)
    parts, target = landing("customer_orders", schemas.CUSTOMER_ORDERS)
    s = store(spark)
    publish(parts[:2], target)
    jobs.order_sessions_stream(spark, target, s, max_files_per_trigger=1)
    publish(parts[2:], target)
    streamed = jobs.order_sessions_stream(spark, target, s, max_files_per_trigger=1)
    assert normalised(map(tuple, streamed.collect())) == normalised(expected)


def test_sessions_split_and_merge_on_gaps(spark):
    T = dt.datetime
    rows = [
        (1, 10, 1, None, None, T(2024, 1, 1, 23, 50)),
        (2, 10, 1, None, None, T(2024, 1, 2, 0, 15)),  # 25 minutes later, across midnight
        (2, 10, 1, None, None, T(2024, 1, 2, 0, 15)),  # a repeated line
        (3, 10, 1, None, None, T(2024, 1, 2, 1, 0)),  # 45 minutes later: new session
        (4, 10, 1, None, None, T(2024, 1, 5, 1, 0)),  # days later
        (5, None, 1, None, None, T(2024, 1, 5, 1, 0)),  # no customer
    ]
    lines = spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS)
    got = sorted(tuple(r) for r in order_sessions(lines).collect())
    assert got == [
        (10, T(2024, 1, 1, 23, 50), T(2024, 1, 2, 0, 45), 2, 3),
        (10, T(2024, 1, 2, 1, 0), T(2024, 1, 2, 1, 30), 1, 1),
        (10, T(2024, 1, 5, 1, 0), T(2024, 1, 5, 1, 30), 1, 1),
    ]


def test_late_lines_merge_sessions_across_batches(spark):
    T = dt.datetime
    # Made-up order lines, one file per arrival; later files hold late lines.
    arrivals = [
        [(1, 10, 1, None, None, T(2024, 1, 1, 10, 0)), (2, 10, 1, None, None, T(2024, 1, 1, 10, 50))],
        [(3, 20, 1, None, None, T(2024, 1, 1, 12, 0)), (4, 10, 1, None, None, T(2024, 1, 1, 11, 40))],
        [(5, 10, 1, None, None, T(2024, 1, 1, 10, 25))],  # joins 10:00 and 10:50 into one session
        [(6, 20, 1, None, None, T(2024, 1, 1, 11, 35)), (6, 20, 1, None, None, T(2024, 1, 1, 11, 35))],
        [(7, 10, 1, None, None, T(2024, 1, 1, 11, 15))],  # bridges to 11:40
        [(8, 10, 1, None, None, T(2023, 12, 31, 23, 50))],  # a day earlier, on its own
    ]
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    target = os.path.join(root, "lines")
    os.makedirs(target)
    s = store(spark)
    everything = []
    for i, rows in enumerate(arrivals):
        everything += rows
        staged = os.path.join(root, f"staged-{i}")
        spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS).coalesce(1).write.parquet(staged)
        publish([staged], target)
        result = jobs.order_sessions_stream(spark, target, s, max_files_per_trigger=1)
        expected = order_sessions(spark.createDataFrame(everything, schemas.CUSTOMER_ORDERS))
        same(result, expected)
    final = sorted(tuple(r) for r in result.collect())
    assert final == [
        (10, T(2023, 12, 31, 23, 50), T(2024, 1, 1, 0, 20), 1, 1),
        (10, T(2024, 1, 1, 10, 0), T(2024, 1, 1, 12, 10), 5, 5),
        (20, T(2024, 1, 1, 11, 35), T(2024, 1, 1, 12, 30), 2, 3),
    ]


def test_order_status_whichever_stream_comes_first(spark, sf_tiny, landing):
    lines, lines_in = landing("customer_orders", schemas.CUSTOMER_ORDERS)
    runs, runs_in = landing("runner_orders", schemas.RUNNER_ORDERS)
    s = store(spark)
    publish(lines[:1], lines_in)
    publish(runs[:3], runs_in)
    jobs.order_status_stream(spark, lines_in, runs_in, s, max_files_per_trigger=1)
    publish(lines[1:], lines_in)
    publish(runs[3:], runs_in)
    result = jobs.order_status_stream(spark, lines_in, runs_in, s, max_files_per_trigger=1)
    _, expected = duckdb_rows(jobs.ORDER_STATUS_SQL, sf_tiny)
    assert normalised(map(tuple, result.collect())) == normalised(expected)


def test_late_orders_are_reported_once_across_restarts(spark, tmp_path):
    T = dt.datetime

    def land(name, rows, schema, number):
        staged = str(tmp_path / f"{name}-{number}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
        (tmp_path / name).mkdir(exist_ok=True)
        publish([staged], str(tmp_path / name))

    def line(order, time):
        return (order, 10, 1, None, None, time)

    def run(order, pickup):
        return (order, 1, pickup, "5 km", "10 mins", None)

    s = store(spark)
    lines_in, runs_in = str(tmp_path / "lines"), str(tmp_path / "runs")
    # Made-up orders: 1 in time to the second, 2 a second late, 3 cancelled, 4 never handed over, 5 picked up before the clock of the till
    day = [line(n, T(2024, 1, 1, 10, 0, n)) for n in range(1, 6)] + [line(1, T(2024, 1, 1, 10, 0, 30))]
    land("lines", day, schemas.CUSTOMER_ORDERS, 1)
    land("runs", [run(1, "2024-01-01 11:00:01"), run(2, "2024-01-01 11:00:03"), run(3, "null")], schemas.RUNNER_ORDERS, 1)
    assert jobs.late_orders_stream(spark, lines_in, runs_in, s).count() == 0
    land("runs", [run(5, "2024-01-01 09:00:05"), run(8, "2024-01-20 10:00:00")], schemas.RUNNER_ORDERS, 2)
    assert jobs.late_orders_stream(spark, lines_in, runs_in, s).count() == 0  # no later order line yet
    land("lines", [line(9, T(2024, 1, 20, 9, 0))], schemas.CUSTOMER_ORDERS, 2)
    land("runs", [run(7, "2024-01-20 10:30:00")], schemas.RUNNER_ORDERS, 4)
    late = [(2, T(2024, 1, 1, 10, 0, 2)), (3, T(2024, 1, 1, 10, 0, 3)), (4, T(2024, 1, 1, 10, 0, 4))]
    for _ in range(2):
        assert sorted(map(tuple, jobs.late_orders_stream(spark, lines_in, runs_in, s).collect())) == late
    land("lines", [line(10, T(2024, 2, 20, 9, 0))], schemas.CUSTOMER_ORDERS, 3)
    land("runs", [run(10, "2024-02-20 09:10:00")], schemas.RUNNER_ORDERS, 3)
    late += [(9, T(2024, 1, 20, 9, 0))]
    assert sorted(map(tuple, jobs.late_orders_stream(spark, lines_in, runs_in, s).collect())) == late


def test_late_orders_run_no_python_per_order(spark, sf_tiny, tmp_path, monkeypatch):
    """Orders are judged together by Spark's own operators; a Python call for each takes minutes on a busy month."""
    plans = []
    append = BatchLog.append

    def noted(log, rows, batch_id):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(log, rows, batch_id)

    monkeypatch.setattr(BatchLog, "append", noted)
    found = jobs.late_orders_stream(
        spark, jobs.stream_source(sf_tiny, "customer_orders"), jobs.stream_source(sf_tiny, "runner_orders"), store(spark)
    )
    assert found.count() > 0
    assert plans and not [plan for plan in plans if "Pandas" in plan or "Python" in plan]


@pytest.mark.parametrize("case", ["two batches", "late line", "second line"])
def test_late_orders_over_batches(spark, tmp_path, case):
    """Made-up orders whose times reach the stream in different batches."""
    T = dt.datetime

    def land(name, rows, schema, number):
        staged = str(tmp_path / f"{name}-{number}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
        (tmp_path / name).mkdir(exist_ok=True)
        publish([staged], str(tmp_path / name))

    second = {"two batches": [], "late line": [(3, T(2024, 1, 1, 9))], "second line": [(1, T(2024, 1, 25, 9))]}[case]
    first = [(1, T(2024, 1, 1, 10)), (2, T(2024, 1, 14, 10)), (4, T(2024, 1, 20, 10))]
    s = store(spark)
    for number, (lines, runs) in enumerate(
        [(first, [(4, "2024-01-20 10:10:00")]), ([*second, (5, T(2024, 2, 20, 9))], [(2, "2024-01-14 10:30:00"), (5, "2024-02-20 09:10:00")])]
    ):
        land("lines", [(order, 10, 1, None, None, at) for order, at in lines], schemas.CUSTOMER_ORDERS, number)
        land("runs", [(order, 1, at, "5 km", "10 mins", None) for order, at in runs], schemas.RUNNER_ORDERS, number)
        found = jobs.late_orders_stream(spark, str(tmp_path / "lines"), str(tmp_path / "runs"), s)
        assert list(map(tuple, found.collect())) == [(1, T(2024, 1, 1, 10))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_stream_jobs_match_sql(spark, sf_small, folder):
    data = os.path.join(os.path.dirname(sf_small), folder)
    for job, sql in [(jobs.stream_order_status, jobs.ORDER_STATUS_SQL), (jobs.stream_late_orders, jobs.LATE_ORDERS_SQL)]:
        assert_same_rows(job(spark, data), sql, data)
