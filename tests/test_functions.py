"""Column helpers on edge cases: blanks, minute boundaries, truncation, week boundaries."""

from __future__ import annotations

import datetime as dt

from kitchenledger.functions import (
    has_value,
    id_list,
    int_avg,
    parse_decimal,
    parse_timestamp,
    parse_whole,
    share_pct,
    speed_kmh,
)
from kitchenledger.operators import cleaning

T = dt.datetime
D = dt.date


def test_has_value_treats_blanks_as_missing(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("  ",), ("4",), (" 4",)], "c string")
    assert [r[0] for r in df.select(has_value("c")).collect()] == [False, False, False, False, True, True]


def test_int_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -7), (1, -8), (2, 7), (2, 8), (3, None)], "k int, v int")
    got = dict(df.groupBy("k").agg(int_avg("v").alias("a")).collect())
    assert got == {1: -7, 2: 7, 3: None}


def test_parsers_give_null_instead_of_failing(spark):
    df = spark.createDataFrame(
        [("12.4", "32", "2024-02-29 10:00:00"), ("7 miles", "3.5", "2023-02-30 10:00:00"), ("unknown", "99999999999", "2024-2-3 10:00:00")],
        "d string, u string, p string",
    )
    got = [tuple(r) for r in df.select(parse_decimal("d"), parse_whole("u"), parse_timestamp("p")).collect()]
    assert got == [(12.4, 32, T(2024, 2, 29, 10)), (None, None, None), (None, None, None)]


def test_id_list_keeps_repeats_and_drops_junk(spark):
    df = spark.createDataFrame([(" 4 ,5,",), ("8,28, 8",), (None,), ("x, 2",)], "c string")
    assert [r[0] for r in df.select(id_list("c")).collect()] == [[4, 5], [8, 28, 8], [], [2]]


def test_share_and_speed_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2, 3, 12.25, 60), (1, 8, 12.3, 40), (0, 0, 5.0, 0)], "p long, w long, d double, u int")
    got = [tuple(r) for r in df.select(share_pct("p", "w").cast("string"), speed_kmh("d", "u")).collect()]
    assert got == [("66.7", 12.3), ("12.5", 18.5), (None, None)]


def test_cleaning_is_idempotent(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, "NULL", "12.4 KM", "32 MINS", "Null"),
            (2, 1, None, "4.0 km", "9mins", None),
            (3, 2, "2024-01-01 10:00:00", "7 miles", "20 minute", "Customer Cancellation "),
            (4, 2, "null", "", "32 minutes", ""),
        ],
        "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string",
    )
    once = cleaning.clean_delivery_text(raw)
    twice = cleaning.clean_delivery_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.order_id: (r.pickup_time, r.distance, r.duration, r.cancellation) for r in once.collect()}
    assert got[1] == (" ", "12.4 ", "32 ", " ")
    assert got[2] == (None, "4.0 ", "9", " ")
    assert got[3] == ("2024-01-01 10:00:00", "7 miles", "20 ", "Customer Cancellation ")
    assert got[4] == (" ", "", "32 ", "")
    lines = spark.createDataFrame(
        [(1, 1, 1, "null", None, None), (1, 1, 1, " null ", "", None)],
        "order_id long, customer_id long, pizza_id long, exclusions string, extras string, order_time timestamp_ntz",
    )
    cleaned = cleaning.clean_order_lines(lines)
    assert [(r.exclusions, r.extras) for r in cleaned.collect()] == [(" ", " "), (" null ", "")]
    assert sorted(cleaning.clean_order_lines(cleaned).collect()) == sorted(cleaned.collect())


def test_typed_deliveries_without_sentinels(spark):
    raw = spark.createDataFrame(
        [(1, 1, " ", "", "null", None)],
        "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string",
    )
    row = cleaning.type_deliveries(raw, sentinels=False).collect()[0]
    assert (row.pickup_time, row.distance, row.duration) == (None, None, None)
    row = cleaning.type_deliveries(raw).collect()[0]
    assert (row.pickup_time, row.distance, row.duration) == (T(1900, 1, 1), 0.0, 0)


def test_no_python_evaluation_or_cartesian_product(spark):
    from tests.fixtures import frames
    from kitchenledger.operators import loyalty, pricing

    t = frames(spark)
    lines = cleaning.clean_order_lines(t["customer_orders"])
    runs = cleaning.type_deliveries(t["runner_orders"])
    for df in [
        loyalty.ranked_ledger(t["purchases"], t["menu"], t["members"]),
        loyalty.first_after_joining(t["purchases"], t["menu"], t["members"]),
        pricing.net_revenue(lines, runs),
        pricing.daily_delivery_summary(lines, runs),
    ]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
