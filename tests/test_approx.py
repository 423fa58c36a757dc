"""Approximate dashboards stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kitchenledger.operators import approx
from kitchenledger.operators.cleaning import delivered_runs
from kitchenledger.operators.loyalty import menu_purchases
from kitchenledger.plans import inputs


def test_daily_customers_within_five_percent(spark, sf_small):
    orders = inputs.raw(spark, sf_small, "customer_orders")
    exact = orders.groupBy(F.to_date("order_time").alias("order_date")).agg(F.count_distinct("customer_id").alias("exact"))
    estimate = approx.approx_daily_customers(orders)
    joined = exact.join(estimate, "order_date", "full")
    assert joined.where(F.col("exact").isNull() | F.col("customers_estimate").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("customers_estimate") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1)))).first()[0]
    assert worst <= 0.05


def test_duration_percentiles_are_near_the_exact_rank(spark, sf_small):
    runs = inputs.runs(spark, sf_small)
    timed = delivered_runs(runs).where(F.col("duration").isNotNull() & F.col("runner_id").isNotNull())
    sorted_durations = timed.groupBy("runner_id").agg(F.array_sort(F.collect_list("duration")).alias("d"))
    got = approx.approx_duration_percentiles(runs).join(sorted_durations, "runner_id")
    for row in got.collect():
        n = len(row.d)
        for q, value in [(0.5, row.p50_minutes), (0.9, row.p90_minutes)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(row.d) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_frequent_products_respect_the_support(spark, sf_small):
    purchases, menu, _ = inputs.loyalty_tables(spark, sf_small)
    joined = menu_purchases(purchases, menu)
    n = joined.count()
    exact = {r[0]: r[1] for r in joined.groupBy("product_id").count().collect()}
    got = {r.product_id: r.purchases_estimate for r in approx.approx_frequent_products(purchases, menu).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(est - exact[p]) <= 0.001 * n for p, est in got.items())
