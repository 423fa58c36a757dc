"""Approximate dashboards: distinct customers, duration percentiles, frequent items.

Each is a mergeable aggregate (quantile summaries, partial counts, map-side
distinct), so the work splits across tasks however skewed the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.operators.cleaning import delivered_runs
from kitchenledger.operators.loyalty import menu_purchases


def approx_daily_customers(customer_orders: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Distinct customers per order date, as a double for dashboards.

    By default the count is exact and still cheap: (date, customer) pairs
    are deduplicated map-side before the shuffle, so the shuffled volume is
    one row per customer-day, far less than the lines, and a hot customer
    adds one row per day.  A sketch cannot promise a bound for every single
    day, only with high probability, so it is opt-in: pass ``relative_sd``
    to use HyperLogLog++ (``approx_count_distinct``) instead.
    """
    day = F.to_date("order_time").alias("order_date")
    if relative_sd is not None:
        return customer_orders.groupBy(day).agg(
            F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("customers_estimate")
        )
    pairs = customer_orders.select(day, "customer_id").distinct()
    return pairs.groupBy("order_date").agg(F.count("customer_id").cast("double").alias("customers_estimate"))


def approx_duration_percentiles(runs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile duration per courier over delivered runs.

    ``percentile_approx`` returns one of the observed durations, at a rank
    within ``1 / accuracy`` of the exact one.
    """
    timed = delivered_runs(runs).where(F.col("duration").isNotNull() & F.col("runner_id").isNotNull())
    quantiles = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("runner_id")
        .agg(quantiles.alias("_q"))
        .select("runner_id", F.col("_q")[0].cast("int").alias("p50_minutes"), F.col("_q")[1].cast("int").alias("p90_minutes"))
    )


def approx_frequent_products(purchases: DataFrame, menu: DataFrame, support: float = 0.01) -> DataFrame:
    """Products making up at least ``support`` of all joined purchases, with their counts.

    Joined product ids are bounded by the menu, so partial per-product counts
    are as cheap as a sketch and exact; the threshold compares each count
    with the grand total through a scalar subquery.
    """
    counts = menu_purchases(purchases, menu).groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    total = counts.select(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") >= total * support).select(
        "product_id", "product_name", F.col("_rows").cast("double").alias("purchases_estimate")
    )
