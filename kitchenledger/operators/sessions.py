"""Ordering sessions: a customer's lines grouped into runs separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per customer session.

    A session is a maximal run of a customer's order times in which each time
    is at most ``gap_minutes`` after the previous one.  ``session_end`` is the
    last time plus the gap; ``orders`` counts distinct order ids and
    ``item_count`` the lines, repeats included.

    Skew-safe: one customer may place a large share of all orders, so the
    previous-time lookup is never a window over all of a customer's rows.
    Times are first deduplicated, then compared within (customer, day)
    partitions; the step across midnight uses a per-day summary whose size
    per customer is bounded by the calendar.  Session starts are carried
    forward the same way.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    events = lines.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()).select(
        "customer_id", "order_time", "order_id"
    )
    keys = ["customer_id", "_day"]
    in_day = Window.partitionBy(*keys).orderBy("order_time")
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    times = (
        events.select("customer_id", "order_time")
        .distinct()
        .withColumn("_day", F.to_date("order_time"))
        .withColumn("_prev", F.lag("order_time").over(in_day))
    )
    day_last = (
        times.groupBy(*keys)
        .agg(F.max("order_time").alias("_last"))
        .select(*keys, F.lag("_last").over(by_day).alias("_prev_day_last"))
    )
    previous = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    starts = times.join(day_last, keys).withColumn(
        "_start", F.when(previous.isNull() | (F.col("order_time") > previous + gap), F.col("order_time"))
    )
    starts = starts.withColumn(
        "_start_so_far", F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    carried = (
        starts.groupBy(*keys)
        .agg(F.max("_start").alias("_day_start"))
        .select(
            *keys,
            F.last("_day_start", ignorenulls=True)
            .over(by_day.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    assigned = starts.join(carried, keys).select(
        "customer_id", "order_time", F.coalesce("_start_so_far", "_carried").alias("session_start")
    )
    per_order = (
        events.join(assigned, ["customer_id", "order_time"])
        .groupBy("customer_id", "session_start", "order_id")
        .agg(F.max("order_time").alias("_last"), F.count(F.lit(1)).alias("_lines"))
    )
    return per_order.groupBy("customer_id", "session_start").agg(
        (F.max("_last") + gap).alias("session_end"),
        F.count("order_id").alias("orders"),
        F.sum("_lines").alias("item_count"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

ORDER_SESSIONS_SQL = """WITH ev AS (
  SELECT customer_id, order_time, order_id FROM customer_orders WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) IS NULL
                   OR order_time > lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM ev),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY order_time, is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged)
SELECT customer_id, min(order_time) AS session_start, max(order_time) + INTERVAL 30 MINUTE AS session_end,
  count(DISTINCT order_id) AS orders, count(*) AS item_count
FROM numbered GROUP BY customer_id, session_no"""
