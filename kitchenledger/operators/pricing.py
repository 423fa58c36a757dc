"""Revenue, courier cost and the rated-delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.numeric import speed_kmh
from kitchenledger.functions.timecalc import minutes_between
from kitchenledger.operators.cleaning import DELIVERY_TABLES_SQL, delivered_runs, is_delivered
from kitchenledger.operators.delivery import SPEED_SQL, WAIT_SQL
from kitchenledger.operators.orders import delivered_lines

PRICES = {1: 12, 2: 10}
COST_PER_KM = "0.30"


def price_of(prices: dict[int, int], column: str = "pizza_id"):
    """Fixed price of a product id; NULL for products without a price."""
    price = None
    for pizza_id, amount in sorted(prices.items()):
        cond = F.col(column) == F.lit(pizza_id)
        price = F.when(cond, F.lit(amount)) if price is None else price.when(cond, F.lit(amount))
    return (price if price is not None else F.lit(None)).cast("bigint")


def gross_revenue(lines: DataFrame, runs: DataFrame, prices: dict[int, int] | None = None) -> DataFrame:
    """Sum of fixed prices over delivered lines; unpriced products are skipped."""
    prices = PRICES if prices is None else prices
    return delivered_lines(lines, runs).agg(F.sum(price_of(prices)).alias("revenue"))


def courier_cost_total(runs: DataFrame) -> DataFrame:
    """Sum of distances over delivered runs, one row (NULL if none)."""
    return delivered_runs(runs).agg(F.sum(F.col("distance")).alias("km"))


def net_revenue(
    lines: DataFrame, runs: DataFrame, prices: dict[int, int] | None = None, cost_per_km: str = COST_PER_KM
) -> DataFrame:
    """Gross revenue minus ``cost_per_km`` per delivered km, each run once.

    Both sides are global aggregates; the cost enters as a scalar subquery.
    Runs without lines still cost.  NULL if either side is empty.
    """
    km = courier_cost_total(runs).select("km").scalar()
    rate = F.lit(cost_per_km).cast("double")
    return gross_revenue(lines, runs, prices).select(
        (F.col("revenue").cast("double") - rate * km).cast("double").alias("net_amount")
    )


def delivery_report(lines: DataFrame, runs: DataFrame, rated: DataFrame) -> DataFrame:
    """One row per rated order and distinct line time: customer, courier, rating,
    times, wait, duration, speed and the number of pizzas.  Sorted by customer."""
    joined = lines.join(runs, "order_id", "inner").join(rated, "order_id", "inner")
    keys = [
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        minutes_between("order_time", "pickup_time").alias("wait_minutes"),
        "duration",
        speed_kmh("distance", "duration").alias("speed_kmh"),
    ]
    return (
        joined.groupBy(*keys)
        .agg(F.count("pizza_id").alias("item_count"))
        # order_id as a second key lets the range partitioner split a customer with many orders
        .orderBy(F.asc_nulls_last("customer_id"), F.asc("order_id"))
    )


def daily_delivery_summary(
    lines: DataFrame, runs: DataFrame, prices: dict[int, int] | None = None, cost_per_km: str = COST_PER_KM
) -> DataFrame:
    """Daily operating figures: orders, pizzas, deliveries, revenue, courier cost, net.

    An order belongs to the date of its earliest line.  Lines are aggregated
    per order first; the join to runs is then on the same key the
    aggregation already partitioned by.
    """
    prices = PRICES if prices is None else prices
    orders = lines.groupBy("order_id").agg(
        F.to_date(F.min("order_time")).alias("order_date"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum(price_of(prices)).alias("priced"),
    )
    runs_status = runs.select("order_id", is_delivered().alias("delivered"), "distance")
    with_runs = orders.join(runs_status, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    km = F.sum(F.when(delivered, F.col("distance")))
    rate = F.lit(cost_per_km).cast("double")
    daily = with_runs.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").alias("item_count"),
        F.count_if(delivered).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("priced"))), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(km, F.lit(0.0)).alias("_km"),
    )
    return daily.select(
        "order_date",
        "orders",
        "item_count",
        "delivered_orders",
        "revenue",
        (rate * F.col("_km")).cast("double").alias("courier_cost"),
        (F.col("revenue").cast("double") - rate * F.col("_km")).cast("double").alias("net_amount"),
    )


def delivery_ledger(
    lines: DataFrame, runs: DataFrame, rated: DataFrame, pizza_names: DataFrame, prices: dict[int, int] | None = None
) -> DataFrame:
    """One wide row per ordered pizza: its name, price, courier, times, outcome and rating.

    Every line stays, whether or not anything matches.  ``status`` is 'waiting' without a
    courier record, 'delivered' for a known distance other than 0, else 'not_delivered'.
    """
    status = F.when(is_delivered(), "delivered").when(F.col("_run"), "not_delivered").otherwise("waiting")
    joined = (
        lines.join(runs.withColumn("_run", F.lit(True)), "order_id", "left")
        .join(rated, "order_id", "left")
        .join(pizza_names, "pizza_id", "left")
        .withColumns({"price": price_of(PRICES if prices is None else prices), "status": status})
    )
    return joined.select(*LEDGER_COLUMNS)


LEDGER_COLUMNS = [
    "order_id", "customer_id", "pizza_id", "pizza_name", "exclusions", "extras", "price", "order_time",
    "runner_id", "pickup_time", "distance", "duration", "cancellation", "status", "rating",
]


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

_PRICE = "CASE WHEN {p} = 1 THEN 12 WHEN {p} = 2 THEN 10 END"

GROSS_REVENUE_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT CAST(sum({_PRICE.format(p='pizza_id')}) AS BIGINT) AS revenue FROM lines WHERE order_id IN (SELECT order_id FROM delivered)"""

NET_REVENUE_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT CAST(CAST(g.revenue AS DECIMAL(20,0)) - 0.30 * c.km AS DOUBLE) AS net_amount
FROM (SELECT sum({_PRICE.format(p='pizza_id')}) AS revenue FROM lines WHERE order_id IN (SELECT order_id FROM delivered)) g,
     (SELECT sum(CAST(distance AS DECIMAL(18,6))) AS km FROM delivered) c"""

DELIVERY_REPORT_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT l.customer_id, l.order_id, d.runner_id, r.rating, l.order_time, d.pickup_time,
  {WAIT_SQL.format(a='l.order_time', b='d.pickup_time')} AS wait_minutes, d.duration,
  CAST({SPEED_SQL.format(d='d.distance', u='d.duration')} AS DOUBLE) AS speed_kmh,
  count(l.pizza_id) AS item_count
FROM lines l JOIN runs d ON l.order_id = d.order_id JOIN rated r ON l.order_id = r.order_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9 ORDER BY l.customer_id NULLS LAST"""

DAILY_DELIVERY_SUMMARY_SQL = f"""WITH {DELIVERY_TABLES_SQL},
per_order AS (SELECT order_id, CAST(min(order_time) AS DATE) AS order_date, count(*) AS item_count,
                     sum({_PRICE.format(p='pizza_id')}) AS priced FROM lines GROUP BY order_id),
joined AS (SELECT o.*, coalesce(d.distance IS NOT NULL AND d.distance <> 0, false) AS is_delivered, d.distance
           FROM per_order o LEFT JOIN runs d ON o.order_id = d.order_id)
SELECT order_date, count(*) AS orders, CAST(sum(item_count) AS BIGINT) AS item_count,
  count(*) FILTER (WHERE is_delivered) AS delivered_orders,
  CAST(coalesce(sum(priced) FILTER (WHERE is_delivered), 0) AS BIGINT) AS revenue,
  CAST(0.30 * coalesce(sum(CAST(distance AS DECIMAL(18,6))) FILTER (WHERE is_delivered), 0) AS DOUBLE) AS courier_cost,
  CAST(CAST(coalesce(sum(priced) FILTER (WHERE is_delivered), 0) AS DECIMAL(20,0))
       - 0.30 * coalesce(sum(CAST(distance AS DECIMAL(18,6))) FILTER (WHERE is_delivered), 0) AS DOUBLE) AS net_amount
FROM joined GROUP BY order_date"""

DELIVERY_LEDGER_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT l.order_id, l.customer_id, l.pizza_id, n.pizza_name, l.exclusions, l.extras,
  CAST(CASE l.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END AS BIGINT) AS price, l.order_time,
  r.runner_id, r.pickup_time, r.distance, r.duration, r.cancellation,
  CASE WHEN r.order_id IS NULL THEN 'waiting' WHEN r.distance IS NOT NULL AND r.distance <> 0 THEN 'delivered' ELSE 'not_delivered' END AS status,
  g.rating
FROM lines l LEFT JOIN runs r ON l.order_id = r.order_id LEFT JOIN rated g ON l.order_id = g.order_id
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id"""
