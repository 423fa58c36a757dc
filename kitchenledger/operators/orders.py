"""Order volume metrics over order lines (one row per pizza ordered).

``lines`` is the output of ``clean_order_lines`` and ``runs`` of
``type_deliveries``.  Lines meet runs only through an equi-join on order_id,
a key with at most a few dozen lines each, so these joins never skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import has_value
from kitchenledger.functions.timecalc import weekday_name
from kitchenledger.operators.cleaning import DELIVERY_TABLES_SQL, delivered_runs
from kitchenledger.operators.ranking import top_k


def delivered_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines whose order is a delivered run; every line counts, repeats included."""
    return lines.join(delivered_runs(runs).select("order_id"), "order_id", "left_semi")


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Lines with a product id, cancelled and unknown orders included."""
    return customer_orders.agg(F.count("pizza_id").alias("item_count"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids."""
    return customer_orders.agg(F.count_distinct("order_id").alias("order_count"))


def deliveries_per_runner(runs: DataFrame) -> DataFrame:
    """Delivered runs per courier; couriers with none are absent."""
    return delivered_runs(runs).groupBy("runner_id").agg(F.count(F.lit(1)).alias("deliveries"))


def delivered_by_product(customer_orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines per product id, unknown and NULL ids kept."""
    return (
        delivered_lines(customer_orders, runs)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def customer_product_counts(lines: DataFrame, pizza_names: DataFrame, name_length: int = 100) -> DataFrame:
    """Lines per customer and product name, sorted by the customer id as text."""
    named = lines.join(pizza_names, "pizza_id", "inner")
    counts = named.groupBy(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.substring("pizza_name", 1, name_length).alias("pizza_name"),
    ).agg(F.count(F.lit(1)).alias("item_count"))
    return counts.orderBy(F.asc_nulls_last("customer_id"), F.asc_nulls_last("pizza_name"))


def largest_delivery(lines: DataFrame, runs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with the most lines, ties to the lower id."""
    sizes = delivered_lines(lines, runs).groupBy("order_id").agg(F.count("pizza_id").alias("item_count"))
    return top_k(sizes, k, F.desc("item_count"), F.asc("order_id"))


def customisation_counts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, delivered lines with at least one change and with none."""
    changed = has_value("exclusions") | has_value("extras")
    return (
        delivered_lines(lines, runs)
        .groupBy("customer_id")
        .agg(F.count_if(changed).alias("changed"), F.count_if(~changed).alias("unchanged"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def fully_customised_count(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines with a product whose exclusions and extras both have a value."""
    both = F.col("pizza_id").isNotNull() & has_value("exclusions") & has_value("extras")
    return delivered_lines(lines, runs).agg(F.count_if(both).alias("item_count"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of day of order_time; empty hours are absent."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count("order_id").alias("item_count"))


def weekday_volume(lines: DataFrame, shift_days: int = 2) -> DataFrame:
    """Lines per weekday name of order_time shifted by ``shift_days`` days."""
    return lines.groupBy(weekday_name("order_time", shift_days).alias("day_of_week")).agg(
        F.count("order_id").alias("volume")
    )


def weekday_volume_as_asked(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday of order_time."""
    return lines.groupBy(weekday_name("order_time").alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("volume")
    )


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per weekday and hour of day: the staffing grid."""
    per_order = (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(
            weekday_name("order_time").alias("day_of_week"), F.hour("order_time").alias("hour_of_day"), "order_id"
        )
        .agg(F.count("order_id").alias("_lines"))
    )
    return per_order.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("_lines").alias("item_count"), F.count("order_id").alias("orders")
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

_HAS_VALUE = "({c} IS NOT NULL AND rtrim({c}) <> '')"
_CHANGED = f"({_HAS_VALUE.format(c='l.exclusions')} OR {_HAS_VALUE.format(c='l.extras')})"

ITEMS_ORDERED_SQL = "SELECT count(pizza_id) AS item_count FROM customer_orders"

UNIQUE_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS order_count FROM customer_orders"

DELIVERIES_PER_RUNNER_SQL = f"WITH {DELIVERY_TABLES_SQL} SELECT runner_id, count(*) AS deliveries FROM delivered GROUP BY runner_id"

DELIVERED_BY_PRODUCT_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT pizza_id, count(*) AS item_count FROM customer_orders
WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY pizza_id"""

CUSTOMER_PRODUCT_COUNTS_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT CAST(l.customer_id AS VARCHAR) AS customer_id, substring(n.pizza_name, 1, 100) AS pizza_name, count(*) AS item_count
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""

LARGEST_DELIVERY_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT order_id, count(pizza_id) AS item_count FROM lines
WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY order_id ORDER BY item_count DESC, order_id LIMIT 1"""

CUSTOMISATION_COUNTS_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT l.customer_id, count(*) FILTER (WHERE {_CHANGED}) AS changed, count(*) FILTER (WHERE NOT {_CHANGED}) AS unchanged
FROM lines l WHERE l.order_id IN (SELECT order_id FROM delivered) GROUP BY l.customer_id ORDER BY l.customer_id NULLS LAST"""

FULLY_CUSTOMISED_COUNT_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT count(*) AS item_count FROM lines l
WHERE l.order_id IN (SELECT order_id FROM delivered) AND l.pizza_id IS NOT NULL
  AND {_HAS_VALUE.format(c='l.exclusions')} AND {_HAS_VALUE.format(c='l.extras')}"""

HOURLY_VOLUME_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(order_id) AS item_count FROM lines GROUP BY 1"""

WEEKDAY_VOLUME_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT dayname(CAST(order_time AS DATE) + 2) AS day_of_week, count(order_id) AS volume FROM lines GROUP BY 1"""

WEEKDAY_VOLUME_AS_ASKED_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT dayname(order_time) AS day_of_week, count(DISTINCT order_id) AS volume FROM lines GROUP BY 1"""

WEEKDAY_HOUR_VOLUME_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT dayname(order_time) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
  count(order_id) AS item_count, count(DISTINCT order_id) AS orders
FROM lines WHERE order_time IS NOT NULL GROUP BY 1, 2"""
