"""Feature tables shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.text import has_value
from kitchenledger.functions.timecalc import minutes_between

TEST_FRACTION_BUCKETS = 5  # one bucket in five is held out


def split_column(key) -> Column:
    """'test' for about one key in five (by hash), else 'train'."""
    key = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(key), F.lit(TEST_FRACTION_BUCKETS))
    return F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train"))


def order_features(lines: DataFrame) -> DataFrame:
    """Per order: customer, first order time, hour, weekday, lines and changed lines."""
    changed = has_value("exclusions") | has_value("extras")
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(changed).alias("changed_count"),
    ).select(
        "*",
        F.coalesce(F.hour("order_time"), F.lit(0)).alias("hour"),
        F.coalesce(F.dayofweek("order_time"), F.lit(0)).alias("weekday"),
    )


def customer_history(orders: DataFrame) -> DataFrame:
    """Per customer and order day: number of orders on earlier days and their mean lines.

    Orders are first counted per day, so a customer's running totals cover at
    most one row per calendar day.
    """
    days = (
        orders.select("customer_id", F.to_date("order_time").alias("order_day"), "item_count")
        .dropna()
        .groupBy("customer_id", "order_day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("item_count").alias("items"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "customer_id",
        "order_day",
        F.sum("orders").over(earlier).alias("customer_orders"),
        (F.sum("items").over(earlier) / F.sum("orders").over(earlier)).alias("customer_avg_items"),
    )


def delivery_features(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per delivered run with lines: wait, distance, duration, speed, size, hour, weekday."""
    orders = order_features(lines)
    return orders.join(runs, "order_id", "inner").select(
        "order_id",
        "runner_id",
        "customer_id",
        "hour",
        "weekday",
        "item_count",
        "changed_count",
        F.coalesce(minutes_between("order_time", "pickup_time").cast("double"), F.lit(0.0)).alias("wait_minutes"),
        F.coalesce("distance", F.lit(0.0)).alias("distance"),
        F.col("duration").cast("double").alias("duration"),
        F.coalesce(F.col("distance") * 60 / F.nullif(F.col("duration"), F.lit(0)), F.lit(0.0)).alias("speed_kmh"),
    )
