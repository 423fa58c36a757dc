"""Delivery-service questions as jobs over a folder of input tables.

Each job derives cleaned lines, typed runs and validated ratings from the raw
tables inside its own plan; :mod:`kitchenledger.plans.reports` instead
prepares them once and stores them for a whole report run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators import approx, delivery, fleet, ingredients, orders, pricing, profiles, quality
from kitchenledger.plans import inputs


def items_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_ordered(inputs.raw(spark, data_dir, "customer_orders"))


def unique_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unique_orders(inputs.raw(spark, data_dir, "customer_orders"))


def deliveries_per_runner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.deliveries_per_runner(inputs.runs(spark, data_dir))


def delivered_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_by_product(inputs.raw(spark, data_dir, "customer_orders"), inputs.runs(spark, data_dir))


def customer_product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_product_counts(inputs.lines(spark, data_dir), inputs.raw(spark, data_dir, "pizza_names"))


def largest_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest_delivery(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def customisation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customisation_counts(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def fully_customised_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.fully_customised_count(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.hourly_volume(inputs.lines(spark, data_dir))


def weekday_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_volume(inputs.lines(spark, data_dir))


def weekday_volume_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_volume_as_asked(inputs.lines(spark, data_dir))


def weekday_hour_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_hour_volume(inputs.lines(spark, data_dir))


def weekly_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.weekly_signups(inputs.raw(spark, data_dir, "runners"))


def weekly_signups_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.weekly_signups(inputs.raw(spark, data_dir, "runners"), floor=True)


def pickup_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_minutes(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def pickup_minutes_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_minutes_as_asked(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def prep_time_by_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.prep_time_by_size(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def customer_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_distance(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def customer_distance_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_distance_as_asked(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def duration_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duration_spread(inputs.runs(spark, data_dir))


def delivery_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_speed(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.success_rate(inputs.runs(spark, data_dir))


def success_rate_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.success_rate_as_asked(inputs.runs(spark, data_dir))


def standard_ingredients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.standard_ingredients(inputs.recipes(spark, data_dir), inputs.raw(spark, data_dir, "pizza_toppings"))


def top_extra_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_extra(inputs.lines(spark, data_dir), inputs.raw(spark, data_dir, "pizza_toppings"))


def top_extra_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_extra_as_asked(inputs.lines(spark, data_dir), inputs.raw(spark, data_dir, "pizza_toppings"))


def top_exclusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_exclusion(inputs.lines(spark, data_dir), inputs.raw(spark, data_dir, "pizza_toppings"))


def top_exclusion_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_exclusion_as_asked(
        inputs.lines(spark, data_dir), inputs.raw(spark, data_dir, "pizza_toppings")
    )


def topping_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.topping_usage(
        inputs.lines(spark, data_dir),
        inputs.runs(spark, data_dir),
        inputs.recipes(spark, data_dir),
        inputs.raw(spark, data_dir, "pizza_toppings"),
    )


def gross_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.gross_revenue(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def net_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.net_revenue(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def delivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.delivery_report(
        inputs.lines(spark, data_dir), inputs.runs(spark, data_dir), inputs.rated(spark, data_dir)
    )


def daily_delivery_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.daily_delivery_summary(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def customer_order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_order_history(
        inputs.lines(spark, data_dir), inputs.runs(spark, data_dir), inputs.rated(spark, data_dir)
    )


def runner_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.runner_scorecard(
        inputs.raw(spark, data_dir, "runners"),
        inputs.runs(spark, data_dir),
        inputs.lines(spark, data_dir),
        inputs.rated(spark, data_dir),
    )


def delivery_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_quality_report(inputs.raw(spark, data_dir, "runner_orders"))


def orphan_order_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_order_audit(
        inputs.raw(spark, data_dir, "customer_orders"), inputs.raw(spark, data_dir, "runner_orders")
    )


def cancellation_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancellation_reasons(inputs.runs(spark, data_dir))


def approx_daily_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_customers(inputs.raw(spark, data_dir, "customer_orders"))


def approx_duration_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_percentiles(inputs.runs(spark, data_dir))


def courier_weekly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.courier_weekly_load(inputs.runs(spark, data_dir))


def kitchen_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.kitchen_tickets(
        inputs.lines(spark, data_dir),
        inputs.raw(spark, data_dir, "pizza_names"),
        inputs.recipes(spark, data_dir),
        inputs.raw(spark, data_dir, "pizza_toppings"),
    )


def topping_stock_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.topping_stock_forecast(
        inputs.lines(spark, data_dir),
        inputs.runs(spark, data_dir),
        inputs.recipes(spark, data_dir),
        inputs.raw(spark, data_dir, "pizza_toppings"),
    )


def hourly_fleet_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.hourly_fleet_peak(inputs.runs(spark, data_dir))


def courier_idle_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.courier_idle_time(inputs.runs(spark, data_dir))


def courier_speed_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.courier_speed_trend(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def order_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.order_history_features(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))
