"""The two report entry points: answer every question and store each answer.

Answers are stored as their own tables, each write a new committed version,
so a rerun or a restart after a stop leaves every answer complete exactly
once.  The returned DataFrame counts the rows of the stored answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators import delivery, ingredients, loyalty, orders, pricing
from kitchenledger.plans import inputs
from kitchenledger.plans.preparation import _row_counts, prepare_tables, store_all
from kitchenledger.sources.store import job_store


def loyalty_answers(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """The twelve loyalty questions, by name."""
    return {
        "customer_spend": loyalty.customer_spend(purchases, menu),
        "visit_days": loyalty.visit_days(purchases, menu),
        "first_purchase": loyalty.first_purchase(purchases, menu),
        "best_seller": loyalty.best_seller(purchases, menu),
        "favourite_items": loyalty.favourite_items(purchases, menu),
        "first_after_joining": loyalty.first_after_joining(purchases, menu, members),
        "last_before_joining": loyalty.last_before_joining(purchases, menu, members),
        "pre_membership_basket": loyalty.pre_membership_basket(purchases, menu, members),
        "loyalty_points": loyalty.loyalty_points(purchases, menu),
        "promotion_points": loyalty.promotion_points(purchases, menu, members),
        "purchase_ledger": loyalty.purchase_ledger(purchases, menu, members),
        "ranked_ledger": loyalty.ranked_ledger(purchases, menu, members),
    }


def run_loyalty_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the loyalty questions over the raw tables and store each answer."""
    store = job_store(spark, "run_loyalty_questions", data_dir)
    answers = loyalty_answers(*inputs.loyalty_tables(spark, data_dir))
    return _row_counts(spark, store_all(store, answers), "question")


def delivery_answers(
    customer_orders: DataFrame,
    lines: DataFrame,
    runs: DataFrame,
    rated: DataFrame,
    recipes: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> dict[str, DataFrame]:
    """The delivery questions, by name, over prepared tables."""
    return {
        "items_ordered": orders.items_ordered(customer_orders),
        "unique_orders": orders.unique_orders(customer_orders),
        "deliveries_per_runner": orders.deliveries_per_runner(runs),
        "delivered_by_product": orders.delivered_by_product(customer_orders, runs),
        "customer_product_counts": orders.customer_product_counts(lines, pizza_names),
        "largest_delivery": orders.largest_delivery(lines, runs),
        "customisation_counts": orders.customisation_counts(lines, runs),
        "fully_customised_count": orders.fully_customised_count(lines, runs),
        "hourly_volume": orders.hourly_volume(lines),
        "weekday_volume": orders.weekday_volume(lines),
        "weekly_signups": delivery.weekly_signups(runners),
        "pickup_minutes": delivery.pickup_minutes(lines, runs),
        "prep_time_by_size": delivery.prep_time_by_size(lines, runs),
        "customer_distance": delivery.customer_distance(lines, runs),
        "duration_spread": delivery.duration_spread(runs),
        "delivery_speed": delivery.delivery_speed(lines, runs),
        "success_rate": delivery.success_rate(runs),
        "standard_ingredients": ingredients.standard_ingredients(recipes, pizza_toppings),
        "top_extra": ingredients.top_extra(lines, pizza_toppings),
        "top_exclusion": ingredients.top_exclusion(lines, pizza_toppings),
        "gross_revenue": pricing.gross_revenue(lines, runs),
        "delivery_report": pricing.delivery_report(lines, runs, rated),
        "net_revenue": pricing.net_revenue(lines, runs),
    }


def run_delivery_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the delivery tables, answer every delivery question, store each answer."""
    store = job_store(spark, "run_delivery_questions", data_dir)
    prepared = prepare_tables(spark, data_dir, store)
    answers = delivery_answers(
        inputs.raw(spark, data_dir, "customer_orders"),
        prepared["order_lines"],
        prepared["deliveries"],
        prepared["ratings"],
        prepared["recipes"],
        inputs.raw(spark, data_dir, "runners"),
        inputs.raw(spark, data_dir, "pizza_names"),
        inputs.raw(spark, data_dir, "pizza_toppings"),
    )
    stored = store_all(store, {f"answers/{name}": df for name, df in answers.items()})
    return _row_counts(spark, {name.split("/", 1)[1]: df for name, df in stored.items()}, "question")
