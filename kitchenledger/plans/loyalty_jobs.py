"""Loyalty-programme questions as jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators import approx, loyalty, visits
from kitchenledger.plans.inputs import loyalty_tables


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.customer_spend(purchases, menu)


def visit_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.visit_days(purchases, menu)


def first_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.first_purchase(purchases, menu)


def best_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.best_seller(purchases, menu)


def favourite_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.favourite_items(purchases, menu)


def first_after_joining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_after_joining(*loyalty_tables(spark, data_dir))


def last_before_joining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.last_before_joining(*loyalty_tables(spark, data_dir))


def pre_membership_basket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.pre_membership_basket(*loyalty_tables(spark, data_dir))


def loyalty_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return loyalty.loyalty_points(purchases, menu)


def promotion_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.promotion_points(*loyalty_tables(spark, data_dir))


def promotion_points_as_asked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.promotion_points_as_asked(*loyalty_tables(spark, data_dir))


def purchase_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.purchase_ledger(*loyalty_tables(spark, data_dir))


def ranked_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.ranked_ledger(*loyalty_tables(spark, data_dir))


def promotion_week_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.promotion_week_offsets(*loyalty_tables(spark, data_dir))


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_summary(*loyalty_tables(spark, data_dir))


def monthly_points_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.monthly_points_statement(*loyalty_tables(spark, data_dir))


def approx_frequent_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return approx.approx_frequent_products(purchases, menu)


def member_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_retention(*loyalty_tables(spark, data_dir))


def items_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return visits.items_bought_together(purchases, menu)


def membership_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.membership_effect(*loyalty_tables(spark, data_dir))


def next_visit_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return visits.next_visit_curve(purchases, menu)


def monthly_menu_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = loyalty_tables(spark, data_dir)
    return visits.monthly_menu_sales(purchases, menu)
