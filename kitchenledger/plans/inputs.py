"""Typed inputs shared by the jobs: raw tables and the prepared delivery tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators.cleaning import clean_order_lines, load_ratings, normalize_recipes, type_deliveries
from kitchenledger.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def loyalty_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """purchases, menu and members."""
    return raw(spark, data_dir, "purchases"), raw(spark, data_dir, "menu"), raw(spark, data_dir, "members")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines."""
    return clean_order_lines(raw(spark, data_dir, "customer_orders"))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed courier records."""
    return type_deliveries(raw(spark, data_dir, "runner_orders"))


def recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised recipes."""
    return normalize_recipes(raw(spark, data_dir, "pizza_recipes"))


def rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ratings, one per delivered order."""
    return load_ratings(raw(spark, data_dir, "ratings"), runs(spark, data_dir))
