"""Model jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.models import learning
from kitchenledger.plans import inputs


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = inputs.loyalty_tables(spark, data_dir)
    return learning.customer_segments(purchases, menu)


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, menu, _ = inputs.loyalty_tables(spark, data_dir)
    return learning.product_recommendations(purchases, menu)


def rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.rating_model(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir), inputs.rated(spark, data_dir))


def cancellation_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.cancellation_model(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))


def duration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.duration_model(inputs.lines(spark, data_dir), inputs.runs(spark, data_dir))
