"""Models: complete outputs, held-out quality no worse than a constant baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kitchenledger.models import learning
from kitchenledger.models.features import customer_history, order_features
from kitchenledger.plans import model_jobs


@pytest.fixture(scope="module")
def data(sf_small):
    return sf_small


def test_segments_cover_every_buying_customer(spark, data):
    segments = model_jobs.customer_segments_job(spark, data)
    buyers = (
        spark.read.parquet(f"{data}/purchases.parquet")
        .join(spark.read.parquet(f"{data}/menu.parquet"), "product_id")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .count()
    )
    assert segments.count() == buyers
    assert segments.select("customer_id").distinct().count() == buyers
    found = {r[0] for r in segments.select("segment").distinct().collect()}
    assert found <= {0, 1, 2, 3} and len(found) >= 2


def test_recommendations_are_new_items(spark, data):
    recs = model_jobs.product_recommendations_job(spark, data)
    bought = (
        spark.read.parquet(f"{data}/purchases.parquet")
        .join(spark.read.parquet(f"{data}/menu.parquet"), "product_id")
        .select("customer_id", "product_id")
        .distinct()
    )
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    # Five per customer, or as many as remain for a customer who has bought nearly everything.
    items = bought.select("product_id").distinct().count()
    expected = (
        bought.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.least(F.lit(5), F.lit(items) - F.count(F.lit(1))).alias("expected"))
        .where(F.col("expected") > 0)
    )
    got = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("got"))
    assert expected.join(got, "customer_id", "full").where(~F.col("expected").eqNullSafe(F.col("got"))).count() == 0


def _rmse_vs_baseline(df, label, prediction):
    train_mean = df.where(F.col("split") == "train").select(F.avg(label)).first()[0]
    test = df.where(F.col("split") == "test")
    rmse, base = test.select(
        F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)),
        F.sqrt(F.avg((F.col(label) - F.lit(train_mean)) ** 2)),
    ).first()
    return rmse, base


def test_rating_model_is_no_worse_than_the_mean(spark, data):
    scored = model_jobs.rating_model_job(spark, data)
    assert scored.where(F.col("split") == "test").count() > 0
    rmse, base = _rmse_vs_baseline(scored, "rating", "predicted_rating")
    assert rmse <= base * 1.05


def test_duration_model_is_no_worse_than_the_mean(spark, data):
    scored = model_jobs.duration_model_job(spark, data)
    rmse, base = _rmse_vs_baseline(scored, "duration", "predicted_minutes")
    assert rmse <= base * 1.05


def test_cancellation_model_gives_calibrated_probabilities(spark, data):
    scored = model_jobs.cancellation_model_job(spark, data)
    low, high = scored.select(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= low <= high <= 1.0
    test = scored.where(F.col("split") == "test")
    rate, mean_p = test.select(F.avg("cancelled"), F.avg("cancel_probability")).first()
    assert abs(rate - mean_p) < 0.05


def made_up_orders(spark, couriers, orders=4000):
    """Invented order lines and typed courier records; order n has 1 to 5 lines and is carried by courier n modulo ``couriers``."""
    ids = spark.range(orders).withColumnRenamed("id", "order_id")
    time = F.timestamp_seconds(1_600_000_000 + F.col("order_id") * 600).cast("timestamp_ntz")
    runs = ids.select(
        "order_id",
        (F.col("order_id") % couriers).alias("runner_id"),
        (time + F.expr("interval 10 minutes")).alias("pickup_time"),
        (1 + F.pmod(F.xxhash64("order_id", F.lit(1)), 120) / 10).alias("distance"),
        (10 + F.pmod(F.xxhash64("order_id", F.lit(2)), 40)).cast("int").alias("duration"),
        F.lit(" ").alias("cancellation"),
    )
    lines = ids.select("order_id", (F.col("order_id") % 700).alias("customer_id"), time.alias("order_time")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("order_id") % 5)).alias("pizza_id")
    )
    return lines.select("*", F.lit(" ").alias("exclusions"), F.lit(" ").alias("extras")), runs


def test_duration_model_learns_couriers_but_not_noise(spark):
    lines, noise = made_up_orders(spark, couriers=2000)
    rmse, base = _rmse_vs_baseline(learning.duration_model(lines, noise), "duration", "predicted_minutes")
    assert rmse <= base * 1.03
    lines, runs = made_up_orders(spark, couriers=50)
    paced = runs.withColumn("duration", (F.col("runner_id") + F.col("duration") / 5).cast("int"))
    rmse, base = _rmse_vs_baseline(learning.duration_model(lines, paced), "duration", "predicted_minutes")
    assert rmse <= base * 0.5


def test_rating_model_learns_from_distance(spark):
    lines, runs = made_up_orders(spark, couriers=50)
    rated = runs.select("order_id", (5 - F.col("distance") / 3).cast("int").alias("rating"))
    rmse, base = _rmse_vs_baseline(learning.rating_model(lines, runs, rated), "rating", "predicted_rating")
    assert rmse <= base * 0.6


def test_cancellation_model_learns_from_order_size(spark):
    lines, runs = made_up_orders(spark, couriers=50)
    large = runs.withColumn("cancellation", F.when(F.col("order_id") % 5 == 4, "Too long a wait").otherwise(" "))
    test = learning.cancellation_model(lines, large).where("split = 'test'")
    chance = dict(test.groupBy("cancelled").agg(F.avg("cancel_probability")).collect())
    assert chance[1] > chance[0] + 0.3


def test_history_counts_earlier_days_only(spark):
    columns = "order_id long, customer_id long, exclusions string, extras string, order_time timestamp_ntz"
    days = [(1, 5, "2021-01-01 10:00:00"), (1, 5, "2021-01-01 10:00:00"), (2, 5, "2021-01-03 10:00:00"), (3, 5, "2021-01-03 12:00:00"), (4, None, None)]
    lines = spark.createDataFrame([(o, c, None, None, t) for o, c, t in days], columns.replace("timestamp_ntz", "string"))
    lines = lines.withColumn("order_time", F.col("order_time").cast("timestamp_ntz"))
    found = customer_history(order_features(lines)).select(F.col("order_day").cast("string"), "customer_orders", "customer_avg_items")
    assert sorted(map(tuple, found.collect())) == [("2021-01-01", None, None), ("2021-01-03", 1, 2.0)]


def test_models_keep_nothing_in_memory(spark):
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    learning.duration_model(*made_up_orders(spark, couriers=50, orders=500)).count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
