"""Customer segments, product recommendations and delivery predictions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import has_value
from kitchenledger.models.features import customer_history, delivery_features, order_features, split_column
from kitchenledger.operators.cleaning import is_delivered
from kitchenledger.operators.loyalty import menu_purchases


#: Average deliveries that every courier is taken to have made besides their own.
PRIOR_DELIVERIES = 10


def _fitted(stages: list, rows: DataFrame) -> PipelineModel:
    """Train on ``rows``, which are kept in memory only while the stages are fitted."""
    rows = rows.persist()
    try:
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def customer_segments(purchases: DataFrame, menu: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Cluster customers by recency, visit frequency and spend (k-means on scaled log features).

    Recency is counted in days back from the latest purchase in the data.
    Returns one row per customer with its features and ``segment``.
    """
    joined = menu_purchases(purchases, menu).where(F.col("customer_id").isNotNull())
    latest = joined.select(F.max("order_date")).scalar()
    profile = joined.groupBy("customer_id").agg(
        F.datediff(latest, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("total_spend"),
    ).fillna(0, ["recency_days"])
    logged = profile.select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("visit_days").alias("_f"),
        F.log1p("total_spend").alias("_m"),
    )
    stages = [
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ]
    model = _fitted(stages, logged)
    return model.transform(logged).select(
        "customer_id", "recency_days", "visit_days", "total_spend", F.col("segment").cast("int").alias("segment")
    )


def product_recommendations(purchases: DataFrame, menu: DataFrame, n: int = 5) -> DataFrame:
    """``n`` menu items per customer that the customer has not bought, by similarity between items.

    Two items are similar if the same customers buy them (cosine similarity).  An
    item's score is its similarity to all that the customer has bought, each
    weighted by the logarithm of its units; popularity decides between items that
    share no customer with them.  Only the item-by-item table, whose size the menu
    bounds, reaches the driver; customers are scored in place and keep their ids.
    """
    bought = (
        menu_purchases(purchases, menu)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.log1p(F.count(F.lit(1))).alias("weight"))
    )
    products = [r[0] for r in bought.select("product_id").distinct().orderBy("product_id").collect()]
    baskets = bought.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "weight")).alias("items"))

    def weights(items: pd.Series) -> np.ndarray:
        rows = np.repeat(np.arange(len(items)), items.map(len))
        out = np.zeros((len(items), len(products)))
        out[rows, np.searchsorted(products, [i["product_id"] for basket in items for i in basket])] = [i["weight"] for basket in items for i in basket]
        return out

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(products), len(products)))
        for batch in batches:
            held = (weights(batch["items"]) > 0).astype(float)
            total += held.T @ held
        first, second = np.nonzero(total)
        yield pd.DataFrame({"first": first, "second": second, "customers": total[first, second]})

    common = np.zeros((len(products), len(products)))
    counted = baskets.mapInPandas(together, "first long, second long, customers double").groupBy("first", "second").agg(F.sum("customers"))
    for first, second, customers in counted.collect():
        common[first, second] = customers
    popular = np.diag(common).copy()
    similar = common / np.sqrt(np.outer(popular, popular)) + 1e-6 * popular / max(popular.sum(initial=0), 1)

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = weights(batch["items"])
            scores = np.where(held > 0, -np.inf, held @ similar)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            found = np.take_along_axis(scores, best, axis=1)
            row, place = np.nonzero(found > -np.inf)
            ids = np.array(products, np.int64)[best[row, place]]
            yield pd.DataFrame({"customer_id": batch["customer_id"].to_numpy()[row], "rank": place + 1, "product_id": ids, "score": found[row, place]})

    ranked = baskets.mapInPandas(recommend, "customer_id long, rank int, product_id long, score double")
    return ranked.join(menu.select("product_id", "product_name"), "product_id", "left").select(
        "customer_id", "rank", "product_id", "product_name", "score"
    )


def _assembled(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")


def rating_model(lines: DataFrame, runs: DataFrame, rated: DataFrame) -> DataFrame:
    """Predict a delivered order's rating from wait, distance, duration, speed, size and hour.

    A regularised linear regression (one pass of summary statistics, so it
    trains in a single distributed aggregation) over standardised features
    with the hour one-hot encoded; returns every rated order with its split,
    true rating and prediction.
    """
    features = (
        delivery_features(lines, runs)
        .join(rated, "order_id", "inner")
        .select("*", split_column("order_id").alias("split"), F.col("rating").cast("double").alias("label"))
        .fillna(0.0, ["duration"])
    )
    stages = [
        OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], handleInvalid="keep"),
        _assembled(["wait_minutes", "distance", "duration", "speed_kmh", "item_count", "hour_vec"]),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, solver="normal"),
    ]
    model = _fitted(stages, features.where(F.col("split") == "train"))
    return model.transform(features).select("order_id", "split", "rating", F.col("prediction").alias("predicted_rating"))


def cancellation_model(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Chance that an order is cancelled, from its time, size, changes and the customer's earlier orders.

    The label is a non-blank cleaned cancellation text.  Logistic regression
    on the train split; returns every run that has lines with its split,
    label and probability.
    """
    orders = order_features(lines)
    history = customer_history(orders)
    data = (
        orders.join(runs.select("order_id", "cancellation"), "order_id", "inner")
        .withColumn("order_day", F.to_date("order_time"))
        .join(history, ["customer_id", "order_day"], "left")
        .select(
            "order_id",
            split_column("order_id").alias("split"),
            F.when(has_value("cancellation"), 1.0).otherwise(0.0).alias("label"),
            F.col("hour").cast("double").alias("hour"),
            F.col("weekday").cast("double").alias("weekday"),
            F.col("item_count").cast("double").alias("item_count"),
            F.col("changed_count").cast("double").alias("changed_count"),
            F.coalesce(F.col("customer_orders").cast("double"), F.lit(0.0)).alias("customer_orders"),
            F.coalesce("customer_avg_items", F.lit(0.0)).alias("customer_avg_items"),
        )
    )
    stages = [
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
        _assembled(["hour_vec", "weekday_vec", "item_count", "changed_count", "customer_orders", "customer_avg_items"]),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ]
    model = _fitted(stages, data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "order_id",
        "split",
        F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def duration_model(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Predict delivery minutes from distance, hour, weekday and the courier's history.

    Courier history is the number and mean duration of the courier's other
    deliveries in the train split, so no row sees its own label.  The mean is
    pulled towards that of all couriers, as if the courier had made
    ``PRIOR_DELIVERIES`` average deliveries besides.
    """
    features = delivery_features(lines, runs.where(is_delivered() & (F.col("duration") > 0))).select(
        "*", split_column("order_id").alias("split")
    )
    train = features.where(F.col("split") == "train")
    history = train.groupBy("runner_id").agg(F.sum("duration").alias("minutes"), F.count(F.lit(1)).alias("deliveries"))
    overall = train.select(F.avg("duration")).first()[0] or 0.0
    own = (F.col("split") == "train").cast("int")
    others = F.coalesce(F.col("deliveries") - own, F.lit(0))
    minutes = F.coalesce(F.col("minutes") - own * F.col("duration"), F.lit(0.0))
    data = features.join(history, "runner_id", "left").select(
        "order_id",
        "runner_id",
        "split",
        F.col("duration").alias("label"),
        "distance",
        F.col("hour").cast("double").alias("hour"),
        F.col("weekday").cast("double").alias("weekday"),
        ((minutes + PRIOR_DELIVERIES * overall) / (others + PRIOR_DELIVERIES)).alias("runner_avg_minutes"),
        others.cast("double").alias("runner_deliveries"),
    )
    stages = [
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
        _assembled(["distance", "hour_vec", "weekday_vec", "runner_avg_minutes", "runner_deliveries"]),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, solver="normal"),
    ]
    model = _fitted(stages, data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "order_id", "runner_id", "split", F.col("label").cast("int").alias("duration"), F.col("prediction").alias("predicted_minutes")
    )
