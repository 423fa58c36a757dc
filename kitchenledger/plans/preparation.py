"""Preparation jobs: clean, type, normalise and validate the delivery tables and store them.

Each job reads the raw tables with explicit schemas, writes its output as a
new committed version of a stored table (a rerun replaces it, a half-written
version is never read) and returns the stored table read back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.operators import cleaning, pricing, quality
from kitchenledger.plans import inputs
from kitchenledger.sources import schemas
from kitchenledger.sources.store import TableStore, job_store


def _stored(store: TableStore, name: str, df: DataFrame, schema=None) -> DataFrame:
    path = store.replace(name, df)
    reader = store.spark.read
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def clean_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order lines and store them as the ``order_lines`` table."""
    store = job_store(spark, "clean_order_lines", data_dir)
    lines = cleaning.clean_order_lines(inputs.raw(spark, data_dir, "customer_orders"))
    return _stored(store, "order_lines", lines, schemas.CUSTOMER_ORDERS)


def clean_delivery_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier records cleaned as text (not stored; type_deliveries stores the typed form)."""
    return cleaning.clean_delivery_text(inputs.raw(spark, data_dir, "runner_orders"))


def type_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the courier records and store them as the ``deliveries`` table."""
    store = job_store(spark, "type_deliveries", data_dir)
    runs = cleaning.type_deliveries(inputs.raw(spark, data_dir, "runner_orders"))
    return _stored(store, "deliveries", runs, schemas.DELIVERIES)


def normalize_recipes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the recipe lists and store them as the ``recipes`` table."""
    store = job_store(spark, "normalize_recipes", data_dir)
    recipes = cleaning.normalize_recipes(inputs.raw(spark, data_dir, "pizza_recipes"))
    return _stored(store, "recipes", recipes, schemas.RECIPES)


def _store_ratings(store: TableStore, ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Write valid ratings and quarantined rows; return the stored ratings."""
    classified = cleaning.classify_ratings(ratings, runs)
    store.replace("rejected_ratings", classified.where(F.col("reason").isNotNull()))
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    return _stored(store, "ratings", cleaning.latest_rating(valid), schemas.VALID_RATINGS)


def load_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ratings feed, quarantine rejected rows with a reason, store the ratings table."""
    store = job_store(spark, "load_ratings", data_dir)
    return _store_ratings(store, inputs.raw(spark, data_dir, "ratings"), inputs.runs(spark, data_dir))


def extend_recipes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the normalised recipes, append a new all-toppings product, read the table back.

    Every run starts a new version of the table from the recipes as they are now,
    so a rerun follows changed recipes and adds nothing twice.
    """
    version = f"recipes_{uuid.uuid4().hex}"
    store = job_store(spark, "extend_recipes", data_dir)
    recipes = cleaning.normalize_recipes(inputs.raw(spark, data_dir, "pizza_recipes"))
    store.append_batch(version, "standard", recipes)
    addition = cleaning.recipe_addition(
        inputs.raw(spark, data_dir, "pizza_names"), inputs.raw(spark, data_dir, "pizza_toppings")
    )
    store.append_batch(version, "all_toppings_product", addition)
    return store.read_batches(version, schemas.RECIPES)


def unparseable_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine courier records whose measures cannot be read, as their own table."""
    store = job_store(spark, "unparseable_deliveries", data_dir)
    return _stored(store, "unparseable_deliveries", quality.unparseable_deliveries(inputs.raw(spark, data_dir, "runner_orders")))


def delivery_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide ledger of ordered pizzas as the ``delivery_ledger`` table; a rerun replaces it."""
    store = job_store(spark, "delivery_ledger", data_dir)
    ledger = pricing.delivery_ledger(
        inputs.lines(spark, data_dir), inputs.runs(spark, data_dir), inputs.rated(spark, data_dir), inputs.raw(spark, data_dir, "pizza_names")
    )
    return _stored(store, "delivery_ledger", ledger)


def store_all(
    store: TableStore, tables: dict[str, DataFrame], parallel_writes: int = 8, table_schemas: dict | None = None
) -> dict[str, DataFrame]:
    """Write several independent tables, a few Spark jobs at a time; return them read back.

    The writes share nothing, so submitting them from a small thread pool
    lets the scheduler overlap their stages instead of idling between jobs.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = {name: pool.submit(_stored, store, name, df, (table_schemas or {}).get(name)) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def _row_counts(spark: SparkSession, stored: dict[str, DataFrame], label: str) -> DataFrame:
    """One (name, row_count) row per stored table, counted from the stored files."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in stored.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def prepare_tables(spark: SparkSession, data_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Write order_lines, deliveries, recipes and ratings (plus rejected ratings).

    The first three are independent and written together; ratings are then
    validated against the stored deliveries, so every report that follows
    reads typed, pruned Parquet instead of re-cleaning text.
    """
    first = store_all(
        store,
        {
            "order_lines": cleaning.clean_order_lines(inputs.raw(spark, data_dir, "customer_orders")),
            "deliveries": cleaning.type_deliveries(inputs.raw(spark, data_dir, "runner_orders")),
            "recipes": cleaning.normalize_recipes(inputs.raw(spark, data_dir, "pizza_recipes")),
        },
        table_schemas={"order_lines": schemas.CUSTOMER_ORDERS, "deliveries": schemas.DELIVERIES, "recipes": schemas.RECIPES},
    )
    first["ratings"] = _store_ratings(store, inputs.raw(spark, data_dir, "ratings"), first["deliveries"])
    return first


def prepare_delivery_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole delivery preparation and return the stored row count of each table."""
    store = job_store(spark, "prepare_delivery_tables", data_dir)
    return _row_counts(spark, prepare_tables(spark, data_dir, store), "table_name")


RATING_BATCHES = "rating_batches"


def append_rating_batches(spark: SparkSession, data_dir: str, store: TableStore | None = None, parallel_dates: int = 8) -> DataFrame:
    """Create the typed ratings table and append the feed one calendar date of ``rated_at`` at a time.

    Each date is a batch with its own commit, so a run that stops half way keeps the dates
    it finished, and the next run appends the others.  A batch is named by its date and a
    digest of its rows: a date whose rows changed counts as new.  Only rows with a rating
    from 1 to 5 are appended.  Returns the table read back.

    The feed is first stored by date, in one pass, so appending a date reads only its own
    rows.  ``parallel_dates`` neighbouring dates are appended at once, earliest first.
    """
    store = store or job_store(spark, "append_rating_batches", data_dir)
    feed = inputs.raw(spark, data_dir, "ratings").where(F.col("rating").between(1, 5) & F.col("rated_at").isNotNull())
    feed = feed.select("order_id", "rating", "rated_at", F.to_date("rated_at").alias("day"))
    digest = F.sum(F.xxhash64("order_id", "rating", "rated_at").cast("decimal(38,0)"))
    # One entry per date: bounded by the calendar, not by the data volume.
    days = feed.groupBy("day").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).collect()
    wanted = {f"{row.day}_{row.n}_{row.digest}": row.day for row in days}
    stored = store.committed_batches(RATING_BATCHES)
    pending = sorted(batch for batch in wanted if batch not in stored)
    if pending:
        missing = feed.where(F.col("day").isin([wanted[batch] for batch in pending]))
        # Rebalancing keeps small dates in one file and splits large ones over several tasks.
        by_day = store.replace("ratings_by_day", missing.hint("rebalance", F.col("day")), "day")

        def append(batch: str) -> None:
            rows = spark.read.schema(schemas.RATINGS).parquet(f"{by_day}/day={wanted[batch]}")
            store.append_batch(RATING_BATCHES, batch, rows)

        with ThreadPoolExecutor(max_workers=parallel_dates) as pool:
            for start in range(0, len(pending), parallel_dates):
                list(pool.map(append, pending[start : start + parallel_dates]))
    return store.read_batches(RATING_BATCHES, schemas.RATINGS, set(wanted))


# Expected-result SQL (DuckDB dialect): the batch-appended table holds exactly the
# raw rows rated 1 to 5, repeats included.
APPENDED_RATINGS_SQL = "SELECT order_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5"
