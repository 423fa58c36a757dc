"""Preparation of the raw delivery tables: cleaning, typing, normalising, validating.

Every operator here is a projection or a small aggregation; none of them
reorders or drops rows unless its purpose is to drop them (ratings).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import (
    id_list,
    is_blank,
    mark_missing,
    parse_decimal,
    parse_timestamp,
    parse_whole,
)

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]

# Values that a blank measure takes when typed: no distance, no time, the zero day.
BLANK_DISTANCE = 0.0
BLANK_DURATION = 0
BLANK_PICKUP = datetime.datetime(1900, 1, 1, 0, 0, 0)


def clean_order_lines(customer_orders: DataFrame, fill: str = " ") -> DataFrame:
    """Mark missing exclusions and extras with ``fill``.

    A NULL cell, or one whose whole text is 'null' in any case, becomes
    ``fill``; every other value (``''``, ``' '``, id lists) is kept byte for
    byte.  One output row per input row; idempotent.
    """
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        mark_missing("exclusions", fill).alias("exclusions"),
        mark_missing("extras", fill).alias("extras"),
        "order_time",
    )


def _strip_unit(value, units: list[str]):
    """Lower-case and strip the characters of the first unit the text ends with."""
    lowered = F.lower(value)
    result = None
    for unit in units:
        branch = F.btrim(lowered, F.lit(unit))
        result = F.when(lowered.endswith(unit), branch) if result is None else result.when(lowered.endswith(unit), branch)
    return result.otherwise(value)


def delivery_text_columns(fill: str = " ") -> dict:
    """Cleaning expressions over the raw courier columns, by output name."""
    return {
        "pickup_time": mark_missing("pickup_time", fill, nulls=False),
        "distance": _strip_unit(mark_missing("distance", fill, nulls=False), ["km"]),
        "duration": _strip_unit(mark_missing("duration", fill, nulls=False), ["mins", "minute", "minutes"]),
        "cancellation": mark_missing("cancellation", fill),
    }


def clean_delivery_text(runner_orders: DataFrame, fill: str = " ") -> DataFrame:
    """Clean courier records as text.

    * pickup_time, distance, duration: 'null' in any case becomes ``fill``;
      NULL stays NULL.
    * distance ending in 'km' (any case) is lower-cased and stripped of every
      leading and trailing 'k' and 'm', so '4.0 km' gives '4.0 '.
    * duration ending in 'mins', else 'minute', else 'minutes' is lower-cased
      and stripped of that word's letters at both ends.
    * cancellation: NULL or 'null' becomes ``fill``.

    Other text, such as '7 miles', passes through unchanged.  Idempotent.
    """
    text = delivery_text_columns(fill)
    return runner_orders.select("order_id", "runner_id", *[text[c].alias(c) for c in RUN_COLUMNS[2:]])


def typed_measure_columns(sentinels: bool = True, prefix: str = "") -> dict:
    """Typed pickup_time, distance and duration expressions over columns of cleaned text.

    ``prefix`` comes before the names of those columns.  They must be selected
    first, so that Spark cleans each text once however often it is read here.
    """
    text = {name: F.col(prefix + name) for name in ("pickup_time", "distance", "duration")}

    def typed(name, parsed, sentinel):
        blank = is_blank(text[name])
        if sentinels:
            return F.when(blank, F.lit(sentinel)).otherwise(parsed)
        return F.when(~blank, parsed)

    return {
        "pickup_time": typed("pickup_time", parse_timestamp(text["pickup_time"]), BLANK_PICKUP).cast("timestamp_ntz"),
        "distance": typed("distance", parse_decimal(text["distance"]), BLANK_DISTANCE).cast("double"),
        "duration": typed("duration", parse_whole(text["duration"]), BLANK_DURATION).cast("int"),
    }


def type_deliveries(runner_orders: DataFrame, sentinels: bool = True) -> DataFrame:
    """Typed courier records ("runs"): pickup timestamp, distance in km, duration in minutes.

    The raw text is cleaned first, exactly as :func:`clean_delivery_text`.  A
    blank value becomes 0.0, 0 and 1900-01-01 00:00:00 (or NULL with
    ``sentinels=False``); NULL stays NULL; unreadable text such as '7 miles'
    becomes NULL instead of failing the job.
    """
    typed = typed_measure_columns(sentinels)
    return clean_delivery_text(runner_orders).select(
        "order_id",
        "runner_id",
        typed["pickup_time"].alias("pickup_time"),
        typed["distance"].alias("distance"),
        typed["duration"].alias("duration"),
        "cancellation",
    )


def is_delivered(distance="distance"):
    """A run is delivered when its distance is known and not 0."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.coalesce(d != 0, F.lit(False))


def delivered_runs(runs: DataFrame) -> DataFrame:
    """The runs that were delivered."""
    return runs.where(is_delivered())


def normalize_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """One row per (pizza_id, topping_id) from the comma-list recipe column.

    Pieces are trimmed; empty and non-numeric pieces are skipped; a topping
    named twice gives one row; a NULL list gives none.
    """
    return (
        pizza_recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
        .where(F.col("topping_id").isNotNull())
        .distinct()
    )


def recipe_addition(pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """A new product with every topping: id = largest pizza_id + 1."""
    new_id = pizza_names.select((F.max("pizza_id") + 1).alias("pizza_id")).scalar()
    return (
        pizza_toppings.where(F.col("topping_id").isNotNull())
        .select(new_id.cast("bigint").alias("pizza_id"), "topping_id")
        .distinct()
    )


def extend_recipes(recipes: DataFrame, additions: DataFrame) -> DataFrame:
    """Normalised recipes plus new rows, with the schema unchanged."""
    return recipes.select("pizza_id", "topping_id").unionByName(additions.select("pizza_id", "topping_id"))


RATING_REJECT_OUT_OF_RANGE = "out_of_range"
RATING_REJECT_UNKNOWN_ORDER = "unknown_order"
RATING_REJECT_NOT_DELIVERED = "not_delivered"


def classify_ratings(ratings: DataFrame, runs: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Raw ratings with a ``reason`` column: NULL when valid, else why it is rejected.

    Checks in order: rating NULL or outside [low, high], order unknown to the
    courier records, order not delivered.
    """
    status = runs.select("order_id", is_delivered().alias("_delivered"))
    joined = ratings.join(status, "order_id", "left")
    reason = (
        F.when(F.col("rating").isNull() | ~F.col("rating").between(low, high), F.lit(RATING_REJECT_OUT_OF_RANGE))
        .when(F.col("_delivered").isNull(), F.lit(RATING_REJECT_UNKNOWN_ORDER))
        .when(~F.col("_delivered"), F.lit(RATING_REJECT_NOT_DELIVERED))
    )
    return joined.select(*ratings.columns, reason.alias("reason"))


def latest_rating(valid: DataFrame) -> DataFrame:
    """One rating per order: latest rated_at wins, then the highest rating."""
    best = F.max(F.struct("rated_at", "rating"))
    return valid.groupBy("order_id").agg(best.alias("_best")).select(
        "order_id", F.col("_best.rating").alias("rating")
    )


def load_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """The ratings table: one valid 1-to-5 rating per delivered order.

    Invalid rows (see :func:`classify_ratings`) never reach the output; among
    an order's valid rows the latest ``rated_at`` wins, then the highest rating.
    """
    valid = ratings.where(F.col("rating").between(1, 5)).join(
        delivered_runs(runs).select("order_id"), "order_id", "left_semi"
    )
    return latest_rating(valid)


def rejected_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rating rows that fail validation, with the reason."""
    return classify_ratings(ratings, runs).where(F.col("reason").isNotNull())


# Expected-result SQL (DuckDB dialect) for the preparation steps, over the raw tables
# registered as views under their own names.  Tests compare the operators with
# it; the delivery reports build on the three common table expressions below.

CLEAN_ORDER_LINES_SQL = """SELECT order_id, customer_id, pizza_id,
  CASE WHEN exclusions IS NULL OR lower(exclusions) = 'null' THEN ' ' ELSE exclusions END AS exclusions,
  CASE WHEN extras IS NULL OR lower(extras) = 'null' THEN ' ' ELSE extras END AS extras,
  order_time
FROM customer_orders"""

CLEAN_DELIVERY_TEXT_SQL = """SELECT order_id, runner_id, p AS pickup_time,
  CASE WHEN lower(d) LIKE '%km' THEN trim(lower(d), 'km') ELSE d END AS distance,
  CASE WHEN lower(u) LIKE '%mins' THEN trim(lower(u), 'mins')
       WHEN lower(u) LIKE '%minute' THEN trim(lower(u), 'minute')
       WHEN lower(u) LIKE '%minutes' THEN trim(lower(u), 'minutes')
       ELSE u END AS duration,
  c AS cancellation
FROM (SELECT order_id, runner_id,
        CASE WHEN lower(pickup_time) = 'null' THEN ' ' ELSE pickup_time END AS p,
        CASE WHEN lower(distance) = 'null' THEN ' ' ELSE distance END AS d,
        CASE WHEN lower(duration) = 'null' THEN ' ' ELSE duration END AS u,
        CASE WHEN cancellation IS NULL OR lower(cancellation) = 'null' THEN ' ' ELSE cancellation END AS c
      FROM runner_orders) marked"""

TYPE_DELIVERIES_SQL = f"""SELECT order_id, runner_id,
  CASE WHEN trim(pickup_time) = '' THEN TIMESTAMP '1900-01-01 00:00:00'
       WHEN regexp_full_match(trim(pickup_time), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
  CASE WHEN trim(distance) = '' THEN CAST(0 AS DOUBLE)
       WHEN regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN TRY_CAST(trim(distance) AS DOUBLE) END AS distance,
  CASE WHEN trim(duration) = '' THEN CAST(0 AS INTEGER)
       WHEN regexp_full_match(trim(duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(duration) AS INTEGER) END AS duration,
  cancellation
FROM ({CLEAN_DELIVERY_TEXT_SQL}) cleaned"""

NORMALIZE_RECIPES_SQL = """SELECT DISTINCT pizza_id, CAST(trim(piece) AS BIGINT) AS topping_id
FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS piece FROM pizza_recipes WHERE toppings IS NOT NULL) pieces
WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+')"""

# The latest valid rating of each delivered order; reads the ``runs`` CTE.
LATEST_VALID_RATING_SQL = """SELECT order_id, rating FROM (
  SELECT r.order_id, r.rating,
         row_number() OVER (PARTITION BY r.order_id ORDER BY r.rated_at DESC, r.rating DESC) AS pick
  FROM ratings r JOIN runs d ON r.order_id = d.order_id
  WHERE r.rating BETWEEN 1 AND 5 AND d.distance IS NOT NULL AND d.distance <> 0) ranked
WHERE pick = 1"""

DELIVERY_TABLES_SQL = f"""lines AS ({CLEAN_ORDER_LINES_SQL}),
runs AS ({TYPE_DELIVERIES_SQL}),
rated AS ({LATEST_VALID_RATING_SQL}),
delivered AS (SELECT * FROM runs WHERE distance IS NOT NULL AND distance <> 0),
recipes AS ({NORMALIZE_RECIPES_SQL})"""

LOAD_RATINGS_SQL = f"WITH {DELIVERY_TABLES_SQL} SELECT order_id, rating FROM rated"

EXTEND_RECIPES_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT pizza_id, topping_id FROM recipes
UNION ALL
SELECT DISTINCT (SELECT max(pizza_id) + 1 FROM pizza_names) AS pizza_id, topping_id FROM pizza_toppings"""
