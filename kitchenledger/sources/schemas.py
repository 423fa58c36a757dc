"""Explicit schemas of the input tables.

Nothing is inferred: dirty measures in ``runner_orders`` arrive as text and are
typed by :func:`kitchenledger.operators.cleaning.type_deliveries`.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(("customer_id", LongType()), ("order_date", DateType()), ("product_id", LongType()))
MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", LongType()))
MEMBERS = _schema(("customer_id", LongType()), ("join_date", DateType()))

CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)
# Courier records exactly as received: every measure is text.
RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
RATINGS = _schema(("order_id", LongType()), ("rating", IntegerType()), ("rated_at", TimestampNTZType()))
PIZZA_NAMES = _schema(("pizza_id", LongType()), ("pizza_name", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", LongType()), ("toppings", StringType()))

# Typed courier records, the output of type_deliveries.
DELIVERIES = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", TimestampNTZType()),
    ("distance", DoubleType()),
    ("duration", IntegerType()),
    ("cancellation", StringType()),
)
RECIPES = _schema(("pizza_id", LongType()), ("topping_id", LongType()))
VALID_RATINGS = _schema(("order_id", LongType()), ("rating", IntegerType()))

SCHEMAS = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "ratings": RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "pizza_recipes": PIZZA_RECIPES,
}
