"""Small hand-built tables with the awkward cases the reports must handle.

The rows are made up for the tests: a few customers, a duplicated purchase,
a product missing from the menu, missing markers in every spelling the
courier records use, a cancelled order and an unpriced product.
"""

from __future__ import annotations

import datetime as dt

from kitchenledger.sources import schemas

D = dt.date
T = dt.datetime

MENU = [(1, "sushi", 8), (2, "soup", 5), (3, "tea", 3)]
MEMBERS = [(1, D(2024, 1, 10)), (2, D(2024, 1, 10)), (4, D(2024, 1, 1))]  # 3 never joins; 4 never buys
PURCHASES = [
    (1, D(2024, 1, 5), 2),  # two items on the first day
    (1, D(2024, 1, 5), 3),
    (1, D(2024, 1, 10), 2),  # joining day
    (1, D(2024, 1, 16), 3),  # day 6
    (1, D(2024, 1, 17), 2),  # day 7
    (1, D(2024, 1, 18), 1),  # day 8
    (1, D(2024, 2, 2), 2),  # after January
    (2, D(2024, 1, 9), 1),  # a real duplicate
    (2, D(2024, 1, 9), 1),
    (3, D(2024, 1, 3), 2),
    (3, D(2024, 1, 4), 3),
    (3, D(2024, 1, 6), 9),  # not on the menu
]
CUSTOMER_ORDERS = [
    (1, 11, 1, "", None, T(2024, 3, 1, 10, 0, 50)),  # a Friday
    (1, 11, 1, "4", "1, 5", T(2024, 3, 1, 10, 0, 50)),
    (2, 11, 2, "null", "6", T(2024, 3, 2, 23, 55, 0)),
    (3, 12, 1, "4", "6", T(2024, 3, 2, 12, 0, 0)),
    (4, 12, 3, "2, 6", "1, 4", T(2024, 3, 3, 10, 30, 0)),  # no price
    (4, 12, 2, "2, 5", "1, 2", T(2024, 3, 3, 10, 30, 0)),
]
RUNNER_ORDERS = [
    (1, 1, "2024-03-01 10:10:10", "10km", "30 minutes", ""),
    (2, 1, "2024-03-03 00:10:00", "4.0 km", "16mins", None),
    (3, 1, "null", "null", "null", "cancelled"),
    (4, 2, "2024-03-03 10:51:00", "6", "20 minute", "null"),
    (5, 3, None, None, None, "cancelled"),
]
RUNNERS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 8)), (3, D(2020, 12, 28))]
PIZZA_NAMES = [(1, "meat"), (2, "veg"), (3, "special")]
PIZZA_TOPPINGS = [(1, "basil"), (2, "corn"), (4, "feta"), (5, "ham"), (6, "slow roasted cherry tomato")]
PIZZA_RECIPES = [(1, "4, 5"), (2, "1,2, 6")]
RATINGS = [
    (1, 5, T(2024, 3, 1, 12, 0)),
    (4, 2, T(2024, 3, 3, 12, 0)),
    (3, 4, T(2024, 3, 3, 12, 0)),  # a cancelled order
    (4, 9, T(2024, 3, 4, 12, 0)),  # out of range
    (77, 3, T(2024, 3, 4, 12, 0)),  # unknown order
]

TABLES = {
    "menu": (MENU, schemas.MENU),
    "members": (MEMBERS, schemas.MEMBERS),
    "purchases": (PURCHASES, schemas.PURCHASES),
    "customer_orders": (CUSTOMER_ORDERS, schemas.CUSTOMER_ORDERS),
    "runner_orders": (RUNNER_ORDERS, schemas.RUNNER_ORDERS),
    "runners": (RUNNERS, schemas.RUNNERS),
    "pizza_names": (PIZZA_NAMES, schemas.PIZZA_NAMES),
    "pizza_toppings": (PIZZA_TOPPINGS, schemas.PIZZA_TOPPINGS),
    "pizza_recipes": (PIZZA_RECIPES, schemas.PIZZA_RECIPES),
    "ratings": (RATINGS, schemas.RATINGS),
}


def frames(spark) -> dict:
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in TABLES.items()}
