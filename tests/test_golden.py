"""Operators on the hand-built tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kitchenledger.operators import cleaning, ingredients, loyalty, orders, pricing
from tests.fixtures import frames

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def t(spark):
    tables = frames(spark)
    tables["lines"] = cleaning.clean_order_lines(tables["customer_orders"])
    tables["runs"] = cleaning.type_deliveries(tables["runner_orders"])
    tables["recipes"] = cleaning.normalize_recipes(tables["pizza_recipes"])
    return tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ordered(df):
    return [tuple(r) for r in df.collect()]


def test_type_deliveries(t):
    assert rows(t["runs"]) == sorted(
        [
            (1, 1, T(2024, 3, 1, 10, 10, 10), 10.0, 30, ""),
            (2, 1, T(2024, 3, 3, 0, 10), 4.0, 16, " "),
            (3, 1, T(1900, 1, 1), 0.0, 0, "cancelled"),
            (4, 2, T(2024, 3, 3, 10, 51), 6.0, 20, " "),
            (5, 3, None, None, None, "cancelled"),
        ],
        key=repr,
    )


def test_normalize_recipes(t):
    assert rows(t["recipes"]) == [(1, 4), (1, 5), (2, 1), (2, 2), (2, 6)]


def test_loyalty_answers(t):
    p, m, j = t["purchases"], t["menu"], t["members"]
    assert rows(loyalty.customer_spend(p, m)) == [(1, 34), (2, 16), (3, 8)]
    assert rows(loyalty.visit_days(p, m)) == [(1, 6), (2, 1), (3, 2)]
    assert rows(loyalty.first_purchase(p, m)) == [(1, "soup"), (2, "sushi"), (3, "soup")]
    assert rows(loyalty.best_seller(p, m)) == [("soup", 5)]
    assert rows(loyalty.favourite_items(p, m)) == [(1, "soup", 4), (2, "sushi", 2), (3, "soup", 1), (3, "tea", 1)]
    assert rows(loyalty.first_after_joining(p, m, j)) == [(1, "soup", D(2024, 1, 10), D(2024, 1, 10))]
    assert rows(loyalty.last_before_joining(p, m, j)) == sorted(
        [
            (1, "soup", D(2024, 1, 5), D(2024, 1, 10)),
            (1, "tea", D(2024, 1, 5), D(2024, 1, 10)),
            (2, "sushi", D(2024, 1, 9), D(2024, 1, 10)),
            (2, "sushi", D(2024, 1, 9), D(2024, 1, 10)),
        ],
        key=repr,
    )
    assert rows(loyalty.pre_membership_basket(p, m, j)) == [(1, "soup , tea", 2, 8), (2, "sushi , sushi", 2, 16)]
    assert rows(loyalty.loyalty_points(p, m)) == [(1, 420), (2, 320), (3, 80)]
    assert rows(loyalty.promotion_points(p, m, j)) == [(1, 260), (2, 0)]
    assert rows(loyalty.promotion_points_as_asked(p, m, j, through=D(2024, 1, 31))) == [(1, 450), (2, 320)]


def test_ranked_ledger(t):
    expected = [
        (1, D(2024, 1, 5), "soup", 5, "N", None),
        (1, D(2024, 1, 5), "tea", 3, "N", None),
        (1, D(2024, 1, 10), "soup", 5, "Y", 1),
        (1, D(2024, 1, 16), "tea", 3, "Y", 2),
        (1, D(2024, 1, 17), "soup", 5, "Y", 3),
        (1, D(2024, 1, 18), "sushi", 8, "Y", 4),
        (1, D(2024, 2, 2), "soup", 5, "Y", 5),
        (2, D(2024, 1, 9), "sushi", 8, "N", None),
        (2, D(2024, 1, 9), "sushi", 8, "N", None),
        (3, D(2024, 1, 3), "soup", 5, "N", None),
        (3, D(2024, 1, 4), "tea", 3, "N", None),
    ]
    ranked = loyalty.ranked_ledger(t["purchases"], t["menu"], t["members"])
    assert rows(ranked) == sorted(expected, key=repr)
    ledger = loyalty.purchase_ledger(t["purchases"], t["menu"], t["members"])
    assert rows(ledger) == sorted([r[:5] for r in expected], key=repr)


def test_order_metrics(t):
    co, lines, runs = t["customer_orders"], t["lines"], t["runs"]
    assert rows(orders.items_ordered(co)) == [(6,)]
    assert rows(orders.unique_orders(co)) == [(4,)]
    assert rows(orders.deliveries_per_runner(runs)) == [(1, 2), (2, 1)]
    assert rows(orders.delivered_by_product(co, runs)) == [(1, 2), (2, 2), (3, 1)]
    assert ordered(orders.customer_product_counts(lines, t["pizza_names"])) == [
        ("11", "meat", 2),
        ("11", "veg", 1),
        ("12", "meat", 1),
        ("12", "special", 1),
        ("12", "veg", 1),
    ]
    assert rows(orders.largest_delivery(lines, runs)) == [(1, 2)]
    assert ordered(orders.customisation_counts(lines, runs)) == [(11, 2, 1), (12, 2, 0)]
    assert rows(orders.fully_customised_count(lines, runs)) == [(3,)]
    assert rows(orders.hourly_volume(lines)) == [(10, 4), (12, 1), (23, 1)]
    assert rows(orders.weekday_volume(lines)) == [("Monday", 2), ("Sunday", 2), ("Tuesday", 2)]
    assert rows(orders.weekday_volume_as_asked(lines)) == [("Friday", 1), ("Saturday", 2), ("Sunday", 1)]


def test_ingredients(t):
    lines, tops = t["lines"], t["pizza_toppings"]
    assert rows(ingredients.standard_ingredients(t["recipes"], tops)) == [
        (1, "feta , ham"),
        (2, "basil , corn , slow roasted cherry "),
    ]
    assert rows(ingredients.top_extra(lines, tops)) == [("6", "slow roasted cherry tomato")]
    assert rows(ingredients.top_extra_as_asked(lines, tops)) == [("1", "basil")]
    assert rows(ingredients.top_exclusion(lines, tops)) == [("4", "feta")]
    assert rows(ingredients.top_exclusion_as_asked(lines, tops)) == [("2", "corn")]


def test_topping_usage(t):
    # Delivered lines: order 1 (two of pizza 1), order 2 (pizza 2), order 4 (pizzas 3 and 2).
    usage = rows(ingredients.topping_usage(t["lines"], t["runs"], t["recipes"], t["pizza_toppings"]))
    # pizza 1 = {4, 5}: line a uses 4, 5; line b excludes 4 -> 5, plus extras 1, 5.
    # pizza 2 = {1, 2, 6}: order 2 uses 1, 2, 6 plus extra 6; order 4 excludes 2, 5 -> 1, 6, plus extras 1, 2.
    # pizza 3 has no recipe: extras 1, 4 only.
    assert usage == [
        (1, "basil", 5),
        (2, "corn", 2),
        (4, "feta", 2),
        (5, "ham", 3),
        (6, "slow roasted cherry tomato", 3),
    ]


def test_pricing(t):
    lines, runs = t["lines"], t["runs"]
    rated = cleaning.load_ratings(t["ratings"], runs)
    assert rows(rated) == [(1, 5), (4, 2)]
    assert rows(pricing.gross_revenue(lines, runs)) == [(44,)]
    assert rows(pricing.net_revenue(lines, runs)) == [(38.0,)]
    assert ordered(pricing.delivery_report(lines, runs, rated)) == [
        (11, 1, 1, 5, T(2024, 3, 1, 10, 0, 50), T(2024, 3, 1, 10, 10, 10), 10, 30, 20.0, 2),
        (12, 4, 2, 2, T(2024, 3, 3, 10, 30), T(2024, 3, 3, 10, 51), 21, 20, 18.0, 2),
    ]


def test_rejected_ratings_carry_reasons(t):
    rejected = rows(cleaning.rejected_ratings(t["ratings"], t["runs"]).select("order_id", "reason"))
    assert rejected == [(3, "not_delivered"), (4, "out_of_range"), (77, "unknown_order")]


def test_distances_of_any_size_and_precision(spark):
    from kitchenledger.functions.numeric import speed_kmh
    from kitchenledger.operators.cleaning import type_deliveries

    # made-up courier records: a mistyped distance, a long fraction, second 60 and a stray line break
    rows = [
        (1, 1, "2021-01-01 10:00:00", "9999999999999km", "60", None),
        (2, 1, "2021-01-01 10:00:60", "1.0499999km", "60", None),
        (3, 1, "2021-01-01 10:00:00", "12\n", "60", None),
    ]
    raw = spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string")
    runs = type_deliveries(raw)
    typed = {r["order_id"]: r for r in runs.select("*", speed_kmh("distance", "duration").alias("speed")).collect()}
    assert typed[1]["speed"] == 9999999999999.0
    assert typed[2]["speed"] == 1.0 and typed[2]["pickup_time"] is None
    assert typed[3]["distance"] is None
