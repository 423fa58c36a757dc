"""Laws that tie the reports together, checked on the sample with NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kitchenledger.operators import cleaning, loyalty, orders, quality
from kitchenledger.plans import inputs


@pytest.fixture(scope="module")
def t(spark, odd):
    purchases, menu, members = inputs.loyalty_tables(spark, odd)
    return {
        "purchases": purchases,
        "menu": menu,
        "members": members,
        "customer_orders": inputs.raw(spark, odd, "customer_orders"),
        "runner_orders": inputs.raw(spark, odd, "runner_orders"),
        "lines": inputs.lines(spark, odd),
        "runs": inputs.runs(spark, odd),
    }


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_ledger_prices_sum_to_customer_spend(t):
    ledger = loyalty.purchase_ledger(t["purchases"], t["menu"], t["members"])
    spend = loyalty.customer_spend(t["purchases"], t["menu"])
    assert total(ledger, "price") == total(spend, "total_spend")


def test_customisation_counts_cover_every_delivered_line(t):
    counts = orders.customisation_counts(t["lines"], t["runs"])
    delivered = orders.delivered_lines(t["lines"], t["runs"]).count()
    assert total(counts, "changed") + total(counts, "unchanged") == delivered


def test_volume_reports_agree(t):
    lines = t["lines"]
    hourly = orders.hourly_volume(lines)
    with_ids = lines.where(F.col("order_id").isNotNull()).count()
    assert total(hourly, "item_count") == with_ids
    grid = orders.weekday_hour_volume(lines)
    assert total(grid, "item_count") == total(hourly.where(F.col("hour_of_day").isNotNull()), "item_count")
    assert total(orders.weekday_volume(lines), "volume") == with_ids


def test_quality_forms_cover_every_row(t):
    report = quality.delivery_quality_report(t["runner_orders"])
    rows = t["runner_orders"].count()
    per_column = {r[0]: r[1] for r in report.groupBy("column_name").agg(F.sum("row_count")).collect()}
    assert per_column == {c: rows for c in ["pickup_time", "distance", "duration", "cancellation"]}


def test_cleaning_keeps_every_row(t):
    assert t["lines"].count() == t["customer_orders"].count()
    assert cleaning.clean_delivery_text(t["runner_orders"]).count() == t["runner_orders"].count()
    assert t["lines"].where(F.col("exclusions").isNull() | F.col("extras").isNull()).count() == 0


def test_promotion_points_never_exceed_double_spend(t):
    points = loyalty.promotion_points(t["purchases"], t["menu"], t["members"])
    spend = loyalty.customer_spend(t["purchases"], t["menu"]).withColumnRenamed("total_spend", "spend")
    over = points.join(spend, "customer_id").where(F.col("points") > F.col("spend") * 20)
    assert over.count() == 0
