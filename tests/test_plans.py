"""Physical plans of every batch job: no Python evaluation, no Cartesian
product or nested-loop join, no window over the whole table."""

from __future__ import annotations

import inspect

import pytest

from kitchenledger.plans import delivery_jobs, loyalty_jobs

JOBS = [
    (name, fn)
    for module in (loyalty_jobs, delivery_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs with no partitioning.

    A window spec prints its partition expressions first, then its ordering
    (with ASC or DESC), then its frame; an unpartitioned one starts with the
    ordering or the frame.
    """
    found = []
    marker = "windowspecdefinition("
    for line in plan.split("\n"):
        start = line.find(marker)
        while start >= 0:
            first = line[start + len(marker) :].split(", ", 1)[0]
            if first.startswith("specifiedwindowframe") or " ASC NULLS" in first or " DESC NULLS" in first:
                found.append(line.strip())
            start = line.find(marker, start + 1)
    return found


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, sf_tiny, name, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    assert not unpartitioned_windows(plan), f"{name} has a window over the whole table"


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    whole = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    split = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(whole._jdf.queryExecution().executedPlan().toString())
    assert not unpartitioned_windows(split._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [loyalty_jobs.monthly_points_statement_job, loyalty_jobs.first_after_joining_job])
def test_purchases_are_dealt_out_before_they_are_counted(spark, sf_tiny, job):
    """Counting them where they are read would keep nearly every row of a file part in memory."""
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "purchases.parquet" in line)
    before = next(line for line in reversed(plan[:scan]) if "Exchange" in line or "HashAggregate" in line)
    assert "Exchange hashpartitioning(customer_id" in before


@pytest.mark.parametrize("job", [loyalty_jobs.purchase_ledger_job, loyalty_jobs.promotion_week_offsets_job])
def test_rows_of_one_customer_are_expanded_by_many_tasks(spark, sf_tiny, job):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    shuffle = plan.index("REPARTITION_BY_COL")
    assert "order_date" in plan[plan.rindex("hashpartitioning", 0, shuffle) : shuffle]
    assert shuffle < plan.index("Join"), "the last shuffle comes after the joins"
