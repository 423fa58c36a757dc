"""Gapless numbers within groups, with no group sorted by a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts together, on average.
ROWS_PER_CELL = 2048


def ranked(rows: DataFrame, group: str, order: str, ties: list[str], total: int) -> DataFrame:
    """Add ``place``: 0, 1, 2 ... within each ``group`` by the hash ``order``, then ``ties``.

    ``order`` is a column of evenly spread long values.  Its range is cut into
    equal cells; rows are numbered within a cell and shifted by the number of rows
    in the cells before it, so a group of any size is spread over many tasks.
    ``total`` is the number of rows.
    """
    cells = max(1, total // ROWS_PER_CELL)
    span = F.lit(float(2**64))
    rows = rows.withColumn("_cell", F.least(F.floor((F.col(order).cast("double") / span + 0.5) * cells), F.lit(cells - 1)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy(group, "_cell")
        .count()
        .select(group, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy(group, "_cell").orderBy(order, *ties)
    return (
        rows.withColumn("_within", F.row_number().over(within) - 1)
        .join(shifts, [group, "_cell"])
        .withColumn("place", F.col("_within") + F.col("_shift"))
        .drop("_cell", "_within", "_shift")
    )
