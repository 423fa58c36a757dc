"""Top-k, per-group extremes and as-of matches, written to survive hot keys.

A per-group pick over raw rows puts every row of a hot group into one task.
These helpers first compact identical rows into counts by partial
aggregation, rank the compacted rows, and expand the winners back into as
many rows as they stood for, so duplicates are kept and the ranked set per
group is bounded by its distinct values rather than its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNT = "_rows"
_BLOCK = 100_000  # identical rows made at once


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order (a global top-k, planned as
    TakeOrderedAndProject: each task keeps its own k, then one merge)."""
    return df.orderBy(*order).limit(k)


def compact(df: DataFrame, columns: list[str]) -> DataFrame:
    """Identical rows of ``columns`` folded into one row with a ``_rows`` count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COUNT))


def expand(compacted: DataFrame, columns: list[str], count_col: str = _COUNT) -> DataFrame:
    """Turn each compacted row back into ``count_col`` identical rows.

    The copies are made a block at a time, so any count works and none needs a long array.
    """
    rows = F.col(count_col).cast("long")
    blocks = compacted.select(
        *columns, rows.alias("_total"), F.explode(F.sequence(F.lit(0).cast("long"), rows - 1, F.lit(_BLOCK).cast("long"))).alias("_done")
    )
    size = F.least(F.col("_total") - F.col("_done"), F.lit(_BLOCK)).cast("int")
    return blocks.select(*columns, F.explode(F.array_repeat(F.lit(1), size)).alias("_copy")).drop("_copy")


def rows_on_extreme(
    df: DataFrame, group: list[str], order_col: str, columns: list[str], latest: bool, count_col: str | None = None
) -> DataFrame:
    """Every row whose ``order_col`` is the group's earliest (or latest) value, duplicates kept.

    With ``count_col`` the input is already compacted: each row stands for
    that many identical rows.
    """
    if count_col is None:
        counted = compact(df, columns)
    else:
        counted = df.groupBy(*columns).agg(F.sum(count_col).alias(_COUNT))
    pick = F.max if latest else F.min
    edge = pick(order_col).over(Window.partitionBy(*group))
    on_edge = counted.withColumn("_edge", edge).where(F.col(order_col) == F.col("_edge")).drop("_edge")
    return expand(on_edge, columns)


def nearest_events(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_time: str,
    anchor_time: str,
    columns: list[str],
    forward: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """As-of match: for each anchor, every event on the nearest date at or after
    the anchor (``forward``) or strictly before it (backward).

    ``events`` and ``anchors`` join on ``key``; anchors without a match are absent.
    Pass ``count_col`` when ``events`` is already compacted to counts, so the
    join shuffles the compacted rows rather than every event.
    """
    joined = events.join(anchors, key, "inner")
    if forward:
        kept = joined.where(F.col(event_time) >= F.col(anchor_time))
    else:
        kept = joined.where(F.col(event_time) < F.col(anchor_time))
    return rows_on_extreme(kept, [key], event_time, columns, latest=not forward, count_col=count_col)
