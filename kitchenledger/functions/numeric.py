"""Exact and truncating arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds every digit of an ordinary distance; larger ones are computed as doubles.
DISTANCE_DECIMAL = "decimal(28,14)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num, den) -> Column:
    """Integer division truncated toward zero; NULL when ``den`` is 0 or NULL."""
    return F.call_function("div", _col(num).cast("bigint"), F.nullif(_col(den).cast("bigint"), F.lit(0)))


def int_avg(c) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated toward zero.

    NULL when every value is NULL.
    """
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def speed_kmh(distance, duration) -> Column:
    """``distance * 60 / duration`` in exact decimal arithmetic, rounded to one
    place with halves away from zero, as a double.  Distances too large for that,
    which have no tenths to round, are divided as doubles.  NULL when duration is 0
    or NULL."""
    minutes = F.nullif(_col(duration).cast("bigint"), F.lit(0))
    exact = F.round(_col(distance).try_cast(DISTANCE_DECIMAL) * 60 / minutes, 1).cast("double")
    return F.coalesce(exact, _col(distance) * 60 / minutes)


def share_pct(part, whole) -> Column:
    """``part * 100 / whole`` as decimal(5,1), rounded half away from zero.

    Integer arithmetic on tenths of a percent keeps it exact: for non-negative
    counts ``(2000 * part + whole) div (2 * whole)`` is the rounded value in tenths.
    NULL when ``whole`` is 0.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    tenths = int_div(part * 2000 + whole, whole * 2)
    return (tenths.cast("decimal(18,0)") / 10).cast("decimal(5,1)")
