"""Compare a Spark DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "purchases",
    "menu",
    "members",
    "customer_orders",
    "runner_orders",
    "runners",
    "ratings",
    "pizza_names",
    "pizza_toppings",
    "pizza_recipes",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, data_dir: str, ordered_by: int | None = None) -> None:
    """Same columns and the same multiset of rows (floats to 9 places).

    With ``ordered_by`` the given column must also appear in the same order.
    """
    columns, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == columns
    got_n, exp_n = normalised(got), normalised(expected)
    if got_n != exp_n:
        missing = list((exp_n - got_n).elements())[:5]
        extra = list((got_n - exp_n).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    if ordered_by is not None:
        assert [normalise(r[ordered_by]) for r in got] == [normalise(r[ordered_by]) for r in expected]
