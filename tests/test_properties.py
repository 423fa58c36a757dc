"""Property tests: helpers agree with plain Python on many generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenledger.functions import has_value, id_list, parse_whole
from kitchenledger.operators import cleaning

PIECES = st.sampled_from(["1", "02", " 3", "4 ", "-5", "+6", "x", "", " ", "7.5", "null", "12 ", "999"])
CELLS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map(",".join))
WHOLE = re.compile(r"[+-]?[0-9]+")


def python_ids(cell):
    if cell is None:
        return []
    return [int(p.strip(" ")) for p in cell.split(",") if WHOLE.fullmatch(p.strip(" "))]


@settings(max_examples=5, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=60))
def test_id_list_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(id_list("c")).collect()]
    assert got == [python_ids(c) for c in cells]


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.nulNULkmKMinsteINS", max_size=12),
    st.sampled_from(["null", "NULL", "12.4 km", "4km", "32 minutes", "9mins", "20 minute", ""]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=40))
def test_delivery_cleaning_is_idempotent_and_keeps_rows(spark, rows):
    data = [(i, 1, p, d, u, c) for i, (p, d, u, c) in enumerate(rows)]
    raw = spark.createDataFrame(
        data, "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"
    )
    once = cleaning.clean_delivery_text(raw)
    twice = cleaning.clean_delivery_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(rows)
    typed = cleaning.type_deliveries(raw).collect()
    assert len(typed) == len(rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t0123456789x", max_size=6)), min_size=1, max_size=40))
def test_has_value_and_parse_whole_match_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [tuple(r) for r in df.select(has_value("c"), parse_whole("c")).collect()]

    def expected(c):
        value = c is not None and c.rstrip(" ") != ""
        t = None if c is None else c.strip(" ")
        whole = int(t) if t is not None and WHOLE.fullmatch(t) and abs(int(t)) < 2**31 else None
        return value, whole

    assert got == [expected(c) for c in cells]
