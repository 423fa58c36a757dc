"""Text cleaning and parsing expressions for hand-keyed order and courier data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end at the very end of the text, not before a final line break.
# A decimal number such as 12, 12.4, .5 or -3.25 (no exponent, no NaN).
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A whole number such as 32 or -4.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# A timestamp written 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_text(c) -> Column:
    """True when the whole text is the word 'null' in any case (no trimming)."""
    return F.lower(_col(c)) == F.lit("null")


def is_blank(c) -> Column:
    """True when the text is empty or only spaces."""
    return F.trim(_col(c)) == F.lit("")


def has_value(c) -> Column:
    """True when a cell is non-NULL and not empty once trailing spaces are removed.

    So ``''``, ``' '`` and a cleaned missing marker all count as no value;
    the result is never NULL.
    """
    c = _col(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def mark_missing(c, fill: str = " ", nulls: bool = True) -> Column:
    """Replace the text 'null' (any case) -- and NULL too when ``nulls`` -- by ``fill``."""
    c = _col(c)
    missing = is_null_text(c)
    if nulls:
        missing = c.isNull() | missing
    return F.when(missing, F.lit(fill)).otherwise(c)


def parse_decimal(c) -> Column:
    """Text, spaces trimmed, read as a double; NULL when it is not a decimal number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(c, dtype: str = "int") -> Column:
    """Text, spaces trimmed, read as a whole number; NULL when it is not one or overflows."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast(dtype))


def parse_timestamp(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text, spaces trimmed, as a TIMESTAMP_NTZ; NULL otherwise.

    One pattern check, then the parts are read at their fixed positions and
    assembled, so the result never depends on the session time zone and
    impossible dates give NULL rather than an error.
    """
    t = F.trim(_col(c))
    parts = [F.substring(t, start, length).try_cast("int") for start, length in _TIMESTAMP_PARTS]
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


# (start, length) of year, month, day, hour, minute and second in 'YYYY-MM-DD HH:MM:SS'.
_TIMESTAMP_PARTS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def id_list(c, dtype: str = "bigint") -> Column:
    """Split a comma list of ids into an array, trimming each piece.

    Pieces that are not whole numbers are dropped; repeats are kept.
    A NULL cell gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: p.rlike(WHOLE_PATTERN))
    return F.transform(kept, lambda p: p.try_cast(dtype))
