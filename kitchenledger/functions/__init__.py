"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from kitchenledger.functions.numeric import int_avg, int_div, share_pct, speed_kmh
from kitchenledger.functions.text import (
    has_value,
    id_list,
    is_blank,
    is_null_text,
    mark_missing,
    parse_decimal,
    parse_timestamp,
    parse_whole,
)

__all__ = [
    "has_value",
    "id_list",
    "int_avg",
    "int_div",
    "is_blank",
    "is_null_text",
    "mark_missing",
    "parse_decimal",
    "parse_timestamp",
    "parse_whole",
    "speed_kmh",
    "share_pct",
]
