"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each ``label``, or all where there are fewer, picked by the hash of ``key``.

    The pick depends on the keys alone, not on how the table is stored.  Rows
    without a label are left out.  ``stands_for`` says how many rows of its label
    each picked row stands for.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    part = F.xxhash64(key).cast("double") / float(2**64) + 0.5
    picks = [(F.col(label) == value) & (part < limit / n) for value, n in sorted(counts.items())]
    weights = [F.when(F.col(label) == value, max(1.0, n / limit)) for value, n in counts.items()]
    return rows.where(reduce(lambda a, b: a | b, picks, F.lit(False))).withColumn("stands_for", F.coalesce(*weights, F.lit(1.0)))


def labelled_sample(rows: DataFrame, label: str, key: str, limit: int) -> pd.DataFrame:
    """The rows that ``sampled`` picks, on the driver."""
    return sampled(rows, label, key, limit).orderBy(key).toPandas()
