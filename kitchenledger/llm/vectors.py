"""Exact scoring of query vectors against blocks of rows, shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column has components and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def without_repeats(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, each pair of them once."""
    if len(np.unique(ids)) == len(ids):
        return ids, rows
    pairs = {(i, row.tobytes()): at for at, (i, row) in enumerate(zip(ids.tolist(), rows + 0.0, strict=True))}  # -0.0 becomes 0.0
    kept = np.array(list(pairs.values()))
    return ids[kept], rows[kept]


def nearest_first(found: DataFrame, top: int) -> DataFrame:
    """Rank (query_id, vec_id, score) rows per query, best score and then smallest id first, without repeats."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
