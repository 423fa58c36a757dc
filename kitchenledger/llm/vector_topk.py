"""Exact top-k inner products, pruned by means and deviations of vector segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.vectors import matrix, nearest_first, usable, without_repeats
from kitchenledger.sources.tables import table_path

#: Segments per vector at each step, from coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Rows and queries that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Sums and deviations of each segment, scaled so that a plain product of two rows bounds the inner product.

    Within a segment of length n, the inner product is n * mean * mean plus the
    product of what deviates from the means, which is at most the product of both
    deviations' lengths.
    """
    columns = []
    for part in np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1])):
        own = vectors[:, part]
        mean = own.mean(axis=1)
        columns += [mean * np.sqrt(len(part)), np.sqrt(((own - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(columns, axis=1)


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: int) -> list[np.ndarray]:
    """The exact ``top`` products of each query within one block: query ids, row ids and scores."""
    ids, rows = without_repeats(ids, rows)
    levels = [(segment_statistics(rows, n), segment_statistics(queries, n)) for n in RESOLUTIONS]
    slack = 1e-9 * (1 + np.sqrt((rows**2).sum(axis=1).max() * (queries**2).sum(axis=1).max()))
    exact = np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] < 2.0**53
    found: list[list[np.ndarray]] = [[], [], []]
    for at, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        left, reach = np.flatnonzero(ids != query_id), -np.inf
        for stats, asked in levels:
            if len(left) <= top:
                break
            bounds = chosen_products(stats, left, asked[at])
            # the rows that look best set the score that all others must be able to reach, higher at each finer step
            likely = left[np.argpartition(-bounds, top - 1)[:top]]
            reach = max(reach, float(products(rows, likely, query, exact).min()) - slack)
            left = left[bounds >= reach]
        scores = products(rows, left, query, exact)
        if len(left) > top:
            best = scores >= np.partition(scores, -top)[-top]
            left, scores = left[best], scores[best]
        order = np.lexsort((ids[left], ~scores))[:top]  # ~ turns the order round without overflow
        for column, values in zip(found, (np.full(len(order), query_id), ids[left[order]], scores[order]), strict=True):
            column.append(values)
    return [np.concatenate(column) for column in found]


def chosen_products(rows: np.ndarray, chosen: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products of the ``chosen`` rows with ``query``; all are multiplied where copying the chosen ones would take longer."""
    return rows[chosen] @ query if 4 * len(chosen) < len(rows) else (rows @ query)[chosen]


def products(rows: np.ndarray, chosen: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products of the ``chosen`` rows; those beyond the range of a long become its ends."""
    if exact:  # whole numbers below 2**53 add up exactly as doubles
        return chosen_products(rows, chosen, query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = (sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in rows[chosen])
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in sums], np.int64)


def exact_top(rows: DataFrame, queries: DataFrame, top: int, scale: int = 1024) -> DataFrame:
    """The ``top`` rows with the largest integer inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; every component x counts as
    floor(``scale`` * x).  Blocks of rows meet blocks of queries in tasks of bounded
    size.  There, bounds from one, four and sixteen segments per vector rule rows
    out, and the rest is scored exactly.  Equal scores rank by the smaller id, and a
    query never finds its own id.  Vectors that are NULL or empty or hold NULL,
    infinite or NaN take no part; all others must have the same length.  Rows
    repeated exactly count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding")
    held, asked = (t.where(usable("embedding")).select("vec_id", whole) for t in (rows, queries))
    row_blocks = held.count() // BLOCK_ROWS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1

    def block(blocks: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)

    def every(blocks: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias(name)

    left = held.select(block(row_blocks, "block"), every(query_blocks, "other"), "vec_id", "embedding")
    right = asked.select(every(row_blocks, "block"), block(query_blocks, "other"), "vec_id", "embedding")

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(held) and len(asking):
            columns = best_in_block(
                held["vec_id"].to_numpy(), matrix(held["embedding"]), asking["vec_id"].to_numpy(), matrix(asking["embedding"]), top
            )
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    scored = left.groupBy("block", "other").cogroup(right.groupBy("block", "other"))
    return nearest_first(scored.applyInArrow(compare, "query_id long, vec_id long, score long"), top)


def exact_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest integer product for every hundredth one."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    return exact_top(rows, rows.where("vec_id % 100 = 0"), top=10)
