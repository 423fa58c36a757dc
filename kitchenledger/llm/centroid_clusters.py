"""Centroid clustering of vectors that lie in blocks along a space-filling curve."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.steps import saved
from kitchenledger.llm.vectors import matrix, usable
from kitchenledger.sources.tables import table_path

#: Neighbours on the curve that share one box.
BLOCK_ROWS = 64
#: Whole numbers below this add up exactly as doubles in a distance of up to 256 components.
EXACT = 1 << 21
#: Levels at which a component is told apart, in parts of the vector's own mean square size.
LEVELS = (-0.67, 0.0, 0.67)
_LONG = np.iinfo(np.int64)


def curve_places(vectors: np.ndarray) -> list[bytes]:
    """Where each vector lies on a Hilbert curve through all its dimensions, as sortable bytes.

    Every component counts as one of four levels.  Its two bits are turned and mirrored
    along the dimensions, from the coarse to the fine bit, so that neighbours on
    the curve stay close in space.
    """
    size = np.sqrt((vectors.astype(float) ** 2).mean(axis=1))
    levels = sum((vectors > size[:, None] * level).astype(np.uint8) for level in LEVELS).T.copy()
    first = levels[0]
    for axis in levels:
        high = (axis & 2).astype(bool)
        swapped = np.where(high, 0, (first ^ axis) & 1).astype(np.uint8)
        first ^= np.where(high, 1, swapped).astype(np.uint8)
        axis ^= swapped
    levels = np.bitwise_xor.accumulate(levels, axis=0)
    levels ^= levels[-1] >> 1
    bits = np.concatenate([levels >> 1, levels & 1]).T
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def cut_blocks(ids: pa.Array, vectors: np.ndarray) -> dict[str, list]:
    """Neighbouring vectors in blocks, each with the least and greatest value of every component."""
    blocks: dict[str, list] = {"ids": [], "values": [], "low": [], "high": []}
    for start in range(0, len(vectors), BLOCK_ROWS):
        part = vectors[start : start + BLOCK_ROWS]
        blocks["ids"].append(ids[start : start + BLOCK_ROWS].to_pylist())
        for name, values in (("values", part.ravel()), ("low", part.min(axis=0)), ("high", part.max(axis=0))):
            blocks[name].append(values)
    return blocks


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to some point of each box (boxes x centroids).

    The squared distances to two centroids differ by a linear function of the point, whose
    greatest value in a box lies in a corner.  A centroid is out if another one is nearer even there.
    """
    sizes = (centroids * centroids).sum(axis=1)
    able = np.ones((len(low), len(centroids)), bool)
    for c, centroid in enumerate(centroids):
        for other in range(len(centroids)):
            slope = 2 * (centroid - centroids[other])
            gain = np.maximum(low * slope, high * slope).sum(axis=1)
            able[:, c] &= gain + sizes[other] - sizes[c] >= 0
    return able


def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All vectors of some blocks with their nearest centroid and exact squared distance; ties go to the smaller number."""
    low, high = (np.asarray(batch[name].flatten()).reshape(-1, centroids.shape[1]) for name in ("low", "high"))
    rows = np.asarray(batch["values"].flatten()).reshape(-1, centroids.shape[1])
    plain = max(-int(low.min()), int(high.max()), int(abs(centroids).max())) < EXACT
    kind = np.float64 if plain else object  # larger numbers are compared as Python's own integers
    low, high, values, points = (x.astype(kind) for x in (low, high, rows, centroids))
    able = np.repeat(candidates(low, high, points), batch["ids"].value_lengths().to_numpy(), axis=0)
    sizes = (values * values).sum(axis=1)
    cluster, distance = np.full(len(rows), -1), np.full(len(rows), 0, kind)
    for c, point in enumerate(points):
        asked = np.flatnonzero(able[:, c])
        found = sizes[asked] - 2 * (values[asked] @ point) + (point * point).sum()
        better = (cluster[asked] < 0) | (found < distance[asked])
        cluster[asked[better]], distance[asked[better]] = c, found[better]
    return rows, cluster, np.minimum(distance, _LONG.max).astype(np.int64) if not plain else distance.astype(np.int64)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> list:
    """Number of vectors nearest to each centroid and the exact sum of each of their components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            if len(batch):
                rows, cluster, _ = nearest(batch, centroids)
                kind = np.int64 if abs(rows.astype(float)).max() < 2**40 else object
                for c in np.unique(cluster):
                    own = rows[cluster == c]
                    counts[c] += len(own)
                    sums[c] += own.astype(kind).sum(axis=0).astype(object)
        held = np.flatnonzero(counts)
        totals = pa.array([[Decimal(int(x)) for x in sums[c]] for c in held], pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held]), totals], ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add_up, "cluster int, n long, sums array<decimal(38,0)>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("component", "total"))
    return totals.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, components: int = 64) -> DataFrame:
    """The nearest of ``clusters`` centroids for each vector: vec_id, cluster, distance, inertias and the centroid's digest.

    Every component x counts as floor(``scale`` * x), and all arithmetic is exact.  The first
    centroids are the vectors whose ids have the smallest digests.  Each round moves every
    centroid that has vectors to their mean, rounded down.  ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all vectors.

    Vectors are sorted once along a Hilbert curve, by value and then by id so that equal ones
    are spread too, and stored in blocks with the bounds of their components.  In every round
    a block is compared only with the centroids that its bounds allow.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are
    NULL, hold NULL, infinite or NaN, or don't have ``components`` components take no part.
    Repeated rows count and are returned as often as they occur.  Fewer vectors than
    ``clusters`` give as many centroids; an empty table gives no rows.  Components and
    distances beyond the range of a long count as its ends.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole")
    kept = rows.where(usable("embedding") & (F.size("embedding") == components)).select("vec_id", whole)
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = kept.orderBy(digest.asc_nulls_last(), "whole").limit(clusters).collect()
    centroids = np.array([r["whole"] for r in chosen], np.int64).reshape(-1, components)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch["whole"].flatten()).reshape(-1, components)
            yield batch.append_column("place", pa.array(curve_places(vectors), pa.binary()))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(cut_blocks(batch["vec_id"], np.asarray(batch["whole"].flatten()).reshape(-1, components)), layout)

    lists = pa.list_(pa.int64())
    layout = pa.schema([("ids", lists), ("values", lists), ("low", lists), ("high", lists)])
    placed = kept.select(F.col("vec_id").cast("long"), "whole").mapInArrow(place, "vec_id long, whole array<long>, place binary")
    in_order = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "whole")
    blocks = saved(in_order.mapInArrow(block, "ids array<long>, values array<long>, low array<long>, high array<long>"))

    for _ in range(rounds):
        centroids = centroids.copy()
        for r in cluster_sums(blocks, centroids):
            centroids[r["cluster"], r["component"]] = int(r["total"]) // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = nearest(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["ids"].flatten(), pa.array(cluster, pa.int32()), pa.array(distance)], names)

    names = ["vec_id", "cluster", "distance"]
    found = saved(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r["cluster"]: int(r["total"]) for r in sums}
    every = min(sum(inertia.values()), _LONG.max)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, min(total, _LONG.max), every, digests[c]) for c, total in inertia.items()]
    known = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(*names, "cluster_inertia", "inertia", "centroid_sha256")  # one row per cluster


def clustered_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in sixteen clusters after three rounds."""
    return cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
