"""Approximate nearest neighbours from a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from kitchenledger.llm.vectors import matrix, nearest_first, usable, without_repeats
from kitchenledger.sources.tables import table_path

TREES = 8
#: Vectors, picked by the hash of their ids, that the trees are cut on.
SAMPLE_ROWS = 16_384
LEAF_ROWS = 128
#: Rows in a query's leaves before its search ends, as a share of all rows; those in leaves of several trees count each time.
SEARCHED_SHARE = 1.5
#: Rows of one leaf that one task scores at once; fuller leaves are split.
BLOCK_ROWS = 8192


@dataclass
class Forest:
    """All trees in one set of arrays; a negative child ``-1 - leaf`` is a leaf."""

    normals: np.ndarray  # nodes x (dimensions + 1)
    cuts: np.ndarray
    children: np.ndarray  # nodes x 2
    roots: list[int]
    leaves: int
    reach: float  # largest length of a vector

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with one more component, after which the largest inner product is the smallest angle."""
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.reach**2 - lengths, 0))
        return np.column_stack([vectors, rest]) / (np.sqrt(lengths)[:, None] if query else self.reach)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        points, out = self.lifted(vectors, False), np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(points), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                nodes = at[inner]
                side = np.einsum("ij,ij->i", points[inner], self.normals[nodes]) > self.cuts[nodes]
                at[inner] = self.children[nodes, side.astype(np.int64)]
            out[:, tree] = -1 - at
        return out

    def search(self, vectors: np.ndarray, sizes: np.ndarray, enough: float) -> Iterator[list[int]]:
        """Leaves for each query, from one queue over all trees by the widest cut missed so far, until they hold ``enough`` rows."""
        margins = self.lifted(vectors, True) @ self.normals.T - self.cuts
        for row in margins:
            queue = [(0.0, root) for root in self.roots]
            found, rows = [], 0.0
            while queue and rows < enough:
                missed, at = heapq.heappop(queue)
                while at >= 0:
                    margin = float(row[at])
                    low, high = self.children[at]
                    near, far = (high, low) if margin > 0 else (low, high)
                    heapq.heappush(queue, (max(missed, abs(margin)), int(far)))
                    at = int(near)
                found.append(-1 - at)
                rows += sizes[-1 - at]
            yield found


def plant(sample: np.ndarray, reach: float, trees: int, leaf_rows: int) -> Forest:
    """Halve the sample again and again, each time along the line between two random members' surroundings."""
    random = np.random.default_rng(11)
    forest = Forest(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2), np.int64), [], 0, reach)
    points = forest.lifted(sample, False)
    normals, cuts, children = [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf_rows:
            for _ in range(4):
                own = points[rows if len(rows) <= 512 else random.choice(rows, 512, replace=False)]
                ends = own[random.choice(len(own), 2, replace=False)]
                for _ in range(3):  # move both ends into the middle of what lies nearer to them
                    nearer = (own @ (ends[0] - ends[1])) > (ends[0] @ ends[0] - ends[1] @ ends[1]) / 2
                    if 0 < nearer.sum() < len(own):
                        ends = np.stack([own[nearer].mean(axis=0), own[~nearer].mean(axis=0)])
                if (length := np.linalg.norm(ends[0] - ends[1])) > 1e-9:
                    normal = (ends[0] - ends[1]) / length
                    sides = points[rows] @ normal
                    cut = float(np.median(sides))
                    if 0 < (above := sides > cut).sum() < len(rows):
                        node = len(cuts)
                        normals.append(normal)
                        cuts.append(cut)
                        children.append([0, 0])
                        children[node] = [grow(rows[~above]), grow(rows[above])]
                        return node
        forest.leaves += 1
        return -forest.leaves

    forest.roots = [grow(np.arange(len(points))) for _ in range(trees)]
    forest.normals = np.array(normals).reshape(len(cuts), points.shape[1])
    forest.cuts, forest.children = np.array(cuts), np.array(children, np.int64).reshape(-1, 2)
    return forest


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: int) -> list[np.ndarray]:
    """The ``top`` largest inner products of each query within one block: query ids, row ids and scores."""
    ids, rows = without_repeats(ids, rows)
    out: list[list[np.ndarray]] = [[], [], []]
    rough = queries @ rows.T
    for query_id, query, row in zip(query_ids, queries, rough, strict=True):
        near = np.arange(len(ids))
        if len(ids) > top + 1:  # one more, as the query itself may be among them
            least = np.partition(row, len(row) - top - 1)[len(row) - top - 1]
            near = np.flatnonzero(row >= least - 1e-9 * max(1.0, abs(least)))
        near = near[ids[near] != query_id]
        scores = (rows[near] * query).sum(axis=1)  # the same for equal vectors wherever they stand
        kept = np.lexsort((ids[near], -scores))[:top]
        for column, values in zip(out, (np.full(len(kept), query_id), ids[near][kept], scores[kept]), strict=True):
            column.append(values)
    return [np.concatenate(c) if c else np.zeros(0) for c in out]


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, top: int, trees: int = TREES, searched_share: float = SEARCHED_SHARE
) -> DataFrame:
    """The ``top`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``.  The trees are cut on at most
    about ``SAMPLE_ROWS`` vectors; every row is then placed in a leaf of each tree.
    A query visits the leaves of all trees in one order of priority until they hold
    ``searched_share`` times as many rows as there are, and the rows found are scored exactly, in double
    precision.  Equal scores rank by the smaller id, and a query never finds its own
    id.  Vectors that are NULL, empty or zero, or hold NULL, infinite or NaN, take no
    part; all others must have the same length.  Rows repeated exactly count once.
    """
    spark, length = rows.sparkSession, F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    fit, asked = (t.where(usable("embedding") & (length > 0)).select("vec_id", "embedding") for t in (rows, queries))
    found = fit.agg(F.count("*"), F.sqrt(F.max(length))).first()
    empty = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if not found[0]:
        return nearest_first(empty, top)
    picked = F.xxhash64("vec_id").cast("double") / float(2**64) + 0.5 < SAMPLE_ROWS / found[0]
    sample = np.array([r[0] for r in fit.where(picked | (F.lit(found[0]) <= SAMPLE_ROWS)).orderBy("vec_id").select("embedding").collect()])
    forest = plant(sample, found[1], trees, LEAF_ROWS)
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = shared.value.leaves_of(matrix(batch["embedding"]))
                offsets = pa.array(np.arange(len(batch) + 1) * leaves.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(leaves.ravel()))], ["vec_id", "embedding", "leaves"]
                )

    schema = StructType([*fit.schema.fields]).add("leaves", ArrayType(LongType()))
    placed = fit.mapInArrow(place, schema).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    # one count per leaf of the forest, which the sample bounds
    sizes = np.zeros(forest.leaves)
    for r in placed.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    blocks = np.maximum(1, np.ceil(sizes / BLOCK_ROWS)).astype(int).tolist()
    split = F.broadcast(spark.createDataFrame(list(enumerate(blocks)), "leaf long, blocks long"))
    held = placed.join(split, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "embedding")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = list(shared.value.search(matrix(batch["embedding"]), sizes, searched_share * sizes.sum() / trees))
                offsets = pa.array(np.cumsum([0, *map(len, leaves)]), pa.int32())
                flat = pa.array(np.concatenate(leaves), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)], ["vec_id", "embedding", "leaves"])

    visits = (
        asked.mapInArrow(visit, schema)
        .select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        .join(split, "leaf")
        .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "vec_id", "embedding")
    )

    def score(held: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(held) or not len(asking):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        columns = best_in_block(
            held["vec_id"].to_numpy(), matrix(held["embedding"]), asking["vec_id"].to_numpy(), matrix(asking["embedding"]), top
        )
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names)

    scored = held.groupBy("leaf", "block").cogroup(visits.groupBy("leaf", "block")).applyInArrow(score, "query_id long, vec_id long, score double")
    return nearest_first(scored, top)


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), top=20)
