"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.ranking import ranked
from kitchenledger.sources.tables import table_path

#: Places on the ring; a key or a virtual node stands at one of them.
PLACES_LOG2 = 14
SEGMENT = "array<struct<first:long,after:long,shard:int,slot:long>>"


def ring(shards: int, nodes: int) -> tuple[list[int], list[int]]:
    """Ascending places of all virtual nodes on the ring, and the shard of each."""
    hashes = ((zlib.crc32(f"shard {s} node {n}".encode()) >> (32 - PLACES_LOG2), s) for s in range(shards) for n in range(nodes))
    points = sorted(hashes)
    return [p for p, _ in points], [s for _, s in points]


def capacities(rows: int, shards: int, headroom: float) -> list[int]:
    """Most rows per shard; without headroom they add up to ``rows`` and differ by one at most."""
    if headroom > 0:
        return [int(rows * (1 + headroom) / shards) + 1] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def fill(counts: list[int], owners: list[int], room: list[int]) -> list[list[tuple[int, int, int, int]]]:
    """Deal out the rows of each arc: segments (first place, place after, shard, first slot).

    Rows go to the shard at the end of their arc while it has room.  The rest
    continue clockwise to the next virtual node whose shard is not full.
    """
    taken, segments = [0] * len(room), [[] for _ in counts]

    def take(arc: int, place: int, shard: int) -> int:
        n = min(counts[arc] - place, room[shard] - taken[shard])
        if n > 0:
            segments[arc].append((place, place + n, shard, taken[shard]))
            taken[shard] += n
        return place + max(n, 0)

    places = [take(arc, 0, owners[arc]) for arc in range(len(counts))]
    for arc, place in enumerate(places):
        step = arc
        while place < counts[arc]:
            step += 1
            place = take(arc, place, owners[step % len(owners)])
    return segments


def assign_shards(keys: DataFrame, key: str, shards: int, nodes: int = 64, headroom: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    A row's place on the ring comes from the hash of its ``key``; NULL keys hash
    like a value of their own, and rows of one key may fall to neighbouring shards
    where the first is full.  Only the row counts of the ``shards * nodes`` arcs
    reach the driver.  Columns named ``shard`` or ``slot`` are replaced.
    """
    session = keys.sparkSession
    points, owners = ring(shards, nodes)
    # the first virtual node at or after a place; beyond the last one the ring starts again
    arcs = [(place, bisect.bisect_left(points, place) % len(points)) for place in range(1 << PLACES_LOG2)]
    spread = (
        keys.drop("shard", "slot").select(F.struct("*").alias("row"), F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("null"))).alias("_hash"))
        .withColumn("_at", F.shiftrightunsigned("_hash", 64 - PLACES_LOG2).cast("int"))
        .join(F.broadcast(session.createDataFrame(arcs, "_at int, _arc int")), "_at")
        .drop("_at")
    )
    found = {r["_arc"]: r["count"] for r in spread.groupBy("_arc").count().collect()}
    counts = [found.get(a, 0) for a in range(len(points))]
    total = sum(counts)
    segments = fill(counts, owners, capacities(total, shards, headroom))
    table = session.createDataFrame(list(enumerate(segments)), f"_arc int, _segments {SEGMENT}")
    placed = ranked(spread, "_arc", "_hash", ["row"], total).join(F.broadcast(table), "_arc")
    own = F.filter("_segments", lambda s: (s["first"] <= F.col("place")) & (F.col("place") < s["after"]))[0]
    return placed.withColumn("_own", own).select(
        "row.*", F.col("_own.shard").alias("shard"), (F.col("_own.slot") + F.col("place") - F.col("_own.first")).alias("slot")
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    keys = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(keys, "doc_id", shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
