"""Mixing sources to target weights by a proportionate-fair schedule of row blocks."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.ranking import ranked
from kitchenledger.sources.tables import table_path

#: Rows of one source that follow each other in the mix.
BLOCK_ROWS = 16


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Blocks of each source per period: in proportion to its weight, one at least, ``period`` in all."""
    scale = (period - len(weights)) / sum(weights.values())
    shares = {s: 1 + int(w * scale) for s, w in weights.items()}
    rest = sorted(weights, key=lambda s: (int(weights[s] * scale) - weights[s] * scale, s))
    for source in rest[: period - sum(shares.values())]:
        shares[source] += 1
    return shares


def schedule(shares: dict[str, int]) -> list[tuple[str, int, int]]:
    """One period of the mix as (source, number of its block, time slot).

    Block ``j`` of a source with share ``a`` of ``period`` slots is released at
    slot ``floor(j * period / a)`` and due by ``ceil((j + 1) * period / a)``.  Of
    the released blocks the one due first goes next, so at every slot each source
    is less than one block away from its exact share.
    """
    period = sum(shares.values())
    waiting = sorted((j * period // a, -(-(j + 1) * period // a), s, j) for s, a in shares.items() for j in range(a))
    ready: list[tuple[int, str, int]] = []
    slots, following = [], 0
    for slot in range(period):
        while following < len(waiting) and waiting[following][0] <= slot:
            _, due, source, block = waiting[following]
            heapq.heappush(ready, (due, source, block))
            following += 1
        _, source, block = heapq.heappop(ready)
        slots.append((source, block, slot))
    return slots


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Give every row its ``slot`` and ``place`` in a mix of the sources at their target ``weights``.

    Sorted by ``slot`` and ``place``, the rows form the mix: blocks of
    ``block_rows`` rows of one source each, every row once.  Without ``weights`` a
    source weighs its row count to the power ``1 - evenness``.  A source with no
    positive weight given weighs as much as the lightest one given.  Once a source
    is used up its slots stay empty, so the others keep their proportions.  Rows
    without a source form a source of their own, named ''.  The schedule repeats,
    so the driver holds one period of it and one count per source, never rows.
    ``docs`` needs ``doc_id`` and ``source``; the result also has ``weight``, the
    source's exact share of the slots.  Columns of these three names are replaced.
    """
    session = docs.sparkSession
    source = F.coalesce("source", F.lit("")).alias("source")
    rows = docs.drop("weight", "slot", "place").select(F.struct("*").alias("row"), "doc_id", source, F.xxhash64("doc_id").alias("hash"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    targets = {s: given.get(s, min(given.values())) if given else n ** (1 - evenness) for s, n in counts.items()}
    shares = whole_shares(targets, max(1024, 16 * len(targets))) if targets else {}
    period = sum(shares.values())
    turns = session.createDataFrame([(s, turn, slot) for s, turn, slot in schedule(shares)], "source string, turn long, time long")
    known = session.createDataFrame(list(shares.items()), "source string, share long")
    return (
        ranked(rows, "source", "hash", ["doc_id"], sum(counts.values()))
        .join(F.broadcast(known), "source")
        .withColumn("block", F.floor(F.col("place") / block_rows))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(turns), ["source", "turn"])
        .select(
            "row.*",
            (F.col("share") / F.lit(max(period, 1))).alias("weight"),
            (F.floor(F.col("block") / F.col("share")) * period + F.col("time")).alias("slot"),
            (F.col("place") % block_rows).cast("int").alias("place"),
        )
    )


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that evens out large and small sources."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source"))
