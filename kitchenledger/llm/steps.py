"""Storing what a job has worked out so far, and working on sorted groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kitchenledger.sources.store import shared_root


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet to the session's shared folder and read back, so that later steps survive lost executors."""
    path = f"{shared_root(rows.sparkSession)}/steps/{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, value: str, limit: int) -> Iterator[pa.Table]:
    """Blocks with about ``limit`` bytes of ``value`` from rows sorted by ``key``; rows of one key stay together."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        sizes = np.cumsum(pc.binary_length(batch[value]).to_numpy())
        turns = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        if waiting and waiting[-1][key][-1].as_py() == keys[0]:
            turns = turns[1:]
        begun = 0
        for turn in turns:
            done = int(sizes[turn - 1]) if turn else 0
            if size + done - (int(sizes[begun - 1]) if begun else 0) >= limit:
                waiting.append(batch.slice(begun, turn - begun))
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, size, begun = [], 0, turn
        size += int(sizes[-1]) - (int(sizes[begun - 1]) if begun else 0)
        waiting.append(batch.slice(begun))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()
