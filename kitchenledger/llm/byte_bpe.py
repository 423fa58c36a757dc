"""Byte-level BPE: pieces of text are merged with a segment tree over their byte positions, and ids decoded."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from kitchenledger.llm.words import character_classes, text_slices
from kitchenledger.sources.tables import table_path

#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Pieces of up to so many bytes are merged together, so many at once; longer ones are merged alone.
SHORT_BYTES, TOGETHER = 63, 8192
#: How text is cut into pieces that are encoded on their own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a .tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def split_pattern(end: int = 0x110000) -> str:
    """``SPLIT`` for texts of characters before ``end``, with its classes spelt out as the tokenizer library knows them."""
    letters, digits, white = character_classes(end)
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{white}{letters}{digits}]+"
        rf"|[{white}]+(?![^{white}])|[{white}]+"
    )


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbours of lowest rank are joined, leftmost first, until no pair has a rank.

    A segment tree over the positions at which parts begin holds rank and position of
    the pair that starts there, so its root is the next pair to join.  Joining it changes
    three leaves, each in logarithmic time, so long pieces stay affordable.
    """
    n = len(piece)
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    rank = ranks.get
    leaves = 1 << (n - 2).bit_length()
    tree = [_NEVER] * (2 * leaves)
    for at in range(n - 1):
        found = rank(piece[at : at + 2])
        if found is not None:
            tree[leaves + at] = found * n + at
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(node: int, value: int) -> None:
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                break
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1

    after = list(range(1, n + 2))  # where the next part begins
    before = list(range(-1, n))
    while (lowest := tree[1]) < _NEVER:
        at = lowest % n
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        found = rank(piece[at : after[end]]) if end < n else None
        update(leaves + at, _NEVER if found is None else found * n + at)
        if end < n:
            update(leaves + gone, _NEVER)
        if at:
            left = before[at]
            found = rank(piece[left:end])
            update(leaves + left, _NEVER if found is None else found * n + left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Joins:
    """Which two tokens join to a third, for looking up many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.free = max(ranks.values()) + 1  # bytes without a rank are numbered from here on
        self.none = self.free + 256
        numbers = {bytes([b]): self.free + b for b in range(256)} | ranks
        self.singles = np.array([numbers[bytes([b])] for b in range(256)])
        halves = ((numbers.get(t[:i]), numbers.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = sorted((left * self.none + right, rank) for left, right, rank in halves if left is not None and right is not None)
        self._keys, self._ranks = np.array([*pairs, (_NEVER, 0)]).T.copy()

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """Rank and position, as in the leaves of ``merge``, of the pairs that start at ``at`` among ``n`` positions."""
        keys = np.where((left < self.none) & (right < self.none), left * self.none + right, _NEVER - 1)
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found] * n + at, _NEVER)


def merge_together(pieces: list[bytes], joins: Joins) -> list[bytes]:
    """Packed ids of short pieces, as ``merge`` finds them.

    Every piece has its own segment tree.  The trees stand side by side as the columns
    of one array, and each turn joins the next pair of every piece that still has one.
    """
    sizes = np.array([len(p) for p in pieces])
    n = 1 << int(sizes.max()).bit_length()
    rows = np.arange(n + 1)[:, None]
    # parts begin at 1, so that every part has a neighbour on both sides, if only an empty one
    parts = np.full((n + 1, len(pieces)), joins.none)
    inside = (rows > 0) & (rows <= sizes)
    parts.T[inside.T] = joins.singles[np.frombuffer(b"".join(pieces), np.uint8)]
    after, before = (np.repeat(rows + step, len(pieces), axis=1) for step in (1, -1))
    tree = np.empty((2 * n, len(pieces)), np.int64)
    tree[n:] = joins.leaves(parts[:-1], parts[1:], rows[:-1], n)
    for node in range(n - 1, 0, -1):
        np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
    while len(live := np.flatnonzero(tree[1] < _NEVER)):
        joined, at = np.divmod(tree[1, live], n)
        gone, left = after[at, live], before[at, live]
        end = after[gone, live]
        after[at, live], before[end, live] = end, at
        parts[at, live], parts[gone, live] = joined, joins.none
        tree[n + gone, live] = _NEVER
        tree[n + at, live] = joins.leaves(joined, parts[end, live], at, n)
        tree[n + left, live] = joins.leaves(parts[left, live], joined, left, n)
        nodes = n + np.stack([left, at, gone])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[nodes, live] = np.minimum(tree[2 * nodes, live], tree[2 * nodes + 1, live])
    kept = parts.T < joins.none
    ids = parts.T[kept]
    if ids.max() >= joins.free:
        raise KeyError(bytes([ids.max() - joins.free]))
    packed, ends = ids.astype("<u4").tobytes(), np.cumsum(4 * kept.sum(axis=1)).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Pieces(dict):
    """Packed ids of the pieces of text met so far."""

    def __init__(self, ranks: dict[bytes, int], joins: Joins):
        super().__init__()
        self._ranks, self._joins = ranks, joins

    def learn(self, pieces: Iterable[str]) -> None:
        """Work out the ids of those ``pieces`` that are not known yet."""
        if len(self) >= REMEMBERED:
            self.clear()
        short = []
        for piece in set(filterfalse(self.__contains__, pieces)):
            data = piece.encode()
            if data in self._ranks or len(data) > SHORT_BYTES:
                self[piece] = array("I", merge(data, self._ranks)).tobytes()
            else:
                short.append(data)
        short.sort(key=len)
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            self.update(zip(map(bytes.decode, part), merge_together(part, self._joins)))


def token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every id, empty where an id is free."""
    out = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        out[i] = token
    return pa.array(out, pa.large_binary())


def joined_tokens(table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each range of ``ids`` between two offsets, the texts or bytes that ``table`` gives for them, joined."""
    taken = table.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    values = taken.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(table.type, len(offsets) - 1, [None, pa.py_buffer(ends[offsets].tobytes()), values])


def encode_bytes(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` and ``decoded`` of every text, as a byte-level tokenizer with these ``ranks`` gives them.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the form in which
    training jobs map token files into memory; ``decoded`` is joined from the bytes of
    those ids.  Strings of special tokens are ordinary text.  A NULL or empty text has no
    ids and decodes to no bytes.  Repeated rows stay.  The other columns of ``docs`` stay;
    columns of these two names are replaced.
    """
    kept = docs.drop("text", "tokens", "decoded")
    names = kept.columns
    shared = docs.sparkSession.sparkContext.broadcast((ranks, Joins(ranks), split_pattern(), split_pattern(0x10000)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, joins, *patterns = shared.value
        (split, split_narrow), pieces, table = (re.compile(p).findall for p in patterns), Pieces(ranks, joins), token_bytes(ranks)

        def cut(text: str) -> list[str]:
            # classes without characters from U+10000 on, which take two units of UTF-16, match several times faster
            return (split_narrow if len(text.encode("utf-16-le")) == 2 * len(text) else split)(text)

        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                texts = [cut(t) if t else [] for t in part["text"].to_pylist()]
                pieces.learn(chain.from_iterable(texts))
                packed = [b"".join(map(pieces.__getitem__, t)) for t in texts]
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                decoded = joined_tokens(table, np.frombuffer(b"".join(packed), "<u4"), offsets).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(packed, pa.binary()), decoded], [*names, "tokens", "decoded"])

    schema = StructType([*kept.schema.fields]).add("tokens", BinaryType()).add("decoded", BinaryType())
    return docs.select(*names, "text").mapInArrow(encode, schema)


def byte_encoded_documents_job(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_bytes(docs, read_ranks(path)).select(
        "doc_id",
        F.expr("length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
