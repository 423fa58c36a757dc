"""Which tokens of two tokenizers cover the same bytes, and how often the corpus pairs them."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from kitchenledger.llm.bpe import byte_letters
from kitchenledger.llm.byte_bpe import SPLIT, joined_tokens, token_bytes
from kitchenledger.llm.steps import saved
from kitchenledger.llm.words import slices, text_slices
from kitchenledger.sources.tables import table_path

#: Id pairs whose counts every task holds in memory; rarer pairs are counted by a join.
COMMON_PAIRS = 500_000
#: Links looked up at once.
SLICE_LINKS = 1 << 18


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level tokenizer file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    values = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(map(values.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes that every id of a sentencepiece model stands for."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return pa.array(
        [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.large_binary()
    )


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising arrays of token ends at which both have the same end.

    The arrays are compared at the current shift between their indexes, over stretches that
    double as long as all ends agree, so one-to-one runs are jumped at once.  Where they
    part, the side that lags is moved on until the ends meet again, which gives the new shift.
    """
    n, m = len(left), len(right)
    a, b = left.astype("<i8").tobytes(), right.astype("<i8").tobytes()
    ends_a, ends_b = left.tolist(), right.tolist()
    starts, shifts, lengths = [], [], []
    i = j = 0
    while i < n and j < m:
        begun, width = i, 1
        while width and i < n and j < m:
            probe = min(width, n - i, m - j)
            if a[8 * i : 8 * (i + probe)] == b[8 * j : 8 * (j + probe)]:
                i, j, width = i + probe, j + probe, 2 * width
            else:  # the run ends within this stretch: halve it to find where
                width = probe // 2
                while width:
                    if a[8 * i : 8 * (i + width)] == b[8 * j : 8 * (j + width)]:
                        i, j = i + width, j + width
                    width //= 2
        if i > begun:
            starts.append(begun)
            shifts.append(j - i)
            lengths.append(i - begun)
        while i < n and j < m and ends_a[i] != ends_b[j]:
            if ends_a[i] < ends_b[j]:
                i += 1
            else:
                j += 1
    lengths = np.array(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(np.array(starts, np.int64) - before, lengths)
    return at, at + np.repeat(np.array(shifts, np.int64), lengths)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where those of each text begin."""
    offsets = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets


def _ends(table: pa.Array, ids: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
    return np.cumsum(sizes[ids])


class Aligner:
    """Encodes texts with both tokenizers and cuts their tokens into groups that cover the same bytes."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._left = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._right = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes = token_bytes(ranks), piece_bytes(self._right)
        # the text of each id followed by each sign that can come after it
        self._signs = [pa.array([f"{i}{sign}" for i in range(len(t)) for sign in (",", "|", ";", "")], pa.large_string()) for t in self._bytes]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and offsets on both sides; none for texts whose tokens don't give back a blank and the text."""
        wanted = [f" {t}".encode() if t else b"" for t in texts]
        lists = [
            [self._left.encode_ordinary(f" {t}") if t else [] for t in texts],
            self._right.encode([t or "" for t in texts], num_threads=1) if texts else [],
        ]
        flat = [_flat(side) for side in lists]
        lossy = set()
        for table, side in zip(self._bytes, flat, strict=True):
            joined = joined_tokens(table, *side).to_pylist()
            lossy |= {row for row, (got, text) in enumerate(zip(joined, wanted, strict=True)) if got != text}
        return [_flat([[] if row in lossy else ids for row, ids in enumerate(side)]) for side in lists] if lossy else flat

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        (a, a_starts), (b, b_starts) = self.encode(texts)
        # texts follow each other, and both sides end together where a text ends
        last_a, last_b = common_ends(_ends(self._bytes[0], a), _ends(self._bytes[1], b))
        links = np.searchsorted(last_a, a_starts)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        sign_b[b_starts[1:][np.diff(b_starts) > 0] - 1] = 3
        # within a group all tokens of the left side come first
        before_b = np.concatenate([[0], last_b + 1])[:-1] if len(last_b) else last_b
        place_a = np.arange(len(a)) + before_b[group_a] if len(a) else group_a
        place_b = np.arange(len(b)) + last_a[group_b] + 1 if len(b) else group_b
        signs = np.zeros(len(a) + len(b), np.int64)
        signs[place_a] = a * 4 + sign_a
        signs[place_b] = len(self._signs[0]) + b * 4 + sign_b
        table = pa.concat_arrays(self._signs)
        offsets = pa.array(links, pa.int32())
        return {
            "n_a": pa.array(np.diff(a_starts)),
            "n_b": pa.array(np.diff(b_starts)),
            "groups": joined_tokens(table, signs, a_starts + b_starts).cast(pa.string()),
            "linked_a": pa.ListArray.from_arrays(offsets, pa.array(a[last_a])),
            "linked_b": pa.ListArray.from_arrays(offsets, pa.array(b[last_b])),
        }


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Tokens of every text by a byte-level tokenizer (a) and a sentencepiece model (b), side by side.

    Both encode the text with a blank before it.  Bytes at which a token ends on both sides
    cut the tokens into groups.  Returns the other columns of ``docs`` with ``n_a`` and
    ``n_b`` tokens, the ``groups`` as text (``a1,a2|b1;a3|b2,b3`` with the ids of both sides)
    and, for each group, the ids ``linked_a`` and ``linked_b`` that end together.

    A text that is NULL or empty, or that one side can't give back byte for byte, has no
    tokens and no groups.  Repeated rows stay.  Columns with the names of results are replaced.
    """
    results = StructType().add("n_a", LongType()).add("n_b", LongType()).add("groups", StringType())
    results = results.add("linked_a", ArrayType(IntegerType())).add("linked_b", ArrayType(IntegerType()))
    kept = docs.drop("text", *results.fieldNames())
    names = kept.columns
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                found = aligner.align(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *found.values()], [*names, *found])

    return docs.select(*names, "text").mapInArrow(align, StructType([*kept.schema.fields, *results.fields]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair of ids: ``a``, ``b``, ``count``, and whether no pair with this ``b`` has more."""
    links = aligned.select(F.inline(F.arrays_zip(F.col("linked_a").alias("a"), F.col("linked_b").alias("b"))))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    # the vocabulary bounds the pairs of one id
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def least_common(counts: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` pairs reach, as small as bins of an eighth of a doubling allow."""
    step = F.floor(F.log2(F.col("count") / 16.0) * 8)
    least = F.when(F.col("count") <= 16, F.col("count")).otherwise(F.ceil(16 * F.pow(F.lit(2.0), step / 8)))
    pairs, found = 0, 1 << 62
    for row in counts.groupBy(least.cast("long").alias("least")).count().orderBy(F.desc("least")).collect():
        pairs += row["count"]
        if pairs > limit:
            break
        found = row["least"]
    return found


def score_links(aligned: DataFrame, counts: DataFrame, key: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well the links of each text agree with the corpus: ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts the links
    whose pair is the most frequent one of its id on side b.  Both replace the linked ids of
    ``aligned``, whose column ``key`` must tell its rows apart.

    At most ``common_pairs`` pairs, the most frequent ones, go to every task with their counts.
    All rarer pairs meet their counts in a join, in which no pair is frequent enough to crowd
    one task.  Both tables should be stored ones, as they are read twice.
    """
    least = least_common(counts, common_pairs)
    common = counts.where(F.col("count") >= least).toArrow()
    pairs = common["a"].to_numpy().astype(np.int64) << 32 | common["b"].to_numpy()
    order = np.argsort(pairs)
    # a last entry that no pair equals keeps every lookup in range
    table = [np.append(pairs[order], -1), *(np.append(common[c].to_numpy()[order], 0).astype(np.int64) for c in ("count", "best"))]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    kept = aligned.drop("linked_a", "linked_b", "n_links", "n_best", "count_sum", "rare")
    names = kept.columns
    results = StructType().add("n_links", LongType()).add("n_best", LongType()).add("count_sum", LongType())
    results = results.add("rare", ArrayType(LongType()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted, best = shared.value
        for whole in batches:
            for start, end in slices(whole["linked_a"].value_lengths().to_numpy(), SLICE_LINKS):
                batch = whole.slice(start, end - start)
                a, b = (batch[side].flatten().to_numpy().astype(np.int64) for side in ("linked_a", "linked_b"))
                starts = np.concatenate([[0], np.cumsum(batch["linked_a"].value_lengths().to_numpy())])
                pairs = a << 32 | b
                at = np.searchsorted(known[:-1], pairs)
                hit = known[at] == pairs
                best_of, count_of, missed = (np.concatenate([[0], np.cumsum(x)])[starts] for x in (best[at] * hit, counted[at] * hit, ~hit))
                rare = pa.ListArray.from_arrays(pa.array(missed, pa.int32()), pa.array(pairs[~hit]))
                columns = [pa.array(np.diff(starts)), pa.array(np.diff(best_of)), pa.array(np.diff(count_of)), rare]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), *columns], [*names, *results.fieldNames()])

    found = aligned.select(*names, "linked_a", "linked_b").mapInArrow(look_up, StructType([*kept.schema.fields, *results.fields]))
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))
    rest = counts.where(F.col("count") < least).select(pair.alias("_pair"), F.col("count").alias("_count"), F.col("best").cast("long").alias("_best"))
    rare = found.select(F.col(key).alias("_key"), F.explode("rare").alias("_pair")).join(rest, "_pair")
    rare = rare.groupBy("_key").agg(F.sum("_count").alias("_count"), F.sum("_best").alias("_best"))

    def total(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    joined = found.join(rare, found[key] == rare["_key"], "left")
    return joined.select(*[found[c] for c in names], "n_links", total("n_best", "_best"), total("count_sum", "_count"))


def aligned_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens on both sides, groups, links, how common its links are, and a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(docs, byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json")), model)
    aligned = saved(
        aligned.select("doc_id", "n_a", "n_b", digest, "linked_a", "linked_b", F.monotonically_increasing_id().alias("row"))
    )
    scored = score_links(aligned, saved(link_counts(aligned)), "row")
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
