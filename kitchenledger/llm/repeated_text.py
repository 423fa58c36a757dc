"""Long passages that occur earlier in the corpus, found with run-length text indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.steps import saved, whole_groups
from kitchenledger.llm.words import joined_bytes, prefix_hashes, range_hashes, text_slices
from kitchenledger.sources.tables import table_path

#: Bytes of a passage that must occur earlier for it to count as repeated.
LENGTH = 100
#: Bytes of an anchor. Every passage is known by the anchor in it with the smallest hash.
ANCHOR = 28
SPOTS = LENGTH - ANCHOR + 1
PLACE_BITS = np.uint64(28)
#: Bytes of strings that are indexed together.
INDEX_BYTES = 1 << 20
#: Different strings that may share an anchor; more are told apart by longer anchors.
CROWD = 256


def pieces(data: np.ndarray, begins: np.ndarray, reach: int = SPOTS) -> tuple[np.ndarray, ...]:
    """Cut texts into strings whose passages share an anchor.

    Passages that begin up to ``SPOTS - 1`` bytes before their anchor have only its
    own bytes in common.  With a smaller ``reach``, a string holds only passages that
    begin within ``reach`` places of each other, and its anchor grows to all bytes
    that these must share: ``LENGTH + 1 - reach`` or more.

    Returns for each string its text's number, where its first passage begins in
    that text, how many passages begin in it, and hashes of its anchor and of all
    its bytes.  Equal passages have the same anchor, so they meet in strings with
    equal anchor hashes.
    """
    starts = np.concatenate([np.arange(a, b - LENGTH) for a, b in zip(begins, begins[1:], strict=False)] or [np.zeros(0, np.int64)]).astype(np.int64)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefix = prefix_hashes(data)
    spots = np.arange(len(data) - ANCHOR + 1)
    grams = range_hashes(prefix, spots, spots + ANCHOR)
    least = (grams >> PLACE_BITS << PLACE_BITS) | spots.astype(np.uint64)
    width = 1
    while width * 2 <= SPOTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPOTS - width
    chosen = np.minimum(least[starts], least[starts + rest]) & np.uint64((1 << int(PLACE_BITS)) - 1)
    chosen = chosen.astype(np.int64)
    nearest = (chosen - starts) // reach * reach  # the same for equal passages, as their anchors lie alike
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (nearest[1:] != nearest[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    counts, first = np.diff(np.append(new, len(starts))), starts[new]
    texts = np.searchsorted(begins, first, side="right") - 1
    chosen, nearest = chosen[new], nearest[new]
    anchors = range_hashes(prefix, chosen - nearest, chosen - np.minimum(nearest + reach, SPOTS) + 1 + LENGTH)
    return texts, first - begins[texts], counts, anchors, range_hashes(prefix, first, first + counts + LENGTH - 1)


class RunLengthIndex:
    """The runs of a Burrows-Wheeler transform of many strings, with a sample at each end of a run.

    ``heads`` are the places where runs begin in the sorted suffixes.  ``sample`` and
    ``match`` hold, for each of them, where that suffix begins and how many bytes it
    shares with the last suffix of the run before.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        self.text = np.frombuffer(b"".join(strings), np.uint8)
        self.begins = np.cumsum(sizes) - sizes
        self.left = np.repeat(self.begins + sizes, sizes) - np.arange(len(self.text))  # bytes up to the string's end
        ranks = self._sort(int(sizes.max()))
        before = self.text[self.order - 1].astype(np.int16)
        starts = np.zeros(len(self.text), bool)
        starts[self.begins] = True
        before[starts[self.order]] = -1
        self.heads = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] < 0)]))
        self.sample = self.order[self.heads]
        self.match = self._shared(ranks, self.sample, self.order[self.heads - 1])
        self.match[0] = 0

    def _sort(self, longest: int) -> list[tuple[int, np.ndarray]]:
        """Sort all suffixes by doubling; the end of a string comes first, and earlier strings come first among equals."""
        n = len(self.text)
        padded = np.concatenate([self.text.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
        keys = np.zeros(n, np.uint64)
        for step in range(7):  # seven bytes of nine bits
            keys = keys << np.uint64(9) | np.where(self.left > step, padded[step : step + n], 0)
        levels, width = [], 7
        while True:
            self.order = np.argsort(keys, kind="stable")
            sorted_keys = keys[self.order]
            rank = np.empty(n, np.uint64)
            rank[self.order] = np.cumsum(np.concatenate([[1], sorted_keys[1:] != sorted_keys[:-1]]))
            levels.append((width, rank))
            if width >= longest:
                return levels
            after = np.concatenate([rank[width:], np.zeros(min(width, n), np.uint64)])[:n]
            keys = rank << np.uint64(32) | np.where(self.left > width, after, 0)
            width *= 2

    def _shared(self, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` have in common, less than the narrowest level too few."""
        most, shared = np.minimum(self.left[a], self.left[b]), np.zeros(len(a), np.int64)
        for width, rank in reversed(levels):
            fits = shared + width <= most
            x, y = np.where(fits, a + shared, 0), np.where(fits, b + shared, 0)
            shared += width * (fits & (rank[x] == rank[y]))
        for _ in range(levels[0][0]):
            fits = shared < most
            shared += fits & (self.text[np.where(fits, a + shared, 0)] == self.text[np.where(fits, b + shared, 0)])
        return shared

    def matching_statistics(self) -> np.ndarray:
        """For every place in the text, how many bytes from there match the suffix sorted just before.

        Within a run, moving on by one byte shortens the match by one, so the samples tell all.
        """
        at = np.argsort(self.sample)
        sample, match = self.sample[at], self.match[at]
        last = np.repeat(np.arange(len(sample)), np.diff(np.append(sample, len(self.text))))
        return np.maximum(match[last] - (np.arange(len(self.text)) - sample[last]), 0)

    def repeated(self, length: int) -> np.ndarray:
        """Places where ``length`` bytes begin that also begin further to the front."""
        new = self.matching_statistics()[self.order] < length
        new[0] = True
        firsts = np.minimum.reduceat(self.order, np.flatnonzero(new))
        out = np.zeros(len(self.text), bool)
        out[self.order] = self.order != firsts[np.cumsum(new) - 1]
        return out


def with_common_anchor(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """The ``rows`` whose anchor several rows of ``counted`` have, with their number as ``kinds``.

    Counts are summed up before they are dealt out, and Spark splits the join of a
    frequent anchor, so no task has to read all rows of one.  It does so only if
    nothing but a sort lies between shuffle and join, hence the counts are stored.
    """
    return rows.join(saved(counted.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")), "anchor")


def told_apart(held: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Cut strings again while more than ``crowd`` of them share an anchor.

    Returns the strings to search, and the spans of those that repeat another from end to end.
    """
    few, copied, reach = held.where(F.col("kinds") <= crowd), [], SPOTS
    crowded = held.where(F.col("kinds") > crowd)
    while reach > 1 and not crowded.isEmpty():
        reach = -(-reach // 4)

        def cut(batches: Iterator[pa.RecordBatch], reach: int = reach) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                strings = batch["string"].to_pylist()
                begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
                rows, first, count, anchor, _ = pieces(np.frombuffer(b"\n".join([*strings, b""]), np.uint8), begins, reach)
                at = pa.array(rows)
                own = [strings[r][a : a + n + LENGTH - 1] for r, a, n in zip(rows, first, count, strict=True)]
                columns = [pa.array(anchor.view(np.int64)), batch["doc"].take(at), batch["version"].take(at)]
                columns += [pa.array(batch["first"].to_numpy()[rows] + first, pa.int32()), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "version", "first", "string"])

        place = F.struct("doc", "version", "first")
        parts = saved(crowded.mapInArrow(cut, "anchor long, doc long, version long, first int, string binary"))
        different = parts.groupBy("anchor", "string").agg(F.min(place).alias("place"), F.count("*").alias("copies"))
        again = parts.join(saved(different.where("copies > 1").drop("copies")), ["anchor", "string"]).where(place != F.col("place"))
        copied.append(again.select("doc", "version", "first", (F.col("first") + F.length("string")).alias("after")))
        mixed = saved(with_common_anchor(different, different).select("anchor", "place.*", "string", "kinds"))
        few, crowded = few.union(mixed.where(F.col("kinds") <= crowd)), mixed.where(F.col("kinds") > crowd)
    none = held.select("doc", "version", "first", F.col("first").alias("after")).where("false")
    return few.union(crowded), reduce(DataFrame.union, copied, none)


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``spans``: the bytes covered by passages that start earlier.

    A passage is ``LENGTH`` bytes of the UTF-8 text.  It starts earlier if it also
    starts in a document with a smaller ``doc_id``, or further to the front in the
    same one.  Spans are (first, after) in bytes, sorted and apart from each other.
    NULL texts become empty; empty and short texts have none.  Rows that repeat a ``doc_id`` with the
    same text are one document; with other texts they are documents of their own.  A
    NULL ``doc_id`` comes before all others.

    Only hashes of the strings between anchors are shuffled for the whole corpus.
    Strings with an anchor that occurs again are fetched once each, indexed with all
    others of that anchor, and searched for passages that occur further to the front.
    Where more than ``crowd`` different strings share an anchor, they are cut again
    with longer anchors, until few share one or whole passages are compared.
    """
    key = [F.coalesce("doc_id", F.lit(-(2**63)).cast("long")).alias("doc"), F.coalesce(F.crc32(F.coalesce("text", F.lit(""))), F.lit(0).cast("long")).alias("version")]
    texts = docs.select(*key, F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                rows, first, count, anchor, whole = pieces(*joined_bytes(part["text"]))
                at = pa.array(rows)
                columns = [part["doc"].take(at), part["version"].take(at), pa.array(first, pa.int32()), pa.array(count, pa.int32())]
                columns += [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "version", "first", "n", "anchor", "whole"])

    strings = texts.mapInArrow(cut, "doc long, version long, first int, n int, anchor long, whole long")
    strings = saved(with_common_anchor(strings, strings).drop("kinds"))
    # each different string once, where it occurs first
    place = F.struct("doc", "version", "first", "n")
    different = strings.groupBy("anchor", "whole").agg(F.min(place).alias("place"), F.count("*").alias("copies"))
    # copies of a single string hold no other match; it's the different ones around an anchor that are searched
    mixed = with_common_anchor(different, different)
    wanted = mixed.groupBy("place.doc", "place.version").agg(F.collect_list(F.struct("place.first", "place.n", "anchor", "kinds")).alias("strings"))
    fetched = texts.join(wanted, ["doc", "version"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, found = batch["text"][row].as_py().encode(), batch["strings"][row].values
                first, count = found.field("first"), found.field("n")
                own = [text[a : a + n + LENGTH - 1] for a, n in zip(first.to_pylist(), count.to_pylist(), strict=True)]
                doc, version = (pa.repeat(batch[c][row], len(own)) for c in ("doc", "version"))
                columns = [found.field("anchor"), doc, version, first, pa.array(own, pa.binary()), found.field("kinds")]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "version", "first", "string", "kinds"])

    held = saved(fetched.select("doc", "version", "text", "strings").mapInArrow(fetch, "anchor long, doc long, version long, first int, string binary, kinds long"))
    few, copied_parts = told_apart(held, crowd)
    together = few.repartition("anchor").sortWithinPartitions("anchor", "doc", "version", "first")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "anchor", "string", INDEX_BYTES):
            # rows of the table that repeat a document bring its strings along again
            places = np.stack([block[c].to_numpy() for c in ("anchor", "doc", "version", "first")])
            block = block.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0))))
            index = RunLengthIndex(block["string"].to_pylist())
            marked = index.repeated(LENGTH) & (index.left >= LENGTH)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]])))
            first, last = edges[::2], edges[1::2] - 1  # the last passage of a string always ends with it
            row = np.searchsorted(index.begins, first, side="right") - 1
            at, offset = pa.array(row), block["first"].to_numpy()[row] - index.begins[row]
            columns = [block["doc"].take(at), block["version"].take(at), pa.array(first + offset, pa.int32()), pa.array(last + offset + LENGTH, pa.int32())]
            yield from pa.table(columns, ["doc", "version", "first", "after"]).combine_chunks().to_batches()

    found = together.mapInArrow(search, "doc long, version long, first int, after int")
    # a later copy of a whole string is repeated from end to end
    again = strings.join(saved(different.where("copies > 1").drop("copies")), ["anchor", "whole"]).where(place != F.col("place"))
    copied = again.select("doc", "version", "first", (F.col("first") + F.col("n") + LENGTH - 1).alias("after"))
    spans = found.union(copied).union(copied_parts).groupBy("doc", "version").agg(F.array_sort(F.collect_list(F.struct("first", "after"))).alias("parts"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["parts"]
            rows = np.repeat(np.arange(len(batch)), np.diff(parts.offsets.to_numpy()))
            flat = parts.flatten()
            first, after = (flat.field(c).to_numpy().astype(np.int64) for c in ("first", "after"))
            reach = np.maximum.accumulate(after + (rows << 32))  # texts lie far apart, so none reaches into the next
            new = np.concatenate([[True], (first + (rows << 32))[1:] > reach[:-1]])[: len(rows)]
            ends = np.flatnonzero(np.append(new[1:], True))[: new.sum()]
            spans = pa.StructArray.from_arrays([pa.array(first[new], pa.int32()), pa.array(reach[ends] - (rows[ends] << 32), pa.int32())], ["first", "after"])
            offsets = pa.array(np.searchsorted(rows[new], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["version"], pa.ListArray.from_arrays(offsets, spans)], ["doc", "version", "spans"])

    kind = "array<struct<first:int,after:int>>"
    merged = spans.mapInArrow(merge, f"doc long, version long, spans {kind}")
    doc_id = F.when(F.col("doc") > -(2**63), F.col("doc")).alias("doc_id")
    return texts.join(merged, ["doc", "version"], "left").select(doc_id, "text", F.coalesce("spans", F.array().cast(kind)).alias("spans"))


def without_spans(rows: DataFrame) -> DataFrame:
    """Replace ``text`` and ``spans`` by ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes outside the spans."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                sizes, removed, counts, kept = [], [], [], []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                    data = (text or "").encode()
                    cuts = [0, *(x for s in spans for x in (s["first"], s["after"])), len(data)]
                    kept.append(b"".join([data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)]))
                    sizes.append(len(data))
                    removed.append(len(data) - len(kept[-1]))
                    counts.append(len(spans))
                columns = [part["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("doc_id", "text", "spans").mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of the rest."""
    rows = repeated_spans(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return without_spans(rows).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
