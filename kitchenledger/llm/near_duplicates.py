"""Near-duplicate texts by weighted MinHash of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.steps import saved, whole_groups
from kitchenledger.llm.words import mixed, text_slices, word_hashes
from kitchenledger.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair is compared if all hashes of one band agree; pairs at the least similarity are missed once in 600 times.
BANDS, BAND_HASHES = 21, 6
HASHES = BANDS * BAND_HASHES
#: How far the estimate of a pair may fall short before its texts are compared word by word: three standard deviations.
SLACK = 3 * (SIMILARITY * (1 - SIMILARITY) / HASHES) ** 0.5
#: Part of the comparisons that must find a link for another turn to be worth its pass over all texts.
USEFUL = 0.1
#: Texts of one band that are compared with as many others at once.
BLOCK_TEXTS = 1024
SLICE_BYTES = 1 << 22


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row, hash and how often it occurs, sorted by row and hash.

    A shingle is five words in a row; a shorter text is one shingle.
    """
    words, begins = word_hashes(texts)
    sizes = np.diff(begins)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[rows]
    padded, ends = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)]), begins[rows + 1]
    hashes = np.zeros(len(rows), np.uint64)
    for step in range(SHINGLE_WORDS):
        word = padded[starts + step] if sizes.min(initial=99) >= SHINGLE_WORDS else np.where(starts + step < ends, padded[starts + step], 0)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word
    hashes = mixed(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)])
    return rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 that depend on the seeds alone."""
    return ((mixed(seeds) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weighted MinHash signatures (texts x hashes), and which texts have words at all.

    A shingle that occurs w times covers the range 0 to w, cut at 1, 2, 4, 8 and so
    on.  Each piece emits random points in time at a rate equal to its length, the
    same ones in every text; points beyond w don't count.  Each point falls on one
    hash, and a hash keeps its earliest point.  Two texts agree on a hash with the
    probability of their weighted Jaccard similarity.  Points are drawn only until
    every hash of a text has one, so the cost doesn't grow with text times hashes.
    """
    rows, hashes, weights = shingles(texts)
    pieces = 1 + np.ceil(np.log2(weights)).astype(np.int64) if len(weights) else np.zeros(0, np.int64)
    element = np.repeat(np.arange(len(rows)), pieces)
    piece = np.arange(len(element)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(piece == 0, 0.0, 2.0 ** (piece - 1))
    length = np.maximum(low, 1.0)
    row, weight = rows[element], weights[element].astype(np.float64)
    seed = hashes[element] + piece.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    earliest = np.full(len(texts) * HASHES, np.inf)
    total = np.bincount(rows, weights, len(texts))
    horizon = np.where(total > 0, HASHES * (np.log(HASHES) + 1.5) / np.maximum(total, 1), 0)
    time = -np.log(uniform(seed)) / length
    waiting = np.arange(len(seed))
    while len(waiting):
        active = waiting[time[waiting] <= horizon[row[waiting]]]
        while len(active):
            draw = mixed(seed[active] ^ np.uint64(0xA0761D6478BD642F))
            place = low[active] + length[active] * ((draw >> np.uint64(32)).astype(np.float64) * 2.0**-32)
            counted = place < weight[active]
            spot = row[active] * HASHES + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(HASHES) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(earliest, spot[counted], time[active][counted])
            seed[active] += np.uint64(0xE7037ED1A0B428DB)
            time[active] -= np.log(uniform(seed[active])) / length[active]
            active = active[time[active] <= horizon[row[active]]]
        missing = np.isinf(earliest).reshape(-1, HASHES).any(axis=1) & (total > 0)
        horizon[missing] *= 1.5
        waiting = np.flatnonzero(missing[row])
    return (mixed(earliest.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(-1, HASHES), total > 0


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    sides = [shingles(left), shingles(right)]
    rows, hashes = (np.concatenate([side[i] for side in sides]) for i in (0, 1))
    order = np.lexsort((hashes, rows))
    weights = np.concatenate([s[2] for s in sides])[order].astype(np.float64)
    rows, hashes = rows[order], hashes[order]
    both = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(rows[both], np.minimum(weights[both], weights[both + 1]), len(left))
    return shared / np.maximum(np.bincount(rows, weights, len(left)) - shared, 1)


def components(links: DataFrame) -> DataFrame:
    """(member, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Every round hangs the neighbours of each node on its smallest neighbour, first
    the larger ones and then the smaller ones, until only stars are left.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(smaller.union(least).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``text_id`` and ``class_text_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts whose five-word shingles, counted with repeats, overlap by 0.8 or more of
    their union are linked; linked texts form a class, named by its smallest
    ``doc_id``.  Equal texts, told by a 64-bit hash, are one text and always share a class.  Texts without a
    word are linked to equal texts only, and NULL texts to none: their class is
    their own ``doc_id`` and their ``text_id`` is NULL.  ``class_text_id`` tells classes apart
    even where different texts share a ``doc_id``.

    Candidates share a band of their signatures.  Each text is compared with one other
    text first, then with another one, as long as that joins many classes, so a large
    group of copies costs a few comparisons per copy.  Only the texts of a
    band that are still in different classes then are all compared with each other.
    """
    keyed = docs.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_id"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"], SLICE_BYTES):
                part = batch.slice(start, end - start)
                hashes, worded = signatures(part["text"])
                packed = pa.array([h.tobytes() if w else None for h, w in zip(hashes, worded, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_id"], packed], ["doc_id", "text_id", "signature"])

    signed = saved(keyed.mapInArrow(sign, "doc_id long, text_id long, signature binary"))
    texts = signed.where("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    worded = texts.where("signature is not null").select("text_id", "signature")
    width = 4 * BAND_HASHES
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + b * width, width)) for b in range(BANDS)])
    banded = worded.select("text_id", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    banded = saved(banded.join(shared, "band"))
    keyed = candidate_texts(keyed, texts, banded)
    pairs = closest(banded.where("text_id <> first").select("text_id", F.col("first").alias("head")))
    roots = components(verified(pairs, worded, keyed))

    turn, apart = 0, banded
    while True:
        apart = still_apart(apart, roots)
        # another text of each band is compared with those of other classes
        head = F.min_by(F.struct("text_id", "root"), F.xxhash64("text_id", F.lit(turn))).alias("other")
        pairs = apart.join(apart.groupBy("band").agg(head), "band").where("root <> other.root")
        pairs = saved(closest(pairs.select("text_id", F.col("other.text_id").alias("head"))))
        links = saved(verified(pairs, worded, keyed))
        roots, turn = components(joined(roots, links)), turn + 1
        if links.count() < USEFUL * pairs.count() or links.isEmpty():
            break
    apart = still_apart(apart, roots)
    roots = components(joined(roots, remaining_links(apart, worded, keyed)))

    named = texts.join(roots, F.col("text_id") == F.col("member"), "left").select("text_id", "doc_id", F.coalesce("root", "text_id").alias("root"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = named.join(names, "root").select("text_id", "class_id", F.col("root").alias("class_text_id"))
    found = signed.select("doc_id", "text_id").join(classes, "text_id", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "text_id", "class_text_id")


def candidate_texts(keyed: DataFrame, texts: DataFrame, banded: DataFrame) -> DataFrame:
    """One copy of each text that shares a band with another one, stored for all comparisons.

    The copy is the one with the smallest id, so that a large group of equal texts doesn't
    meet in one task.  This is the only step that moves texts that may have no partner.
    """
    wanted = texts.select("text_id", "doc_id").join(banded.select("text_id").distinct(), "text_id", "left_semi")
    same = (keyed["text_id"] == wanted["text_id"]) & keyed["doc_id"].eqNullSafe(wanted["doc_id"])
    # a merge join at every size: the ids grow with the corpus
    return saved(keyed.join(wanted.hint("merge"), same, "left_semi").select("text_id", "text").dropDuplicates(["text_id"]))


def closest(heads: DataFrame) -> DataFrame:
    """One pair (a, b) for each text: with the ``head`` that it shares most bands with, so most likely the nearest one."""
    best = heads.groupBy("text_id").agg(F.mode("head", deterministic=True).alias("head"))
    return best.select(F.least("text_id", "head").alias("a"), F.greatest("text_id", "head").alias("b")).distinct()


def overlaps(parts: tuple[np.ndarray, ...], begins: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of the text ``row`` with each of the ``others``, from their sorted shingles."""
    _, hashes, weights = parts
    own, own_weights = hashes[begins[row] : begins[row + 1]], weights[begins[row] : begins[row + 1]]
    sizes = begins[others + 1] - begins[others]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) - np.repeat(ends - sizes - begins[others], sizes)
    spot = np.minimum(np.searchsorted(own, hashes[at]), len(own) - 1)
    shared = np.add.reduceat(np.where(own[spot] == hashes[at], np.minimum(own_weights[spot], weights[at]), 0), ends - sizes)
    return shared / (own_weights.sum() + np.add.reduceat(weights[at], ends - sizes) - shared)


def remaining_links(apart: DataFrame, worded: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links (a, b) between all texts of a band whose classes differ.

    A large band is cut into blocks, and every two blocks meet in one group, so no
    task holds a whole band.  Within a group, signatures rule most pairs out, and the
    rest are compared exactly there.  Texts that a link has joined are not compared
    again, and only links that join two classes leave: fewer than there are texts.
    """
    blocks = apart.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    own = F.pmod(F.xxhash64("text_id"), "blocks")
    cut = apart.join(blocks, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("key")
    met = cut.select(key, "text_id", "root", F.when(F.col("own") != F.col("other"), F.col("own")).otherwise(-1).alias("side"))
    texts = keyed.join(apart.select("text_id").distinct(), "text_id", "left_semi")
    rows = met.join(texts.join(worded, "text_id"), "text_id").select("key", "text_id", "root", "side", "signature", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "key", "text", SLICE_BYTES):
            hashes = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
            keys, sides = block["key"].to_numpy(), block["side"].to_numpy()
            roots = block["root"].to_numpy().copy()
            parts = shingles(block["text"].combine_chunks())
            begins = np.searchsorted(parts[0], np.arange(len(keys) + 1))
            left, right = [], []
            for row, end in enumerate(np.searchsorted(keys, keys, side="right")):
                rest = np.arange(row + 1, end)
                rest = rest[(roots[rest] != roots[row]) & ((sides[rest] != sides[row]) | (sides[row] < 0))]
                rest = rest[(hashes[rest] == hashes[row]).mean(axis=1) >= SIMILARITY - SLACK]
                if len(rest):
                    near = rest[overlaps(parts, begins, row, rest) >= SIMILARITY]
                    classes, first = np.unique(roots[near], return_index=True)
                    left += [row] * len(first)
                    right += near[first].tolist()
                    roots[np.isin(roots, classes)] = roots[row]
            ids = block["text_id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(side, pa.int64())) for side in (left, right)], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Known classes and new links as one set of links."""
    return roots.select(F.col("member").alias("a"), F.col("root").alias("b")).union(links)


def still_apart(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts of bands that hold several classes, with the class of each."""
    placed = banded.select("band", "text_id").join(roots, F.col("text_id") == F.col("member"), "left").select("band", "text_id", F.coalesce("root", "text_id").alias("root"))
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    return saved(placed.join(several, "band"))


def verified(pairs: DataFrame, worded: DataFrame, keyed: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of text ids whose texts are similar enough: by signature first, then word by word."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("left", "right"))
            close = (left == right).mean(axis=1) >= SIMILARITY - SLACK
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(close)), batch["b"].filter(pa.array(close))], ["a", "b"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["left"]):
                part = batch.slice(start, end - start)
                close = pa.array(similarities(part["left"], part["right"]) >= SIMILARITY)
                yield pa.RecordBatch.from_arrays([part["a"].filter(close), part["b"].filter(close)], ["a", "b"])

    def beside(pairs: DataFrame, column: str, table: DataFrame, value: str, name: str) -> DataFrame:
        return pairs.join(table.select(F.col("text_id").alias(column), F.col(value).alias(name)), column)

    both = beside(beside(pairs.distinct(), "b", worded, "signature", "right"), "a", worded, "signature", "left")
    close = saved(both.select("a", "b", "left", "right").mapInArrow(likely, "a long, b long"))
    ids = close.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    texts = keyed.join(ids, "text_id", "left_semi")
    full = beside(beside(close, "b", texts, "text", "right"), "a", texts, "text", "left")
    return full.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")).drop("class_text_id")
