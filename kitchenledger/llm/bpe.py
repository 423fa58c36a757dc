"""BPE encoding through a memory-mapped automaton of frequent words, and decoding."""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import normalizers

from kitchenledger.llm.steps import saved
from kitchenledger.llm.words import character_classes, text_slices
from kitchenledger.sources.tables import table_path

#: Frequent words kept in the automaton; all others are merged when met.
LEXICON_WORDS = 100_000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
WORD_END = "</w>"
#: Characters that str.split takes for white space and the tokenizer does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def piece_pattern() -> str:
    """How a word is cut into pieces, with letters and digits as the tokenizer library knows them."""
    letters, digits, white = character_classes()
    return rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{white}{letters}{digits}]+"


def normaliser() -> Callable[[str], str]:
    """Composes characters and makes them lower-case exactly as the tokenizer library does."""
    steps = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    return lambda text: text.lower() if text.isascii() else steps.normalize_str(text)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of a tokenizer file with word ends."""

    def __init__(self, text: str):
        parsed = json.loads(text)
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(parsed["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.letters = byte_letters()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: join the neighbours with the lowest rank until no pair has one."""
        parts = [self.letters[b] for b in word]
        parts[-1] += WORD_END
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
        return [self.ids[p] for p in parts]

    def tokens(self) -> list[str]:
        """The text of every id, '' where an id is free."""
        names = {**self.ids, **self.special}
        out = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            out[i] = token
        return out


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic automaton of ``words`` as one block of bytes.

    States with equal continuations are shared.  Every edge carries the number of
    words that sort before those behind it, so the sum along a word is its place
    in sorted order, where its ids are found.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    sizes: list[int] = []

    def close(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return known[key]

    ordered = sorted(words)
    path: list[list] = [[False, []]]  # the states along the last word, not yet shared
    last = b""
    for word in [*ordered, b""]:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        while len(path) > common + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], close(final, edges)))
        path += [[False, []] for _ in word[common:]]
        if word:
            path[-1][0] = True
        last = word
    root = close(*path[0])
    first, labels, targets, before = array("I", [0]), bytearray(), array("I"), array("I")
    for final, edges in states:
        count = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(count)
            count += sizes[target]
        first.append(len(labels))
    finals = bytes(final for final, _ in states)
    starts = array("I", np.concatenate([[0], np.cumsum([len(words[w]) for w in ordered])]).astype("u4").tobytes())
    ids = array("I", [i for w in ordered for i in words[w]])
    head = array("I", [root, len(states), len(labels), len(ordered)])
    return b"".join([head.tobytes(), *(a.tobytes() for a in (first, targets, before, starts, ids)), finals, bytes(labels)])


class Lexicon:
    """Looks words up in a compiled automaton that lies in a memory-mapped file."""

    def __init__(self, block: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(block)
        self._file.flush()
        self._map = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, states, edges, words = np.frombuffer(self._map, "u4", 4).tolist()
        at = 16
        views = []
        for n in (states + 1, edges, edges, words + 1):
            views.append(memoryview(self._map)[at : at + 4 * n].cast("I"))
            at += 4 * n
        self._first, self._targets, self._before, self._starts = views
        self._ids_at = at
        self._finals_at = at + 4 * self._starts[words]
        self._labels_at = self._finals_at + states

    def ids(self, word: bytes) -> bytes | None:
        """The word's ids as packed 32-bit integers, or None for a word that isn't in the lexicon."""
        state, place, find, labels = self._root, 0, self._map.find, self._labels_at
        for i in range(len(word)):
            edge = find(word[i : i + 1], labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            place += self._before[edge]
            state = self._targets[edge]
        if not self._map[self._finals_at + state]:
            return None
        return self._map[self._ids_at + 4 * self._starts[place] : self._ids_at + 4 * self._starts[place + 1]]


class Encoder(dict):
    """Packed ids of pieces of text without white space, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary, block: bytes, pattern: str):
        super().__init__()
        self._pieces, self._normal = re.compile(pattern).findall, normaliser()
        self._vocabulary, self._lexicon, self._words = vocabulary, Lexicon(block), {}
        self._special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = b"".join([self._words.get(w) or self._word(w) for w in self._pieces(self._normal(piece))])
        self[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        data = word.encode()
        self._words[word] = found = self._lexicon.ids(data) or array("I", self._vocabulary.merge(data)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; the strings of special tokens become their ids."""
        if self._special and "<|" in text:
            parts = self._special.split(text)
            ids = self._vocabulary.special
            return b"".join([np.array([ids[p]], "u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        pieces = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The most frequent words of all texts, at most ``limit``, counted by Spark.

    Words that are equally frequent are all kept or all left out, so that no more than
    these words reach the driver, however many tasks have counted them.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counted = saved(words.groupBy("word").count())
    least, total = None, 0
    for count, equal in sorted(counted.groupBy("count").agg(F.count("*")).collect(), reverse=True):
        total += equal
        if total > limit:
            break
        least = count
    if least is None:
        return []
    found = counted.where(F.col("count") >= least).toArrow()
    return found.sort_by([("count", "descending"), ("word", "ascending")])["word"].to_pylist()


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``token_ids`` and ``decoded`` of every text, for the tokenizer file text ``tokenizer``.

    The ``lexicon_words`` most frequent words of all documents are compiled with
    their ids into an automaton, which every task maps into memory; other words are merged pair by pair, with the same result.  ``decoded``
    is made from the ids alone: token texts joined by blanks.  A NULL or empty text
    has no ids and decodes to ''.  The other columns of ``docs`` stay; columns of
    these two names are replaced.
    """
    kept = docs.drop("text", "token_ids", "decoded")
    names = kept.columns
    vocabulary, pattern, normal = Vocabulary(tokenizer), piece_pattern(), normaliser()
    pieces = re.compile(pattern).findall
    words = {w for word in frequent_words(docs, lexicon_words) for w in pieces(normal(word))}
    block = compile_lexicon({w.encode(): vocabulary.merge(w.encode()) for w in words})
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, block, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, packed, pattern = shared.value
        vocabulary = Vocabulary(text)
        encoder, tokens = Encoder(vocabulary, packed, pattern), pa.array(vocabulary.tokens())
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                found = [encoder.encode(t) if t else b"" for t in part["text"].to_pylist()]
                offsets = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
                ids = pa.array(np.frombuffer(b"".join(found), "i4"))
                decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids)), " ")
                columns = [*map(part.column, names), pa.ListArray.from_arrays(offsets, ids), decoded]
                yield pa.RecordBatch.from_arrays(columns, [*names, "token_ids", "decoded"])

    schema = StructType([*kept.schema.fields]).add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.select(*names, "text").mapInArrow(encode, schema)


def tokenizer_text(folder: str, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` of ``folder``, read by the driver."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def encoded_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer_text(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
