"""Byte-level BPE and token alignment against the tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from kitchenledger.llm import byte_bpe, token_alignment

SCHEMA = "doc_id long, text string, tokens string"
LETTERS = "the river and stone of cloud é ß 北京 don't it's 12 345 , . ! \n \t  <|endoftext|> ▁ 　 \x1c 👩‍👩‍👧 ½ ⁹ \U00013460".split(" ")


@pytest.fixture(scope="module")
def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def texts() -> list[str | None]:
    chooser = random.Random(8)
    mixed = ["".join(chooser.choice([" ", "", "  "]) + chooser.choice(LETTERS) for _ in range(chooser.randrange(1, 80))) for _ in range(150)]
    anything = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x110000))]
    rare = ["".join(chooser.choices(anything, k=40)) for _ in range(150)]
    return [None, "", " ", "a", "ab" * 30_000, " word" * 20_000, *mixed, *rare]


def test_short_pieces_merged_together_equal_those_merged_alone():
    # made-up words and ranks, in no order that training would give
    chooser = random.Random(3)
    words = [bytes(chooser.choices(b"ab \xc3\xa9", k=chooser.randrange(2, 64))) for _ in range(3000)]
    tokens = list({w[:k] for w in words[:300] for k in (2, 3, 5)})
    ranks = {bytes([b]): b for b in range(256)} | {t: 300 + i for i, t in enumerate(chooser.sample(tokens, len(tokens)))}
    words = [w for w in words if w not in ranks]
    found = byte_bpe.merge_together(words, byte_bpe.Joins(ranks))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [byte_bpe.merge(w, ranks) for w in words]


def test_byte_level_ids_equal_the_library(spark, folder):
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    found = byte_bpe.encode_bytes(spark.createDataFrame([*rows, rows[9]], SCHEMA), ranks).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = rows[row["doc_id"]][1] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode_bytes(spark.createDataFrame([], SCHEMA), ranks).isEmpty()


def test_common_ends_of_random_cuts():
    chooser = np.random.default_rng(4)
    for share in (0.02, 0.3, 0.9, 1.0):
        left, right = (np.flatnonzero(chooser.random(5000) < share) for _ in range(2))
        left, right = (np.append(np.where(chooser.random(len(x)) < 0.5, x // 50 * 50, x), 5000) for x in (left, right))
        left, right = np.unique(left), np.unique(right)
        a, b = token_alignment.common_ends(left, right)
        assert left[a].tolist() == right[b].tolist() == sorted({*left.tolist()} & {*right.tolist()})
    assert [x.tolist() for x in token_alignment.common_ends(np.array([], int), np.array([], int))] == [[], []]


def plain_alignment(values: list[str | None], folder: str) -> list[tuple]:
    """Groups and links of every text from the sets of all token ends."""
    left = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter = {c: b for b, c in enumerate(token_alignment.byte_letters())}
    out = []
    for text in values:
        coded = left.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(map(letter.get, t))) for i, t in zip(coded.ids, coded.tokens)]
        b = [(i, right.id_to_piece(i)) for i in right.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            out.append((0, 0, "", []))
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups, links, done = [], [], [0, 0]
        for end in sorted({*ends[0]} & {*ends[1]}):
            now = [side.index(end, start) + 1 for side, start in zip(ends, done)]
            groups.append("|".join(",".join(str(i) for i, _ in side[x:y]) for side, x, y in zip((a, b), done, now)))
            links.append((a[now[0] - 1][0], b[now[1] - 1][0]))
            done = now
        out.append((len(a), len(b), ";".join(groups), links))
    return out


@pytest.mark.parametrize("common_pairs", [token_alignment.COMMON_PAIRS, 40, 0])
def test_alignment_equals_the_plain_version(spark, folder, common_pairs):
    values = texts()
    expected = plain_alignment(values, folder)
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(values)], SCHEMA).withColumn("n_a", F.lit("clash"))
    aligned = token_alignment.align_tokens(docs, token_alignment.byte_level_ranks(f"{folder}/byte_bpe_50k.json"), model).cache()
    pairs = token_alignment.link_counts(aligned).cache()
    if common_pairs == 40:
        assert 0 < pairs.where(F.col("count") >= token_alignment.least_common(pairs, 40)).count() <= 40
    found = {r["doc_id"]: r for r in token_alignment.score_links(aligned, pairs, "doc_id", common_pairs).collect()}
    assert len(found) == len(values)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_alignment_of_an_empty_table(spark, folder):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), {b"a": 0}, file.read())
    assert token_alignment.score_links(aligned, token_alignment.link_counts(aligned), "doc_id").isEmpty()
