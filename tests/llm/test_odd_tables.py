"""Operators on empty tables, very long texts, repeated rows and clashing column names, made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kitchenledger.llm import bpe, byte_bpe, language_id, repeated_text, secret_scan, sharding, toxicity, vector_topk

LABELLED = "doc_id long, text string, lang string, toxic int"


def letters_only() -> str:
    """A tokenizer file whose tokens are single letters."""
    letters = bpe.byte_letters()
    vocab = {token: i for i, token in enumerate([*letters, *(c + bpe.WORD_END for c in letters)])}
    return json.dumps({"model": {"vocab": vocab, "merges": []}, "added_tokens": []})


OPERATORS = {
    "repeated_text": lambda docs: repeated_text.without_spans(repeated_text.repeated_spans(docs.select("doc_id", "text"))),
    "language_id": lambda docs: language_id.identify_languages(docs, docs),
    "bpe": lambda docs: bpe.encode_documents(docs, letters_only()),
    "byte_bpe": lambda docs: byte_bpe.encode_bytes(docs, {bytes([b]): b for b in range(256)}),
    "sharding": lambda docs: sharding.assign_shards(docs, "doc_id", shards=3),
    "secret_scan": secret_scan.find_secrets,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.withColumn("text", F.substring("text", 1, 200))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], LABELLED)).collect() == []


def test_exact_search_in_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_topk.exact_top(table, table, top=3).collect() == []
