"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import json

import corpus_pipeline
from kitchenledger.llm import bpe, mixing
from tests.llm.test_odd_tables import letters_only

SCHEMA = "doc_id long, source string, text string"


def test_tokens_can_be_sorted_into_the_order_of_the_mix(spark, tmp_path, monkeypatch):
    letters = bpe.byte_letters()
    vocab = {token: i for i, token in enumerate([*letters, *(c + bpe.WORD_END for c in letters)])}
    (tmp_path / "word_bpe_49k.json").write_text(json.dumps({"model": {"vocab": vocab, "merges": []}, "added_tokens": []}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], "word " * (i % 7)) for i in range(600)], SCHEMA)
    mixed = mixing.mix_sources(docs).orderBy("slot", "place").collect()
    corpus_pipeline.mix(spark, docs, "").write.option("maxRecordsPerFile", 50).parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r["doc_id"] for r in tokens.orderBy("position").collect()] == [r["doc_id"] for r in mixed]


def test_secrets_are_redacted_and_all_documents_stay(spark):
    # a made-up password
    docs = spark.createDataFrame([(1, "s", "password = abcdefghijkl123 end"), (2, "s", "plain"), (3, None, None)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert len(found) == 3 and found[2] == "plain" and "abcdefghijkl123" not in found[1]


def test_encoding_chooses_words_from_all_documents(spark, tmp_path, monkeypatch):
    # made-up words, one in each of more texts than a sample would hold
    words = ["".join("abcdefghij"[int(digit)] for digit in f"{i:05d}") for i in range(30_000)]
    spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    compiled = []
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "tokenizer_text", lambda folder: letters_only())
    compile_lexicon = bpe.compile_lexicon
    monkeypatch.setattr(bpe, "compile_lexicon", lambda chosen: compiled.append(set(chosen)) or compile_lexicon(chosen))
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert compiled == [{word.encode() for word in words}]
