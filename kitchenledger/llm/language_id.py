"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.samples import labelled_sample
from kitchenledger.llm.words import joined_bytes, text_slices
from kitchenledger.sources.tables import table_path

ORDERS = (2, 3, 4)
BUCKETS_LOG2 = 15
#: Labelled texts per language that the classifiers learn from.
SAMPLE_ROWS = 1500
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)  # digits and punctuation count as blanks
_LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams of the lower-case texts for each order, and where each text begins."""
    data, begins = joined_bytes(pc.utf8_lower(texts), gap=max(ORDERS))
    values = np.concatenate([_LETTERS[data], np.full(max(ORDERS), 32, np.uint32)])
    grams, found = values[: len(data)], []
    for order in range(2, max(ORDERS) + 1):
        grams = grams * np.uint32(0x01000193) + values[order - 1 : order - 1 + len(data)]
        if order in ORDERS:
            found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS_LOG2))
    return found, begins


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class: every split for few classes, well separated random splits for many."""
    if classes <= 2:
        return np.array([[1.0], [-1.0]])[: max(classes, 1)]
    if classes <= 5:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where((splits[None, :] >> np.arange(classes)[:, None]) & 1, 1.0, -1.0)
    random, bits = np.random.default_rng(0), 10 + 5 * int(np.ceil(np.log2(classes)))
    tries = [np.where(random.random((classes, bits)) < 0.5, 1.0, -1.0) for _ in range(200)]
    tries = [t for t in tries if (np.abs(t.sum(axis=0)) < classes).all()] or tries
    return max(tries, key=lambda t: -(t @ t.T - np.diag([np.inf] * classes)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    trust: np.ndarray  # how often each bit is right on each language, adding up to 1 per language
    weights: np.ndarray  # buckets x bits

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean vote of all n-grams of each text for each bit."""
        grams, begins = ngrams(texts)
        total = sum(np.add.reduceat(self.weights[g], begins[:-1], axis=0) for g in grams)
        return total / (np.diff(begins)[:, None] * len(ORDERS))

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword, its share of the votes and whether the runner-up comes close."""
        loss = (self.trust * np.exp(-np.clip(margins[:, None, :] * self.code, -4, 4))).sum(axis=2)
        shares = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        return best, shares.max(axis=1), np.sort(shares, axis=1)[:, -2:-1].sum(axis=1) > 0.5 * shares.max(axis=1)


def fit(sample: pd.DataFrame) -> LanguageModel:
    """Learn one binary classifier per bit from the ``text`` and ``lang`` columns of ``sample``."""
    languages = sorted(sample["lang"].unique())
    code = codewords(len(languages))
    rates = np.ones((len(languages), 1 << BUCKETS_LOG2))
    slices = []
    for row, language in enumerate(languages):
        texts = pa.array(sample.loc[sample["lang"] == language, "text"], pa.string())
        for start, end in text_slices(texts):
            slices.append((row, texts[start:end]))
            for grams in ngrams(texts[start:end])[0]:
                rates[row] += np.bincount(grams, minlength=rates.shape[1])
    rates /= rates.sum(axis=1, keepdims=True)
    plus, minus = np.maximum(code, 0).T, np.maximum(-code, 0).T
    ratio = np.log((plus @ rates + 1e-9) / (plus.sum(axis=1, keepdims=True) + 1e-9)) - np.log(
        (minus @ rates + 1e-9) / (minus.sum(axis=1, keepdims=True) + 1e-9)
    )
    model = LanguageModel(languages, code, np.full(code.shape, 1 / code.shape[1]), ratio.T.astype(np.float32))
    margins = [(row, model.margins(texts)) for row, texts in slices]
    if margins:
        scale = np.abs(np.concatenate([m for _, m in margins])).mean(axis=0) + 1e-9
        model.weights = (model.weights / scale).astype(np.float32)
        for row in range(len(languages)):
            own = np.concatenate([m for r, m in margins if r == row])
            model.trust[row] = (own * code[row] > 0).mean(axis=0) + 0.01
        model.trust /= model.trust.sum(axis=1, keepdims=True)
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every whole text of ``docs``.

    Languages are those of ``labelled`` (``doc_id``, ``text``, ``lang``), of which
    about ``sample_rows`` texts per language are learned from.  ``score`` is the
    winner's share of the decoded votes; ``ambiguous`` tells that the runner-up has
    more than half as much.  Texts that are NULL, empty or without a letter get
    'und' and score 0, and so do all texts if there is nothing to learn from.
    """
    sample = labelled_sample(labelled.where("text is not null").select("doc_id", "text", "lang"), "lang", "doc_id", sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(fit(sample) if len(sample) else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                spoken = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
                names = np.full(len(spoken), UNKNOWN, object)
                score, close = np.zeros(len(spoken)), np.zeros(len(spoken), bool)
                if model and spoken.any():
                    best, share, near = model.decode(model.margins(part["text"]))
                    names[spoken] = np.array(model.languages, object)[best][spoken]
                    score[spoken], close[spoken] = share[spoken], near[spoken]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(close)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the quarter of documents marked as held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
