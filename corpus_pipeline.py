"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each stage takes the rows that the one before it kept, as (spark, docs, data_dir),
and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.bpe import encode_documents, tokenizer_text
from kitchenledger.llm.mixing import mix_sources
from kitchenledger.llm.near_duplicates import near_duplicates
from kitchenledger.llm.secret_scan import find_secrets, redact
from kitchenledger.llm.toxicity import labelled_documents, score_toxicity
from kitchenledger.sources.store import shared_root
from kitchenledger.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects; it learns from the table ``labels``.

    Documents without a text are scored like empty ones.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, labelled_documents(docs, labels)).where("predicted = 0").select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class, that with the smallest ``doc_id``; documents without a text all stay."""
    found = near_duplicates(docs.select("doc_id", "text")).where("text_id is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id"))
    kept = found.groupBy("class_text_id").agg(first.alias("kept")).select(F.col("kept.doc_id").alias("_id"), F.col("kept.text_id").alias("_text_id"))
    # ids may repeat, so a row is told by its id and its text
    rows = docs.where("text is not null").withColumn("_own", F.xxhash64("text"))
    chosen = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_text_id")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_own"]).select(*docs.columns).union(docs.where("text is null"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay and ``n_chars`` follows the new text."""
    rows = find_secrets(docs.select(F.struct("*").alias("row"), "text")).withColumn("text", redact(F.col("text"), F.col("spans")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in the order of the mix, so that reading the files in turn keeps the sources at their weights.

    Spark reads several files in no fixed order; ``file_position`` tells where each row stands.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    return mix_sources(rows).orderBy("slot", "place").select("row.*")


def file_position() -> Column:
    """Where a row stands in a Parquet table that Spark wrote in order: number of the task, of its file, and of the row."""
    name = F.col("_metadata.file_name")
    part, file = (F.regexp_extract(name, pattern, 1).try_cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    return F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its ``position`` in the files of ``docs``: sorted by it, they are in the order of the mix."""
    tokenizer = tokenizer_text(os.environ["TOKENIZER_DIR"])
    encoded = encode_documents(docs.select("doc_id", "text", file_position().alias("position")), tokenizer)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing each result in the shared folder of the session."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
