"""Toxicity scores from a convolutional text classifier over hashed words."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructType

from kitchenledger.llm.samples import sampled
from kitchenledger.llm.steps import saved
from kitchenledger.llm.words import text_slices, word_hashes
from kitchenledger.sources.tables import table_path

#: Rows per label up to which one task learns from all of them; with more, it makes the start that many tasks go on from.
START_ROWS = 5000
#: Tasks that learn side by side at most, each from its own part of the texts; each sends one model to the driver.
LEARNERS = 16
#: Batches that a task learns from at least; fewer texts are gone through more often.
STEPS = 600
#: One text in so many is left out of the learning and sets the thresholds.
CHECKED = 5
BUCKETS = 1 << 15
SIZE, FILTERS, WIDTHS = 12, 12, (1, 2, 3)
GAP = max(WIDTHS) - 1
#: Texts that are learned from at once.
BATCH = 64
#: A word also counts by its first bytes, so that inflected and compound words share what their stem has taught.
STEM_BYTES = 5
#: Words in fewer of the learned texts say nothing, so that no text is learned by heart.
KNOWN_FROM = 4
#: Toxic texts of a language from which its own threshold counts more than the one over all languages.
OWN_FROM = 30

#: Languages told apart at most, and the commonest words and stems by which the learned texts are grouped into them.
LANGUAGES, COMMON = 8, 512


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of their stems, each text followed by ``GAP`` rows of zeros, and where each text begins."""
    words, stems, begins = word_hashes(texts, STEM_BYTES)
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    out = np.zeros((len(words) + GAP * (len(begins) - 1), 2), np.int64)
    hashes = np.stack([words, stems], axis=1)
    out[np.arange(len(words)) + GAP * rows] = 1 + (hashes % np.uint64(BUCKETS)).astype(np.int64)
    return out, begins + GAP * np.arange(len(begins))


def language_votes(texts: list[np.ndarray]) -> np.ndarray:
    """How strongly each bucket speaks for each language, learned from ``texts`` without being told their languages.

    Texts of one language share its common words, so texts are grouped by those
    (k-means on the angle between them).  A bucket's votes are the log ratios of its
    rate in each group to its rate in all texts.  Groups that stay empty get no votes.
    """
    unique = [np.unique(t[t > 0]) for t in texts]
    rows, ids = np.repeat(np.arange(len(texts)), [len(u) for u in unique]), np.concatenate(unique)
    spread = np.bincount(ids, minlength=BUCKETS + 1)
    common = np.argsort(-spread, kind="stable")[:COMMON]
    column = np.full(BUCKETS + 1, -1)
    column[common] = np.arange(COMMON)
    known = column[ids] >= 0
    points = np.zeros((len(texts), COMMON), np.float32)
    points[rows[known], column[ids[known]]] = 1
    points /= np.maximum(np.sqrt(points.sum(axis=1, keepdims=True)), 1)
    centres = points.mean(axis=0, keepdims=True)
    for _ in range(LANGUAGES - 1):  # grow one group at a time out of the texts that fit worst
        close = (points @ centres.T).max(axis=1) / np.maximum(np.sqrt((centres**2).sum(axis=1)).max(), 1e-9)
        worst = np.argsort(close, kind="stable")[: max(1, len(texts) // 50)]
        centres = np.concatenate([centres, points[worst].mean(axis=0, keepdims=True)])
    for _ in range(20):
        centres /= np.maximum(np.sqrt((centres**2).sum(axis=1, keepdims=True)), 1e-9)
        group = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[group == g].sum(axis=0) for g in range(LANGUAGES)])
    return votes_from(np.stack([np.bincount(ids[group[rows] == g], minlength=BUCKETS + 1) for g in range(LANGUAGES)], axis=1))


def votes_from(counts: np.ndarray) -> np.ndarray:
    """Votes of every bucket from the number of texts of each language that hold it."""
    spread = counts.sum(axis=1)
    rates = (spread + 1) / (spread.sum() + BUCKETS)
    votes = np.log((counts + rates[:, None] * 100) / (counts.sum(axis=0) + 100) / rates[:, None])
    votes[0] = 0
    return votes.astype(np.float32)


def split_words(texts: pa.Array) -> list[np.ndarray]:
    """The rows of ``buckets`` for each text on its own."""
    parts = []
    for start, end in text_slices(texts):
        ids, begins = buckets(texts[start:end])
        parts += np.split(ids, begins[1:-1])
    return parts


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all ``texts`` in one array, and where each text begins."""
    return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


@dataclass
class ToxicityModel:
    words: np.ndarray  # buckets x size, for words and stems; the first row stands for the gap between texts
    filters: list[np.ndarray]  # per width: width x size x filters
    shifts: np.ndarray  # widths * filters
    output: np.ndarray  # widths * filters, then one constant
    votes: np.ndarray  # buckets x languages
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(LANGUAGES))

    def prepare(self) -> list[list[np.ndarray]]:
        """What each bucket adds to each filter at each of its positions."""
        return [[(self.words @ f).astype(np.float32) for f in filters] for filters in self.filters]

    def logits(self, tables: list[list[np.ndarray]], ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log odds of every text before thresholds, over all of its words."""
        padded = np.concatenate([ids, np.zeros((GAP, 2), np.int64)])
        gap = ids[:, 0] == 0
        pooled = []
        for positions in tables:
            sums = np.zeros((len(ids), FILTERS), np.float32)
            for offset, table in enumerate(positions):
                for kind in (0, 1):
                    sums += table[padded[offset : offset + len(ids), kind]]
            sums[gap] = -np.inf  # a gap isn't the start of a passage
            pooled.append(np.maximum.reduceat(sums, begins[:-1], axis=0))
        peaks = np.maximum(np.concatenate(pooled, axis=1) + self.shifts, 0)
        return peaks @ self.output[:-1] + self.output[-1]

    def languages(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The language that the words and stems of each text speak for together."""
        return np.add.reduceat(self.votes[ids[:, 0]] + self.votes[ids[:, 1]], begins[:-1], axis=0).argmax(axis=1)


class Learner:
    """Adam on the mean log loss; buckets that are ``rare`` stay without meaning."""

    def __init__(self, weights: list[np.ndarray], rare: np.ndarray):
        self.weights, self._rare, self._step = weights, rare, 0
        self._first, self._second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        weights[0][rare] = 0

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
        self._step += 1
        pace = rate * np.sqrt(1 - 0.99**self._step) / (1 - 0.9**self._step)
        for w, g, a, b in zip(self.weights, _gradients(self.weights, texts, toxic), self._first, self._second, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= pace * a / (np.sqrt(b) + 1e-7)
        self.weights[0][self._rare] = 0


def rare_buckets(texts_with: np.ndarray) -> np.ndarray:
    rare = texts_with < KNOWN_FROM
    rare[0] = True
    return rare


def fit(texts: list[str], toxic: np.ndarray, stands_for: np.ndarray, steps: int = STEPS, rate: float = 0.01, batch: int = BATCH) -> ToxicityModel:
    """Train on ``texts`` held in memory; see :func:`fit_words`."""
    return fit_words(split_words(pa.array(texts, pa.string())), toxic, stands_for, steps, rate, batch)


def fit_words(
    parts: list[np.ndarray], toxic: np.ndarray, stands_for: np.ndarray, steps: int = STEPS, rate: float = 0.01, batch: int = BATCH
) -> ToxicityModel:
    """Train on four fifths of the texts by Adam, then set thresholds per language on the rest.

    Small samples are gone through more often, so that about ``steps`` batches are
    learned from in any case.  ``stands_for`` weighs the texts when thresholds are set, as the sample may hold
    a larger part of one label.
    """
    random = np.random.default_rng(7)
    order = random.permutation(len(parts))
    checked, learned = order[: len(order) // CHECKED], order[len(order) // CHECKED :]
    shape = len(WIDTHS) * FILTERS
    weights = [
        random.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32),
        *[random.normal(0, 0.4 / np.sqrt(w), (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(shape, np.float32),
        np.concatenate([random.normal(0, 0.2, shape), [-1.0]]).astype(np.float32),
    ]
    texts_with = np.bincount(np.concatenate([np.unique(parts[i]) for i in learned]), minlength=BUCKETS + 1)
    learner = Learner(weights, rare_buckets(texts_with))
    epochs = -(-steps * batch // max(len(learned), batch))
    for epoch in range(epochs):
        learned = random.permutation(learned)
        for chosen in np.array_split(learned, max(1, len(learned) // batch)):
            learner.learn([parts[i] for i in chosen], toxic[chosen], rate * (1 - epoch / epochs))
    model = ToxicityModel(weights[0], weights[1:-2], weights[-2], weights[-1], language_votes(parts))
    if len(checked):
        ids, begins = joined([parts[i] for i in checked])
        gains = np.where(toxic[checked] > 0, stands_for[checked], -stands_for[checked])
        model.thresholds = thresholds(model.logits(model.prepare(), ids, begins), model.languages(ids, begins), gains, toxic[checked])
    return model


def _gradients(weights: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss; only the words at each filter's peak get a share."""
    words, filters, shifts, output = weights[0], weights[1:-2], weights[-2], weights[-1]
    ids = np.concatenate([*texts, np.zeros((GAP, 2), np.int64)])
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    seen = words[ids[:, 0]] + words[ids[:, 1]]
    peaks, places = [], []
    for filter_ in filters:
        n = len(ids) - GAP
        sums = sum(seen[j : j + n] @ filter_[j] for j in range(len(filter_)))
        at = np.stack([a + sums[a : max(b - GAP, a + 1)].argmax(axis=0) for a, b in zip(begins, begins[1:])])
        places.append(at)
        peaks.append(np.take_along_axis(sums, at, axis=0))
    raw = np.concatenate(peaks, axis=1) + shifts
    active = np.maximum(raw, 0)
    chance = 1 / (1 + np.exp(-np.clip(active @ output[:-1] + output[-1], -30, 30)))
    error = ((chance - toxic) / len(texts)).astype(np.float32)
    back = error[:, None] * output[:-1] * (raw > 0)
    changes = [np.zeros_like(words)]
    for number, filter_ in enumerate(filters):
        own, at = back[:, number * FILTERS : (number + 1) * FILTERS], places[number]
        change = np.empty_like(filter_)
        for j in range(len(filter_)):
            change[j] = np.einsum("tf,tfs->sf", own, seen[at + j])
            np.add.at(changes[0], ids[at + j], (own[:, :, None] * filter_[j].T)[:, :, None])
        changes.append(change)
    return [*changes, back.sum(axis=0), np.concatenate([error @ active, [error.sum()]])]


def thresholds(logits: np.ndarray, language: np.ndarray, gains: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per language the log odds with the fewest mistakes on the checked texts.

    ``gains`` says how many mistakes fewer there are if the texts of a row count as toxic, ``toxic`` how many of them are.
    Thresholds are pulled towards that over all languages, the more so the fewer toxic texts a language has.
    """

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(-logits[chosen])
        values, gain = logits[chosen][order], np.cumsum(gains[chosen][order])
        at = int(gain.argmax())
        if gain[at] <= 0:
            return float(values[0]) + 1
        return float(values[at] + values[min(at + 1, len(values) - 1)]) / 2

    overall = best(np.ones(len(toxic), bool))
    found = np.full(LANGUAGES, overall)
    for number in range(LANGUAGES):
        own = language == number
        known = toxic[own].sum()
        if known:
            found[number] = (known * best(own) + OWN_FROM * overall) / (known + OWN_FROM)
    return found


def hashed_words(labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``toxic`` and the packed buckets of the words of every labelled text, stored to be gone through several times."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                words = [ids.astype("<u2").tobytes() for ids in split_words(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.array(words, pa.binary())], ["doc_id", "toxic", "words"])

    rows = labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    schema = StructType([rows.schema["doc_id"]]).add("toxic", IntegerType()).add("words", BinaryType())
    return saved(rows.mapInArrow(pack, schema))


def unpacked(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w, "<u2").reshape(-1, 2).astype(np.int64) for w in words.to_pylist()]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Words and labels of some thousand texts at a time."""
    for batch in batches:
        for start, end in text_slices(batch["words"]):
            part = batch.slice(start, end - start)
            yield unpacked(part["words"]), part["toxic"].to_numpy().astype(np.float32)


def started(sample: DataFrame) -> ToxicityModel:
    """The classifier fitted to a bounded ``sample`` inside one task, so that its texts never reach the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks()
        words = [w for chunk in rows["words"].chunks for w in unpacked(chunk)]
        model = fit_words(words, rows["toxic"].to_numpy().astype(np.float32), rows["stands_for"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    rows = sample.repartition(1).sortWithinPartitions("doc_id", "words").select("words", "toxic", "stands_for")
    # with more partitions than one, the others are empty
    held = rows.mapInArrow(lambda batches: learn(chain([first], batches)) if (first := next(batches, None)) else iter(()), "model binary")
    return pickle.loads(held.first()["model"])


def texts_by_language(rows: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How many texts of each language hold each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BUCKETS + 1, LANGUAGES), np.int64)
        for texts, _ in blocks(batches):
            for text, language in zip(texts, model.languages(*joined(texts)), strict=True):
                counts[np.unique(text[text > 0]), language] += 1
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    total = np.zeros((BUCKETS + 1, LANGUAGES), np.int64)
    for found in rows.coalesce(LEARNERS).mapInArrow(count, "counts binary").toLocalIterator():
        total += np.frombuffer(found["counts"], np.int64).reshape(total.shape)
    return total


def taught(rows: DataFrame, weights: list[np.ndarray], rare: np.ndarray, learners: int, rate: float) -> list[np.ndarray]:
    """Weights after all of ``rows`` were learned from once: the mean of tasks that go on from ``weights``, each with its own part."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, random, seen = Learner([w.copy() for w in weights], rare), np.random.default_rng(7), 0
        for texts, toxic in blocks(batches):
            for chosen in np.array_split(random.permutation(len(texts)), max(1, len(texts) // BATCH)):
                learner.learn([texts[i] for i in chosen], toxic[chosen], rate / np.sqrt(1 + seen / (STEPS * BATCH)))
                seen += len(chosen)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learner.weights)]), pa.array([seen])], ["weights", "seen"])

    total, texts = [np.zeros(w.shape) for w in weights], 0
    for found in rows.coalesce(learners).mapInArrow(learn, "weights binary, seen long").collect():
        texts += found["seen"]
        for whole, own in zip(total, pickle.loads(found["weights"]), strict=True):
            whole += own * float(found["seen"])
    return [(w / texts).astype(np.float32) for w in total]


def checked_odds(rows: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Texts and toxic texts of ``rows`` per language and log odds, to a hundredth."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.prepare()
        for texts, toxic in blocks(batches):
            ids, begins = joined(texts)
            columns = [model.languages(ids, begins), np.round(model.logits(tables, ids, begins).astype(float), 2), toxic.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["language", "logit", "toxic"])

    odds = rows.mapInArrow(judge, "language long, logit double, toxic long")
    return odds.groupBy("language", "logit").agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).toPandas()


def trained(labelled: DataFrame, start_rows: int = START_ROWS) -> ToxicityModel | None:
    """The classifier learned from all ``labelled`` texts; None with one label only.

    With more than ``start_rows`` texts of a label, a model of a sample is only the start: all
    texts then count for the words and languages, four fifths of them are learned from by
    many tasks, and the rest set the thresholds.
    """
    rows = hashed_words(labelled)
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    if max(counts.values()) <= start_rows:
        return started(rows.withColumn("stands_for", F.lit(1.0)))
    checked = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("checked")), F.lit(CHECKED)) == 0, F.lit(False))
    learned = rows.where(~checked)
    model = started(sampled(learned, "toxic", "doc_id", start_rows))
    by_language = texts_by_language(rows, model)
    model.votes = votes_from(by_language)
    weights, rare = [model.words, *model.filters, model.shifts, model.output], rare_buckets(by_language.sum(axis=1))
    enough, texts = STEPS * BATCH, sum(counts.values())
    rounds = -(-enough // texts)
    for number in range(rounds):
        weights = taught(learned, weights, rare, min(LEARNERS, max(1, texts // enough)), 0.005 * (1 - number / rounds))
    model.words, model.filters, model.shifts, model.output = weights[0], weights[1:-2], weights[-2], weights[-1]
    odds = checked_odds(rows.where(checked), model).sort_values(["logit", "language"])
    if len(odds):
        texts, toxic = odds["texts"].to_numpy(), odds["toxic"].to_numpy()
        model.thresholds = thresholds(odds["logit"].to_numpy(), odds["language"].to_numpy(), 2 * toxic - texts, toxic)
    return model


def score_toxicity(docs: DataFrame, labelled: DataFrame, start_rows: int = START_ROWS) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row of ``docs``, from its whole ``text``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1, NULLs left out);
    all its rows are learned from, see :func:`trained`.  A text's language,
    told from its own words, decides which log odds count as a score of
    0.5.  NULL texts are scored like empty ones.  With no toxic or no clean row to
    learn from, every score is 0.  Other columns pass through unchanged; those
    named ``score`` or ``predicted`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    model = trained(labelled, start_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = model.prepare() if model else None
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                odds = np.full(len(part), -np.inf)
                if model:
                    ids, begins = buckets(part["text"])
                    odds = model.logits(tables, ids, begins) - model.thresholds[model.languages(ids, begins)]
                chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700))) * (odds > -np.inf)
                columns = [*part.columns, pa.array(chance, pa.float64()), pa.array(chance >= 0.5).cast(pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "score", "predicted"])

    schema = StructType([*docs.schema.fields]).add("score", DoubleType()).add("predicted", IntegerType())
    return docs.mapInArrow(score, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and ``toxic`` labels of all labelled documents.

    A merge join, as it brings the texts in the order of their ids however large the tables are;
    what is learned depends on that order.
    """
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where("toxic in (0, 1)").hint("merge"), "doc_id")


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the fifth of documents marked as held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_toxicity(docs, labelled_documents(docs, labels.where(~held_out))).select("doc_id", held_out.alias("held_out"), "score", "predicted")
