"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's feature is its naive Bayes log-count ratio between toxic and clean labelled text;
a logistic regression weighs the features that the labels support best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import blocks, extended, fold, labelled_sample, read_table, utf8, with_texts
from cartwheel.llm.language import FOLDED
from cartwheel.sources.storage import stage_table

LENGTHS = (4, 5, 6)
FEATURES = 4096
SLOTS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen n-grams, sorted, with their weights (regression weight times log-count ratio), and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def characters(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character of UTF-8 text as one integer (its bytes in a row, ASCII letters folded), and where each row starts."""
    first = raw & 0xC0 != 0x80
    code, start = FOLDED[raw[first]].astype(np.uint32), np.flatnonzero(first)
    more = np.append(~first, [False] * 3)
    long = np.flatnonzero(more[start + 1])
    for i in range(1, 4):
        long = long[more[start[long] + i]]
        code[long] = code[long] << np.uint32(8) | raw[start[long] + i]
    return code, np.append(0, np.cumsum(first))[at]


def grams(text: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` characters that start at each character; the end is padded with spaces."""
    c = np.concatenate([text, np.full(n - 1, 32, np.uint32)]).astype(np.uint64)
    packed = np.full(len(text), n, np.uint64)
    for i in range(n):
        packed = packed * np.uint64(0xD1342543DE82EF95) + c[i : i + len(text)]
    return packed


def slots(packed: np.ndarray) -> np.ndarray:
    """The hash slot of each n-gram."""
    return (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


class Finder:
    """Finds chosen n-grams in text: a bitmap of their slots first, an exact comparison after."""

    def __init__(self, chosen: np.ndarray) -> None:
        self.chosen = chosen
        self.bitmap = np.zeros(1 << SLOTS, bool)
        self.bitmap[slots(chosen)] = True

    def find(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and indices of the chosen n-grams in them, each pair once."""
        pairs = []
        text, at = characters(raw, at)
        for n in LENGTHS:
            packed = grams(text, n)
            where = np.flatnonzero(self.bitmap[slots(packed)])
            near = np.minimum(np.searchsorted(self.chosen, packed[where]), max(len(self.chosen) - 1, 0))
            same = self.chosen[near] == packed[where] if len(self.chosen) else np.zeros(0, bool)
            row = np.searchsorted(at, where[same], side="right") - 1
            pairs.append(row * len(self.chosen) + near[same])
        found = np.unique(np.concatenate(pairs))
        return np.divmod(found, max(len(self.chosen), 1))


def fit(labelled: DataFrame, texts: DataFrame | None = None, *, text: str = "text", label: str = "label", key: str = "doc_id", per_label: int = 6000) -> ToxicityModel:
    """Learn from about ``per_label`` rows of each label (1 toxic, 0 clean); rows with other labels are skipped.

    The texts stand in ``texts`` under the same key, or in ``labelled`` itself. Rows are drawn by key and label
    alone; the texts drawn are stored once and read from there.
    Without rows of both labels the model scores every text by the share of toxic rows alone.
    """
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(key).alias("key")).where("label IN (0, 1)").distinct()
    drawn = with_texts(labelled_sample(rows, "label", "key", per_label), labelled if texts is None else texts, key, text)
    sample = stage_table(drawn.select("text", "label"), "toxicity_examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            label = np.asarray(batch.column("label"))
            for i, j in blocks(at, 8 << 20):
                text, start = characters(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                for value in (0, 1):
                    rows_ = [text[start[d - i] : start[d - i + 1]] for d in range(i, j) if label[d] == value]
                    once = [np.unique(np.concatenate([grams(row, n) for n in LENGTHS])) for row in rows_]
                    if once:
                        gram, n = np.unique(np.concatenate(once), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), pa.array(n * value), pa.array(n * (1 - value))], ["gram", "toxic", "clean"])

    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    p, q = F.col("toxic") / toxic, F.col("clean") / clean
    both = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    table = (
        sample.mapInArrow(count, "gram long, toxic long, clean long")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean >= 3")
        .withColumn("support", F.abs(p - q) / F.sqrt(both * (1.0001 - both)))
        .orderBy(F.desc("support"), "gram").limit(FEATURES).toArrow()
    )
    chosen = table.column("gram").to_numpy().astype(np.uint64)
    order = np.argsort(chosen)
    chosen = chosen[order]
    ratio = np.log((table.column("toxic").to_numpy()[order] + 0.5) / (toxic + 1)) - np.log((table.column("clean").to_numpy()[order] + 0.5) / (clean + 1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(chosen)
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            found = [np.zeros(0, np.int32)] * len(batch)
            for i, j in blocks(at):
                row, index = finder.find(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                found[i:j] = np.split(index.astype(np.int32), np.searchsorted(row, np.arange(1, j - i)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    hits = sample.mapInArrow(features, "label int, found array<int>").toArrow()
    found = hits.column("found").combine_chunks()
    sizes_ = np.asarray(found.value_lengths())
    row, index = np.repeat(np.arange(len(found)), sizes_), np.asarray(found.flatten())
    weights, bias = regression(row, index, ratio, np.asarray(hits.column("label")), prior)
    return ToxicityModel(chosen, weights * ratio, bias)


def regression(row: np.ndarray, index: np.ndarray, scale: np.ndarray, label: np.ndarray, prior: float, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled presence features with a ridge penalty, by Adam's gradient steps.

    Both labels weigh the same, so a score of one half is the point of equal evidence.
    """
    value = scale[index]
    balance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    w, b = np.full(len(scale), 0.01), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        z = np.bincount(row, value * w[index], minlength=len(label)) + b
        error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - label) * balance
        slope = np.append(np.bincount(index, error[row] * value, minlength=len(w)) + 1e-4 * w, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-10)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def score(documents: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null text counts as empty, and both get the score of a text without any chosen n-gram.
    Columns of these names in the input are replaced.
    """
    kept = documents.drop("score", "predicted")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(model.grams)
        for batch in batches:
            raw, at = utf8(batch.column(text))
            z = np.full(len(batch), model.bias)
            for i, j in blocks(at):
                row, index = finder.find(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                z[i:j] += np.bincount(row, model.weights[index], minlength=j - i)
            p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(predict, extended(kept, "score double, predicted int"))


def held_out(key: Column) -> Column:
    """True for the fifth of documents whose labels no toxicity model may learn from."""
    return fold(key, 5) == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; labels of a fifth of the documents are held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(labels.where(~held_out(F.col("doc_id"))), documents)
    return score(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
