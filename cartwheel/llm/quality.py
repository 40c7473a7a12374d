"""Quality scores from compressed sizes.

Text like the good examples compresses best with a zstandard dictionary built from good text, text
like the bad ones with a dictionary built from bad text. The difference of the two sizes over their
sum, calibrated on labelled text, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import extended, fold, labelled_sample, read_table, utf8, with_texts

DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: np.ndarray


class Sizes:
    """Compressed sizes under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))

    def of(self, texts: pa.Array) -> np.ndarray:
        """Length and both compressed sizes of each text; a long text goes piece by piece, all of it.

        Pieces keep the dictionaries in play: far into a long text a compressor would find all it needs in the text itself.
        """
        raw, at = utf8(texts)
        data, found = raw.tobytes(), np.zeros((len(texts), 3), np.int64)
        for row, (i, j) in enumerate(zip(at.tolist(), at[1:].tolist())):
            pieces = [data[k : min(k + PIECE_BYTES, j)] for k in range(i, j, PIECE_BYTES)]
            found[row] = j - i, *(sum(len(c.compress(x)) for x in pieces) for c in self.compressors)
        return found


def dictionary(texts: list[bytes]) -> bytes:
    """Dictionary content of bounded size: an equal share from the middle of each example."""
    share = max(64, DICTIONARY_BYTES // max(len(texts), 1))
    return b"\n".join(t[max(0, (len(t) - share) // 2) :][:share] for t in texts)[-DICTIONARY_BYTES:] or b" " * 8


def evidence(sizes: np.ndarray) -> np.ndarray:
    """What the calibration sees of each text, from its length and its two compressed sizes.

    The normalised size difference, how far the text compresses at all (endless repeats leave both
    dictionaries little to do) and its length (a short text shows little), with squares and products.
    """
    length, good, bad = sizes.T.astype(float)
    total = np.maximum(good + bad, 1)
    x = np.stack([10 * (good - bad) / total, np.log((total + 8) / (2 * length + 8)), np.log1p(length) / 5], axis=1)
    return np.concatenate([np.ones((len(x), 1)), x, np.abs(x[:, :1]), x**2, x[:, [0, 0, 1]] * x[:, [1, 2, 2]], x[:, 1:2] ** 3], axis=1)


def calibrated(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty; each row counts as often as ``counts`` says.

    Each step uses the largest curvature that the loss can have, so the loss never rises.
    """
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    counted = x.T * counts
    step = np.linalg.inv(counted @ x / 4 + ridge)
    for _ in range(1000):
        w = w + step @ (counted @ (y - 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))) - ridge @ w)
    return w


def fit(labelled: DataFrame, texts: DataFrame | None = None, *, text: str = "text", label: str = "label", key: str = "doc_id", examples: int = 400, calibration: int = 4000) -> QualityModel:
    """Build dictionaries from about ``examples`` texts of each label (1 good, 0 bad) and calibrate on other labelled texts.

    The texts stand in ``texts`` under the same key, or in ``labelled`` itself. Examples are drawn by key and label alone.
    Calibration uses about ``calibration`` texts of each label, weighted so that the labels keep the ratio they
    have among all rows: scores don't depend on how many rows there are. Without rows of both labels every score is one half.
    """
    texts = labelled if texts is None else texts
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(key).alias("key")).where("label IN (0, 1)").distinct()
    building = F.xxhash64(F.lit("dictionary"), "key") % 3 == 0
    part = F.substring("text", 1 + F.greatest(F.lit(0), F.length("text") - 2048).cast("int") / 2, F.lit(2048))
    shown = with_texts(labelled_sample(rows.where(building), "label", "key", examples), texts, key, text)
    shown = shown.select("label", part.alias("text"), "key").orderBy("key", "text").collect()
    good, bad = (dictionary([r["text"].encode() for r in shown if r["label"] == value and r["text"]]) for value in (1, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(good, bad)
        for batch in batches:
            columns = [pa.array(x) for x in sizes.of(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("total"), *columns], ["label", "total", "length", "good", "bad"])

    rest = with_texts(labelled_sample(rows.where(~building), "label", "key", calibration, "total"), texts, key, text)
    table = rest.select("text", "label", "total").mapInArrow(measure, "label int, total long, length long, good long, bad long").toPandas()
    x, y = evidence(table[["length", "good", "bad"]].to_numpy()), table["label"].to_numpy().astype(float)
    counts = (table["total"] / table.groupby("label")["total"].transform("size")).to_numpy(float)
    return QualityModel(good, bad, calibrated(x, y, counts / counts.mean()) if len(set(y)) == 2 else np.zeros(x.shape[1]))


def score(documents: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier good) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null text counts as empty; an empty text gets the score that the calibration gives to no evidence.
    Columns of these names in the input are replaced.
    """
    kept = documents.drop("score", "predicted")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(model.good, model.bad)
        for batch in batches:
            p = 1 / (1 + np.exp(-np.clip(evidence(sizes.of(batch.column(text))) @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(predict, extended(kept, "score double, predicted int"))


def held_out(key: Column) -> Column:
    """True for the quarter of documents whose labels no quality model may learn from."""
    return fold(key, 4) == 2


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; labels of a quarter of the documents are held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(labels.where(~held_out(F.col("doc_id"))), documents)
    return score(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
