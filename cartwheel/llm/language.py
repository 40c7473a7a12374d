"""Language identification that treats a document as a mixture of languages.

Hashed byte 4-grams of labelled text give each language's n-gram likelihoods. A document is cut
into short segments; expectation-maximisation estimates which share of them each language wrote,
and a penalised likelihood picks how many languages the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import blocks, extended, fold, labelled_sample, read_table, utf8

UNKNOWN = "und"
BUCKETS = 1 << 16
SEGMENT = 48
MAX_LANGUAGES = 3

#: Bytes as the n-grams see them: ASCII letters in lower case, other ASCII as a space, the rest as is.
FOLDED = np.array(
    [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-likelihood of every n-gram bucket in each of them."""

    languages: list[str]
    log_p: np.ndarray


def gram_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of the 4-gram that starts at each byte; the last three wrap into spaces."""
    b = np.concatenate([FOLDED[text], np.full(3, 32, np.uint8)]).astype(np.uint32)
    gram = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (gram * np.uint32(2654435761)) >> np.uint32(16)


def fit(documents: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 3000) -> LanguageModel:
    """Learn n-gram likelihoods from about ``per_language`` labelled documents of each language.

    Rows without a language or text are skipped. With no labelled row the model knows no language.
    """
    known = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key"))
    sample = labelled_sample(known.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", "key", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            for i, name in enumerate(batch.column("lang").to_pylist()):
                seen = np.bincount(gram_buckets(raw[at[i] : at[i + 1]]), minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            hit = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(hit)), pa.array(hit.astype(np.int32)), pa.array(seen[hit].astype(np.int64))],
                ["lang", "bucket", "n"],
            )

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    seen = np.zeros((BUCKETS, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    seen[table.column("bucket").to_numpy(), [place[x] for x in names]] = table.column("n").to_numpy()
    log_p = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * BUCKETS))
    blank = int(gram_buckets(np.full(1, 32, np.uint8))[0])
    log_p -= log_p.max(axis=1, keepdims=True) if languages else 0
    log_p[blank] = 0
    return LanguageModel(languages, np.maximum(log_p, -8).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's language shares and log-likelihood, by expectation-maximisation.

    ``likelihood``: segments by languages; ``first``: each document's first segment;
    ``allowed``: documents by languages, which of them may take part.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    owner = np.repeat(np.arange(len(first)), sizes)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likelihood * share[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / sizes[:, None]
    total = np.log((likelihood * share[owner]).sum(axis=1))
    return share, np.add.reduceat(total, first)


def mixtures(model: LanguageModel, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of every language in each document of a block, and among the languages selected for it."""
    sizes = np.diff(at)
    per = -(-sizes // SEGMENT)
    first = np.cumsum(per) - per
    inner = np.arange(per.sum()) - np.repeat(first, per)
    starts = np.repeat(at[:-1], per) + inner * SEGMENT
    score = np.add.reduceat(model.log_p[gram_buckets(raw)], starts, axis=0).astype(np.float64)
    likelihood = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
    everyone = np.ones((len(sizes), len(model.languages)))
    share, _ = mixture(likelihood, first, everyone, 12)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(sizes), -np.inf), share
    for k in range(1, min(MAX_LANGUAGES, len(model.languages)) + 1):
        among, fit_ = mixture(likelihood, first, (rank < k).astype(float) + 1e-12, 6 if k > 1 else 1)
        fit_ = fit_ - (k - 1) * (3 + np.log(per))
        better = fit_ > best
        best, chosen = np.where(better, fit_, best), np.where(better[:, None], among, chosen)
    return share, chosen


def identify(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to every row of ``documents``.

    ``lang_pred`` is the language with the largest share, ``score`` its share when all languages
    compete, ``lang_shares`` the selected languages with their shares, largest first. Null text and
    text without any letter give ``und``, score 0 and no shares; so does a model without languages.
    Columns of these names in the input are replaced.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "lang_shares": pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))}
    kept = documents.drop(*added)
    letters = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column(text))
            texts = batch.column(text)
            names, scores, parts = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
            for i, j in blocks(at):
                piece = raw[at[i] : at[j]]
                alpha = np.append(0, np.cumsum(letters[piece]))
                has = np.diff(alpha[at[i : j + 1] - at[i]]) > 0
                for d in np.flatnonzero(~has & (np.diff(at[i : j + 1]) > 0)):
                    has[d] = any(map(str.isalpha, texts[i + int(d)].as_py()))
                rows = np.flatnonzero(has)
                if not len(rows) or not model.languages:
                    continue
                sizes = np.diff(at[i : j + 1])
                share, chosen = mixtures(model, piece[np.repeat(has, sizes)], np.append(0, np.cumsum(sizes[rows])))
                top = chosen.argmax(axis=1)
                scores[i + rows] = share[np.arange(len(rows)), top]
                for d, row in enumerate(rows):
                    names[i + row] = model.languages[top[d]]
                    order = np.argsort(-chosen[d], kind="stable")
                    parts[i + row] = [{"lang": model.languages[x], "share": float(chosen[d, x])} for x in order if chosen[d, x] >= 0.01]
            new = [pa.array(x, t) for x, t in zip((names, np.clip(scores, 0, 1), parts), added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    columns = "lang_pred string, score double, lang_shares array<struct<lang: string, share: double>>"
    return kept.mapInArrow(predict, extended(kept, columns))


def held_out(key: Column) -> Column:
    """True for the fifth of documents that no language model may learn from."""
    return fold(key, 5) == 0


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.drop("lang"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_shares"
    )
