"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame; it is stored before the
next one reads it. All but the last return documents with their original columns.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import language, packing, personal_data, repeats, simhash
from cartwheel.llm.common import read_table
from cartwheel.sources.storage import stage_table


def with_row(documents: DataFrame) -> DataFrame:
    """Id, text and the whole row as one column, so that no other column can clash with an operator's own."""
    return documents.select("doc_id", "text", F.struct("*").alias("whole_row"))


def rows_of(found: DataFrame, documents: DataFrame, text: Column | None = None) -> DataFrame:
    """The rows that ``with_row`` packed; with a new text, if one is given, and its length in ``n_chars``."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col("whole_row").getField(c)).alias(c) for c in documents.columns))


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null text and text without letters.

    Languages are learned from the documents that name theirs; where none does, all text with letters stays.
    """
    model = language.fit(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(with_row(documents), model)
    return rows_of(known.where(F.col("lang_pred") != language.UNKNOWN), documents)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id from each group of near copies.

    Rows without an id come last in a group. Rows that share an id are told apart by their text; of rows
    equal in both one stays.
    """
    identity = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("mark"))
    rows = with_row(documents).withColumn("identity", identity)
    groups = simhash.near_duplicate_groups(rows, key="identity")
    first = groups.where("identity = component_id").select("identity.id", "identity.mark")
    kept = rows.select("whole_row", "identity.id", "identity.mark").join(first, ["id", "mark"], "left_semi")
    copy = F.row_number().over(Window.partitionBy("id", "mark").orderBy("id"))
    return rows_of(kept.withColumn("copy", copy).where("copy = 1"), documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus; a character that a cut splits goes too."""
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("whole_row")
    cut = repeats.without_repeats(documents.select("doc_id", "text", others))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    broken = (F.col("n_removed") > 0) & ~F.contains(F.col("text"), F.lit("�"))
    text = F.when(F.col("text").isNull(), None).when(broken, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    return rows_of(cut, documents, text)


def redact_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    found = personal_data.personal_spans(with_row(documents), carried=["whole_row"])
    return rows_of(found, documents, personal_data.redacted(F.col("whole_row.text"), F.col("spans")))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents; a row a piece with its token ids and place in a sequence of 4096 tokens."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return packing.pack(documents, tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    rows = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        rows = stage_table(stage(spark, rows, folder), name)
    return STAGES[-1][1](spark, rows, folder)
