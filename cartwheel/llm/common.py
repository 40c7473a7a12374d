"""Helpers that the corpus operators share: table reading, column checks, byte blocks, label samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one numpy step handles at once, so temporaries stay small and in cache.
BLOCK_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """The row's fold from 0 to ``folds - 1``: CRC-32 of its id as text. A null id counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and the offsets of its rows (one more than rows); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, total: str | None = None) -> DataFrame:
    """About ``per_label`` rows of each label value (all, where fewer), chosen by a hash of ``key``.

    The sample serves to fit a classifier; its expected size is bounded whatever the input's size. The
    shares are broadcast: one short row for each label that the classifier tells apart. A column named
    ``total``, if given, tells how many rows the label has in all.
    """
    counts = [F.count("*").alias(total)] if total else []
    shares = rows.groupBy(label).agg(F.least(F.lit(1.0), F.lit(float(per_label)) / F.count("*")).alias("_share"), *counts)
    draw = (F.xxhash64(F.lit("sample"), F.col(key)) % 1_000_003 + 1_000_003) % 1_000_003 / F.lit(1_000_003.0)
    return rows.join(F.broadcast(shares), label).where(draw < F.col("_share")).drop("_share")


def with_texts(sample: DataFrame, texts: DataFrame, key: str, text: str) -> DataFrame:
    """The sampled rows with the texts that ``texts`` holds for them.

    The sample is of bounded size, so it is broadcast: no text is shuffled, and only sampled ones leave the scan.
    """
    return texts.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(sample), "key")


def extended(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` with the columns of the DDL string ``added`` behind its own."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])
