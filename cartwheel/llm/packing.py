"""Packs tokenized documents into training sequences of a fixed length.

Best-fit decreasing: the longest piece first, each into the open sequence with the least room that
still holds it, found with a segment tree over remaining capacities. Pieces of equal length are
alike, so the plan is made once for the counts of lengths (at most one row a length, however large
the corpus) and every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.common import extended, read_table
from cartwheel.llm.merges import PairMerger
from cartwheel.sources.storage import stage_table

CAPACITY = 4096
END = 1
#: Encoded words that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED = 500_000
#: Documents that are encoded together.
TOGETHER = 1000
#: Separators that str.split() cuts at but the tokenizer keeps as text.
KEPT_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: visible ones for themselves, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Words:
    """Encodes texts word by word and remembers the words met so far.

    The tokenizer drops white space and never joins what stands on both sides of it, so a text's ids
    are those of its words in a row. Plain words, letters with punctuation behind, are merged
    together in bulk; all others go through the tokenizer itself.
    """

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)["model"]
        vocabulary, characters = model["vocab"], byte_characters()
        parts = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        pairs = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in parts}
        if sorted(pairs.values()) != list(pairs.values()):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        suffix = model["end_of_word_suffix"]
        self.merger = PairMerger(pairs, *(np.array([vocabulary[c + end] for c in characters]) for end in ("", suffix)))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [[text] if any(c in text for c in KEPT_SEPARATORS) else text.split() for text in texts]
        new = list(set().union(*split) - self.known.keys())
        letters = [w.rstrip(punctuation) for w in new]
        lower = [x.lower() for x in letters]
        plain = [x.isalpha() and len(x) == len(y) and "Σ" not in y and is_normalized("NFC", x) for x, y in zip(lower, letters)]
        parts = {p for ok, w, x, y in zip(plain, new, letters, lower) if ok for p in (y, w[len(x) :])}
        ids = dict(zip(parts, self.merger.merge(p.encode() for p in parts)))
        for ok, w, x, y in zip(plain, new, letters, lower):
            self.known[w] = ids[y] + ids[w[len(x) :]] if ok else np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def words(content: str) -> Words:
    """The word table of a tokenizer file's content, kept for a worker's later tasks."""
    return Words(content)


class Capacities:
    """Segment tree over remaining capacities: which have open sequences."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        """Count ``n`` more runs of sequences with this much room."""
        node = room + self.leaves
        while node:
            self.open[node] += n
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that an open sequence has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of every length go, as rows (length, first rank, pieces a sequence, first sequence, offset).

    From ``first rank`` on, pieces of that length fill consecutive sequences with so many pieces each,
    starting at ``offset``. The result is that of placing single pieces, longest first, by best fit.
    """
    tree, runs, plan, made = Capacities(capacity), {}, [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n:
            runs.setdefault(room, []).append((first, n))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            else:
                first, n = runs[room].pop()
                tree.add(room, -1)
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, each, first, capacity - room))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                plan.append((length, rank, each, first + full, capacity - room))
                leave(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(room, first + full, n - full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pieces(documents: DataFrame, tokenizer: str, *, key: str, text: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Tokenized pieces of every document: at most ``capacity`` ids each, only longer documents are cut.

    ``part`` and ``place`` number the pieces of equal length: the task that made the piece, and its place there.
    """
    columns = "piece int, start long, length long, ids_crc32 long, part int, place long" + ", token_ids binary" * keep_ids
    rows = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = words(tokenizer), END.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, len(b), TOGETHER)):
            found, source = [], []
            for row, ids in enumerate(table.encode([x or "" for x in batch.column("_text").to_pylist()])):
                ids += end
                for n, i in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[i : i + 4 * capacity]
                    length = len(cut) // 4
                    found.append((n, i // 4, length, zlib.crc32(cut), part, seen[length]) + ((cut,) if keep_ids else ()))
                    source.append(row)
                    seen[length] += 1
            schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())] + [("token_ids", pa.binary())] * keep_ids)
            keys = batch.column(key).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * len(schema), schema.types))], [key, *schema.names])

    return rows.mapInArrow(run, extended(rows.drop("_text"), columns))


def pack(documents: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer``: content of the tokenizer file. Every document ends with the id 1; null text counts as empty.
    Returns a row a piece: ``key``, piece, start, length, ids_crc32, sequence_id, offset and, if asked for,
    token_ids (little-endian unsigned 32-bit integers). Rows with equal or null keys are packed one by one.
    """
    made = stage_table(pieces(documents, tokenizer, key=key, text=text, capacity=capacity, keep_ids=keep_ids), "pieces")
    counts = made.groupBy("part", "length").agg(F.count("*").alias("n"))
    plan = best_fit_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = made.join(ranks, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    ranked = ranked.select(key, "piece", "start", "length", "ids_crc32", "rank", *["token_ids"] * keep_ids)
    steps = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = plan[np.searchsorted(steps, (length << 48) + rank, side="right") - 1].T
            nth = rank - first
            at = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *at], [*batch.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, extended(ranked, "sequence_id long, offset long")).drop("rank")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in packed sequences of 4096 tokens.

    ``tokenizers``: the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return pack(read_table(spark, folder, "documents"), tokenizer, keep_ids=False)
