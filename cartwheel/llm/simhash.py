"""SimHash fingerprints of documents and the groups of near copies they show.

Fingerprints that differ in few bits are linked by a self-join of a binary trie. To spread the join,
the 64 bits are cut into one block more than bits may differ: two near fingerprints agree on some
block, so each bucket of equal block values joins its own trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import extended, read_table, utf8
from cartwheel.llm.components import component_roots
from cartwheel.sources.storage import stage_table

#: Fingerprints in a bucket beyond which its remaining bits are cut into blocks again.
CROWDED = 50_000
#: Node pairs of the trie that are followed at once.
PAIRS_AT_ONCE = 1 << 19


def simhash(text: bytes, words_per_shingle: int, seed: int) -> int:
    """The 64-bit fingerprint of UTF-8 text; A-Z count as lower case, text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[:n].tolist()
    ends = (ends[min(words_per_shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(starts, ends)), np.uint64, n)
    set_ = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_ > n).tobytes(), "big")


def fingerprints(documents: DataFrame, *, key: str, text: str, words_per_shingle: int, seed: int) -> DataFrame:
    """``key`` and ``fp``, the fingerprint as a signed long, of every row."""
    rows = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column("_text"))
            found = np.array([simhash(raw[i:j].tobytes(), words_per_shingle, seed) for i, j in zip(at, at[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found.view(np.int64))], [key, "fp"])

    return rows.mapInArrow(run, extended(rows.drop("_text"), "fp long"))


def trie_pairs(values: np.ndarray, first: np.ndarray, last: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values that differ in at most ``most`` bits, within each range ``first`` to ``last``.

    ``values`` are distinct and sorted in each range, so a trie node is a range of them. Pairs of nodes go
    down together, one bit a level; a pair whose prefixes differ in too many bits is dropped.
    """
    stack = [(63, first, last, first, last, np.zeros(len(first), np.int8))]
    while stack:
        bit, a, a_end, b, b_end, error = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(bit, *(x[part] for x in (a, a_end, b, b_end, error))) for part in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any() or bit < 0:
            i, j = a[single], b[single]
            near = (np.bitwise_count(values[i] ^ values[j]) <= most) & (i != j)
            yield i[near], j[near]
            a, a_end, b, b_end, error = (x[~single] for x in (a, a_end, b, b_end, error))
        if bit < 0 or not len(a):
            continue
        ones = np.append(0, np.cumsum((values >> np.uint64(bit) & np.uint64(1)).astype(np.int64))) if len(values) < 8 * len(a) else None
        a_cut, b_cut = (_cut(values, ones, x, y, bit) for x, y in ((a, a_end), (b, b_end)))
        same = a == b
        parts = [(a, a_cut, b, b_cut, error), (a_cut, a_end, b_cut, b_end, error), (a, a_cut, b_cut, b_end, error + 1)]
        parts.append(tuple(x[~same] for x in (a_cut, a_end, b, b_cut, error + 1)))
        a, a_end, b, b_end, error = (np.concatenate(x) for x in zip(*parts))
        kept = (a < a_end) & (b < b_end) & (error <= most)
        kept &= ~((a == b) & (a_end - a == 1))
        if kept.any():
            stack.append((bit - 1, *(x[kept] for x in (a, a_end, b, b_end, error))))


def _cut(values: np.ndarray, ones: np.ndarray | None, first: np.ndarray, last: np.ndarray, bit: int) -> np.ndarray:
    """Where each sorted range's values turn from 0 to 1 in this bit."""
    if ones is not None:
        return last - (ones[last] - ones[first])
    low, high = first.copy(), last.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def least_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the least item that the pairs connect it with."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            differ = a != b
            if not differ.any():
                break
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def links(distinct: DataFrame, most: int) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints ``fp`` with a chain of at most ``most`` bits a step.

    Each bucket returns a link from a fingerprint to the least one it is connected with there, not all pairs.
    """
    def blocks(bits: list[int]) -> list[int]:
        return [sum(1 << int(b) for b in part) for part in np.array_split(bits, most + 1)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks = F.array(*(F.lit(signed(m)) for m in blocks([*range(63, -1, -1)])))
    rows = distinct.select("fp", F.explode(masks).alias("mask")).withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
    for _ in range(2):
        crowded = [(r["mask"], r["part"]) for r in rows.groupBy("mask", "part").count().where(F.col("count") > CROWDED).collect()]
        if not crowded:
            break
        finer = [
            (mask, part, signed(mask % (1 << 64) | more))
            for mask, part in crowded for more in blocks([b for b in range(63, -1, -1) if not mask >> b & 1])
        ]
        table = distinct.sparkSession.createDataFrame(finer, "mask long, part long, finer long")
        rows = stage_table(
            rows.join(F.broadcast(table), ["mask", "part"], "left").select("fp", F.coalesce("finer", "mask").alias("mask"))
            .withColumn("part", F.col("fp").bitwiseAND(F.col("mask"))), "buckets",
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column("mask").to_numpy(), b.column("part").to_numpy(), b.column("fp").to_numpy()) for b in batches]
        if not got:
            return
        mask, part, fp = (np.concatenate(x) for x in zip(*got))
        value = fp.view(np.uint64)
        order = np.lexsort((value, part, mask))
        mask, part, value = mask[order], part[order], value[order]
        first = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])))
        last = np.append(first[1:], len(value))
        several = last - first > 1
        root = least_linked(len(value), trie_pairs(value, first[several], last[several], most))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)), pa.array(value[root[linked]].view(np.int64))], ["u", "v"])

    return rows.repartition("mask", "part").mapInArrow(run, "u long, v long")


def near_duplicate_groups(documents: DataFrame, *, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3, most: int = 3, seed: int = 42) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents belong together when a chain of fingerprints links them whose neighbours differ in at most
    ``most`` bits; ``component_id`` is the least key among them. Null text and text without words have
    fingerprint zero and are linked like others. Null keys never name a group, unless it has no other.
    """
    prints = stage_table(fingerprints(documents, key=key, text=text, words_per_shingle=words_per_shingle, seed=seed), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min(key).alias("least"))
    roots = component_roots(links(distinct.select("fp"), most))
    nodes = distinct.join(roots.select(F.col("u").alias("fp"), F.col("v").alias("root")), "fp", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fp"))
    named = nodes.select("fp", "root").join(nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("root")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(named, "fp").select(key, hexadecimal.alias("fingerprint"), "component_id")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
