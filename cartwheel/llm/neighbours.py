"""Nearest neighbours by inner product from a forest of random-projection trees.

Each tree halves a sample of the vectors again and again along random directions; every vector then
falls into one leaf of each tree. A query walks all trees through one priority queue, nearest side
first, until it has visited its share of all leaves and enough vectors. Its candidates there are ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table
from cartwheel.sources.storage import stage_table

SAMPLE = 20_000
#: Vectors, and queries, that one task compares at once.
BLOCK = 8192


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: inner nodes by tree and place (children of i at 2i+1 and 2i+2), then the leaves."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        trees, inner = self.cuts.shape
        found = np.zeros((len(vectors), trees), np.int32)
        for tree in range(trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            found[:, tree] = tree * (inner + 1) + node - inner
        return found

    def nearest_leaves(self, query: np.ndarray, count: int, held: list[int], least: int) -> list[int]:
        """The ``count`` leaves, over all trees, that lie least far beyond a cut from the query.

        More, where those hold fewer than ``least`` vectors of any one tree; ``held``: how many each leaf holds.
        """
        trees, inner = self.cuts.shape
        seen = [0] * trees
        margins = (self.directions @ query - self.cuts).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(trees)], []
        while queue and (len(found) < count or max(seen) < least):
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(tree * (inner + 1) + node - inner)
                seen[tree] += held[found[-1]]
                continue
            margin = margins[tree][node]
            heapq.heappush(queue, (max(far, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(far, -margin), tree, 2 * node + 2))
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
    """A forest over sampled vectors; each cut is the median along the line between two random ones."""
    draw, inner = np.random.default_rng(seed), 2**depth - 1
    directions, cuts = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = members.pop(node)
            if len(rows) > 1:
                a, b = sample[draw.choice(rows, 2, replace=False)]
                directions[tree, node] = (b - a) / (np.linalg.norm(b - a) or 1)
            along = sample[rows] @ directions[tree, node]
            cuts[tree, node] = np.median(along) if len(rows) else 0
            members[2 * node + 1], members[2 * node + 2] = rows[along <= cuts[tree, node]], rows[along > cuts[tree, node]]
    return Forest(directions, cuts, depth)


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_of_block(forest_leaves: int, k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``k`` best candidates of each query among one block of vectors, scored exactly."""
    names, dimensions = ["query_id", "vec_id", "score"], -1
    found: list[np.ndarray] = []
    if len(vectors) and len(queries):
        ids, query_ids = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
        v, q = (np.asarray(t.column("vector").combine_chunks().flatten(), float).reshape(len(t), dimensions) for t in (vectors, queries))
        leaves = np.asarray(vectors.column("leaves").combine_chunks().flatten()).reshape(len(v), -1)
        visited = np.zeros((len(q), forest_leaves), bool)
        lists = queries.column("leaves").combine_chunks()
        visited[np.repeat(np.arange(len(q)), np.asarray(lists.value_lengths())), np.asarray(lists.flatten())] = True
        for some in np.array_split(np.arange(len(q)), -(-len(q) // 512)):
            score = np.full((len(some), len(v)), -np.inf)
            for tree in range(leaves.shape[1]):
                order = np.argsort(leaves[:, tree], kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(leaves[order, tree])) + 1):
                    here = np.flatnonzero(visited[some, leaves[rows[0], tree]])
                    score[np.ix_(here, rows)] = q[some[here]] @ v[rows].T
            score[query_ids[some][:, None] == ids] = -np.inf
            least = np.partition(score, -k, axis=1)[:, -k] if len(v) > k else np.full(len(some), -np.inf)
            row, column = np.nonzero((score >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (score > -np.inf) if len(v) > k else score > -np.inf)
            exact = np.concatenate([(q[some[row[i : i + 65536]]] * v[column[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[column], -exact, row))
            place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[place < k]
            found.append((query_ids[some[row[order]]], ids[column[order]], exact[order]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table([pa.array(x) for x in columns], names)


def nearest(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding", k: int = 20, trees: int = 3, depth: int = 6, visit: float = 0.5) -> DataFrame:
    """The ``k`` nearest found of each query row, by inner product: query_id, rank, vec_id, score.

    ``is_query`` tells queries by the column ``id``, the key. ``visit`` is the share of all leaves that a query visits; it sets recall against work. A query
    goes on until it has met ``k`` others, or all there are. Rows with a
    null key or an unusable vector take no part, nor do vectors of a length other than the most common.
    Of rows that share a key the one with the least vector counts. Equal scores go by the smaller key.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    rows = rows.where(F.size("vector") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    forest = grow(np.asarray(sample.flatten(), float).reshape(len(sample), -1), trees, depth)
    count = trees * 2**depth

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.asarray(batch.column("vector").flatten(), float).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(forest.leaves(v)), pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.asarray(batch.column("vector").flatten(), float).reshape(len(batch), -1)
            visits = [forest.nearest_leaves(x, int(np.ceil(visit * count)), held, k + 1) for x in v]  # one is the query itself
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"id long, vector {kind}, leaves array<int>"
    placed = stage_table(rows.select("id", "vector").mapInArrow(place, schema), "vectors")
    held = [0] * count
    for leaf, n in placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        held[leaf] = n
    asked = placed.where(is_query).drop("leaves").mapInArrow(walk, schema)
    total, queries = placed.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, slices = -(-total // BLOCK), max(1, -(-queries // BLOCK))

    def spread(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = placed.withColumn("block", spread(blocks, "block")).withColumn("slice", every(slices))
    right = asked.withColumn("slice", spread(slices, "slice")).withColumn("block", every(blocks))

    def compare(vectors_: pa.Table, queries_: pa.Table) -> pa.Table:
        return best_of_block(count, k, vectors_, queries_)

    best = left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (ids divisible by 20)."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
