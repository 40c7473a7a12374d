"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products, found by table lookup. The components are scaled to integers and cut
into bit planes; eight components of one plane make a byte. For an anchor, the sums of all 256 subsets of eight
of its components are tabled once, so a candidate's score is a sum of looked-up subset sums, one for each of its
bytes, each plane shifted by its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.storage import stage_table

#: Rows of one block of candidates, and anchors of one slice; each pair of them is one group of work.
BLOCK = 1 << 14
#: Anchors and candidates that are scored at once, so that tables and sums stay in the processor's cache.
ANCHORS, CANDIDATES = 64, 2048


def packed(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of integers as bit planes: for each bit, highest (the sign) first, a byte for every eight components."""
    planes = (values[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").reshape(len(values), -1)


def unpacked(planes: np.ndarray, bits: int) -> np.ndarray:
    """The integers that ``packed`` made planes of, with zeros up to a multiple of eight components."""
    values = np.zeros((len(planes), planes.shape[1] // bits * 8), np.int64)
    for plane in range(bits):
        bit = np.unpackbits(planes.reshape(len(planes), bits, -1)[:, plane], axis=1, bitorder="little").astype(np.int64)
        values = 2 * values + (-bit if plane == 0 else bit)
    return values


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte: the sum of the components whose bits are set, of every anchor."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    table = np.zeros((groups.shape[0], 256, len(anchors)), np.int64)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + groups[:, bit, None]
    return table


def scores(anchors: np.ndarray, planes: np.ndarray, bits: int) -> np.ndarray:
    """Inner products of all anchors with all candidates, a row for each anchor."""
    found = np.empty((len(anchors), len(planes)), np.int64)
    for a in range(0, len(anchors), ANCHORS):
        table = subset_sums(anchors[a : a + ANCHORS])
        # a sum is at most the largest component times all that the table can add up to
        small = int(np.abs(table).max(initial=0)) * len(table) < 1 << max(31 - bits, 0)
        table = table.astype(np.int32) if small else table
        for c in range(0, len(planes), CANDIDATES):
            index = planes[c : c + CANDIDATES].reshape(-1, bits, len(table))
            total = np.zeros((len(index), table.shape[2]), table.dtype)
            for plane in range(bits):
                total += total
                for group in range(len(table)):
                    looked_up = table[group][index[:, plane, group]]
                    total = total - looked_up if plane == 0 else np.add(total, looked_up, out=total)
            found[a : a + ANCHORS, c : c + CANDIDATES] = total.T
    return found


def leading(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the first ``k`` entries of each row: highest score first, ties by smaller id."""
    order = np.lexsort((ids, -score, row))
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    return order[place < k]


def matrix(table: pa.Table) -> np.ndarray:
    """The bit planes of a table's rows as one array of bytes."""
    planes = table.column("planes").combine_chunks()
    planes = planes.chunk(0) if isinstance(planes, pa.ChunkedArray) else planes
    return np.array([np.frombuffer(x, np.uint8) for x in planes.to_pylist()])


def mine(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score nearly as high as the positive.

    Components count as ``floor(scale * x)``. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. Returned are, for each of them, the first ``negatives`` rows of other labels whose score is at
    most the positive's and at least ``least_percent`` percent of it: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Ties go by the smaller key.

    ``is_anchor`` tells anchors by the column ``id``, the key. Rows take no part when key, label, vector or a component is
    null, a component isn't finite, or the vector's length isn't the most common one. Of rows that share a key the
    one with the least label and vector counts. Results are exact while a hundred times each score fits into 64 bits.
    """
    empty = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & value.isNotNull() & finite)
    whole = F.transform(value, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")
    most = F.greatest(F.array_max("vector"), -1 - F.array_min("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(most).alias("most")).orderBy(F.desc("n"), "size").first()
    if sizes is None or sizes["size"] == 0:
        return empty
    bits = int(sizes["most"]).bit_length() + 1

    def pack(batches):
        for batch in batches:
            values = np.asarray(batch.column("vector").flatten(), np.int64).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([x.tobytes() for x in packed(values, bits)], pa.binary())], ["id", "label", "planes"])

    kind = rows.schema["label"].dataType.simpleString()
    rows = rows.where(F.size("vector") == sizes["size"]).mapInArrow(pack, f"id long, label {kind}, planes binary")
    rows = stage_table(rows, "bit_planes")
    anchors = rows.where(is_anchor)
    total, asked = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks, slices = -(-total // BLOCK), max(1, -(-asked // BLOCK))

    def spread(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def against_all(some: DataFrame, compare, schema: str) -> DataFrame:
        left = rows.withColumn("block", spread(blocks, "block")).withColumn("slice", every(slices))
        right = some.select(*(F.col(c).alias(c) for c in some.columns)).withColumn("slice", spread(slices, "slice")).withColumn("block", every(blocks))
        return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInArrow(compare, schema)

    def by_label(candidates: pa.Table, anchors_: pa.Table, same: bool):
        """Scores of a few anchors of one label at a time with all candidates of that label, or of all others."""
        if not len(candidates) or not len(anchors_):
            return
        values, planes = unpacked(matrix(anchors_), bits), matrix(candidates)
        labels, kinds = np.asarray(candidates.column("label")), np.asarray(anchors_.column("label"))
        ids = np.asarray(candidates.column("id"))
        for one in np.unique(kinds):
            of_label = np.flatnonzero((labels == one) == same)
            for some in np.split(np.flatnonzero(kinds == one), np.arange(ANCHORS, np.count_nonzero(kinds == one), ANCHORS)):
                yield some, ids[of_label], scores(values[some], planes[of_label], bits)

    def find_positives(candidates: pa.Table, anchors_: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for some, ids, score in by_label(candidates, anchors_, True):
            own = np.asarray(anchors_.column("id"))[some]
            others = own[:, None] != ids
            if len(ids) > positives + 1:  # the anchor itself may be one of the first
                others &= score >= np.partition(score, -positives - 1, axis=1)[:, [-positives - 1]]
            row, column = np.nonzero(others)
            first = leading(row, score[row, column], ids[column], positives)
            found.append((own[row[first]], ids[column[first]], score[row[first], column[first]]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(candidates: pa.Table, anchors_: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        wanted = anchors_.column("positives").to_pylist()
        for some, ids, score in by_label(candidates, anchors_, False):
            for place in range(positives):
                with_place = [i for i, anchor in enumerate(some) if len(wanted[anchor]) > place]
                if not with_place:
                    continue
                given = np.array([(p["positive_id"], p["positive_score"]) for p in (wanted[some[i]][place] for i in with_place)], np.int64)
                near, most_ = score[with_place], given[:, 1:]
                row, column = np.nonzero((100 * near >= least_percent * most_) & (near <= most_))
                first = leading(row, near[row, column], ids[column], negatives)
                row, column = row[first], column[first]
                anchor = np.asarray(anchors_.column("id"))[some[with_place]]
                found.append((anchor[row], given[row, 0], ids[column], given[row, 1], near[row, column]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    best = against_all(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = best.withColumn("place", place).where(F.col("place") <= positives)
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = against_all(anchors.join(chosen, "id"), find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(*empty.columns)
