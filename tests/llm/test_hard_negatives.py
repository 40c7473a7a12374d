"""Hard negatives against every inner product, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string, id int"


def mined(rows, scale, anchor):
    """The result by definition, over (id, vector, label)."""
    whole = {i: (label, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, label in rows}
    found = []
    for a in filter(anchor, whole):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:5]:
            near = [i for i in order if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize(("size", "spread", "scale"), [(64, 0.5, 256), (7, 2.0, 4), (3, 4e5, 256)])
def test_negatives_equal_brute_force(spark, monkeypatch, size, spread, scale):
    """Few large values give many ties; small blocks make rows meet in many groups."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    draw = random.Random(size)
    rows = [(i, [draw.gauss(0.2, 1) * spread for _ in range(size)], draw.choice((0, 0, 0, 1, 2))) for i in range(0, 480, 2)]
    rows += [(i, rows[i % 7][1], i % 3) for i in range(1, 60, 2)]
    nothing = [(900, None, 1), (901, [None] * size, 1), (902, [math.nan] * size, 1), (903, [math.inf] * size, 2), (904, [1.0] * size, None), (None, [1.0] * size, 1), (905, [9.0], 0)]
    table = spark.createDataFrame([(*r, "mine", 7) for r in [*rows, *nothing, rows[3]]], SCHEMA).repartition(4)
    got = hard_negatives.mine(table, F.col("id") % 12 == 0, scale=scale).collect()
    want = mined(rows, scale, lambda i: i % 12 == 0)
    assert want and sorted(map(tuple, got)) == want


def test_tables_without_usable_rows_give_nothing(spark):
    for rows in ([], [(1, None, 1, "", 1)], [(0, [1.0], 1, "", 1)], [(0, [], 1, "", 1), (1, [], 1, "", 1)]):
        assert hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).count() == 0


def test_bit_planes_hold_all_values():
    values = np.array([[-5, 3, 0, 7, -8, 1, 2, 6, -1]])
    assert hard_negatives.unpacked(hard_negatives.packed(values, 4), 4)[0].tolist() == [*values[0], *[0] * 7]
