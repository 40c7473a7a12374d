"""Nearest neighbours in tables with hardly more vectors than are asked for."""

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import neighbours


def test_small_tables_give_every_candidate(spark):
    draw = np.random.default_rng(4)
    for n in (2, 25):
        rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(n, 8)))]
        found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=20)
        queries = range(0, n, 20)
        assert {(r["query_id"], r["rank"]) for r in found.collect()} == {(q, i + 1) for q in queries for i in range(min(20, n - 1))}
