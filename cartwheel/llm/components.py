"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.storage import stage_table


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node around them: the larger neighbours, or the smaller ones and the node itself."""
    if larger:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = around.join(least, "u")
    if larger:
        linked = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return linked.where("u > v").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The least node of its component (``v``) for every node (``u``) that is not it.

    ``edges`` has columns u and v of one orderable type. Alternates linking larger and smaller
    neighbours to the least node in reach until nothing changes; every step is stored, so a lost
    executor costs one step. No node's neighbours are ever gathered in one place.
    """
    ordered = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, before = stage_table(ordered, "edges"), None
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return now
        before = state
        now = stage_table(_stars(_stars(now, larger=True), larger=False), "edges")
