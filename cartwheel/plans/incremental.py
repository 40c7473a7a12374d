"""Incremental maintenance: merging new events into stored dimensions and facts.

Every merge writes its result to a new location and reads it back; nothing is written
over a table that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dimensions as D
from cartwheel.operators.facts import SALES_COLUMNS
from cartwheel.operators.history import scd2_versions
from cartwheel.plans.refresh import DailyWarehouse

VERSION_COLUMNS = ("product_id", "sku", "name", "brand", "category_name", "price", "valid_from", "valid_to", "is_current", "price_changed")


def product_history(items: DataFrame) -> DataFrame:
    """Full price history from staged item rows; a blank category name is NULL, as its id is."""
    v = D.product_versions(D.product_points(items))
    return v.withColumn("category_name", F.nullif(F.col("category_name"), F.lit("")))


def merge_product_versions(history: DataFrame, new_items: DataFrame) -> DataFrame:
    """Extend a stored price history with a later batch of item rows.

    Each SKU's open version seeds the batch's change detection: the batch's first
    point starts a new version only when its price differs, in which case the open
    version closes at that start minus 1 µs. Closed versions are kept as stored; new
    versions get key-derived ids unused by the stored history, as a full build would
    give them. The batch must be later in time than the history it extends (as a
    split by event date is).
    """
    closed = history.filter(~F.col("is_current"))
    open_ = history.filter(F.col("is_current"))
    seeds = open_.select(
        "sku",
        F.unix_micros("valid_from").alias("ts"),
        F.col("price").cast("decimal(18,6)").alias("price"),
        "name",
        "brand",
        "category_name",
        F.lit(True).alias("_seed"),
        F.col("product_id").alias("_seed_id"),
        F.col("price_changed").alias("_seed_changed"),
    )
    points = D.product_points(new_items).select(
        "sku", "ts", F.col("price").cast("decimal(18,6)").alias("price"), "name", "brand", "category_name",
        F.lit(False).alias("_seed"), F.lit(None).cast("long").alias("_seed_id"), F.lit(None).cast("boolean").alias("_seed_changed"),
    )
    v = scd2_versions(
        seeds.unionByName(points), "sku", "ts", "price",
        carry=("name", "brand", "category_name", "_seed", "_seed_id", "_seed_changed"),
    )
    v = v.select(
        "sku", "name", "brand", "category_name", F.col("price").cast("decimal(18,6)").alias("price"),
        F.timestamp_micros("valid_from_us").alias("valid_from"),
        F.timestamp_micros("valid_to_us").alias("valid_to"),
        "is_current",
        F.when(F.col("_seed"), F.col("_seed_changed")).otherwise(F.col("price_changed")).alias("price_changed"),
        "_seed", "_seed_id",
    )
    kept = v.filter(F.col("_seed")).withColumn("product_id", F.col("_seed_id"))
    cols = list(VERSION_COLUMNS)
    fresh = v.filter(~F.col("_seed")).withColumn("_from_us", F.unix_micros("valid_from"))
    fresh = D.fresh_ids(fresh.drop("_seed", "_seed_id"), history, ["sku", "_from_us"], "product_id")
    merged = closed.select(*cols).unionByName(kept.select(*cols)).unionByName(fresh.select(*cols))
    return merged.withColumn("category_name", F.nullif(F.col("category_name"), F.lit("")))


def merge_new_users(stored: DataFrame, staged_new: DataFrame) -> DataFrame:
    """Stored users unchanged plus users first seen in ``staged_new``, with unused ids."""
    return D.insert_if_absent(stored, D.dim_user(staged_new), ["user_key"], "user_id")


def merge_new_categories(stored: DataFrame, items_new: DataFrame) -> DataFrame:
    """Stored categories unchanged plus new category names (exact text), description NULL."""
    return D.insert_if_absent(stored, D.dim_category(items_new), ["name"], "category_id")


def upsert_pages(stored: DataFrame, staged_new: DataFrame) -> DataFrame:
    """Stored pages merged with newly built pages on url: new titles win unless NULL."""
    new = D.dim_page(staged_new).select("url", F.col("title").alias("page_title"))
    return D.upsert_coalesce(stored, new, key="url", value="page_title", id_col="page_id")


class IncrementalSales:
    """The sales fact alone, loaded in batches of whole days into a :class:`DailyWarehouse`.

    After each batch it equals a full build over the days delivered so far. A day delivered again replaces its own
    lines, lines of other days move to their product's current version, and a line keeps its ``sale_id``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.home = DailyWarehouse(spark, location, sales_only=True)
        self.location = self.home.location

    def load(self, flat_batch: DataFrame) -> DataFrame:
        """Load one batch of whole event dates; returns the stored fact."""
        self.home.deliver(flat_batch)
        return self.fact()

    def fact(self) -> DataFrame:
        """The stored fact as of the last load."""
        if not self.home.state.number:
            raise ValueError("nothing loaded yet")
        return self.home.by_day("fact_sales").select(*SALES_COLUMNS)
