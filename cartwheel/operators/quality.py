"""Data-quality checks and listings. Constraints are jobs that return their violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import normalize_order_id
from cartwheel.operators.dimensions import DEVICE_ATTRS
from cartwheel.plans.warehouse import Warehouse

EVENT_KEY = ("user_pseudo_id", "event_timestamp", "event_name")

# Repeated event keys up to this many are broadcast to pick out their rows.
MAX_BROADCAST_KEYS = 1_000_000


def table_counts(wh: Warehouse, flat_name: str = "shop_events_flat") -> DataFrame:
    """(table_name, rows, columns) for the flat table and the eight warehouse tables."""
    spark = wh.flat.sparkSession
    tables = {flat_name: wh.flat, **wh.tables()}
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "table_name string, rows long, columns int")


def duplicate_keys(df: DataFrame, keys: Sequence[str], check: str, where=None) -> DataFrame:
    """Key values held by two or more rows: (check, key_text, rows). Keys containing NULL never conflict."""
    rows = df if where is None else df.filter(where)
    rows = rows.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    return g.select(
        F.lit(check).alias("check"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
        F.col("rows").cast("long"),
    )


def duplicate_versions(products: DataFrame) -> DataFrame:
    """Product versions that share SKU and start, and SKUs with several current versions, from one scan."""
    whole = F.grouping("valid_from") == 0
    rows = F.when(whole, F.count(F.lit(1))).otherwise(F.count_if("is_current"))
    check = F.when(whole, "dim_product.sku_valid_from").otherwise("dim_product.current_sku")
    found = products.groupingSets([["sku", "valid_from"], ["sku"]], "sku", "valid_from").agg(check.alias("check"), rows.alias("rows"))
    keyed = F.col("sku").isNotNull() & ((F.col("check") == "dim_product.current_sku") | F.col("valid_from").isNotNull())
    return found.where(keyed & (F.col("rows") > 1)).select("check", F.concat_ws("|", "sku", F.col("valid_from").cast("string")).alias("key_text"), "rows")


def warehouse_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Uniqueness of the flat event key, dimension natural keys and product versions."""
    checks = [
        duplicate_keys(wh.flat, EVENT_KEY, "flat_event_key"),
        duplicate_keys(wh.dim_date, ["date_id"], "dim_date.date_id"),
        duplicate_keys(wh.dim_user, ["user_key"], "dim_user.user_key"),
        duplicate_keys(wh.dim_device, list(DEVICE_ATTRS), "dim_device.attributes"),
        duplicate_keys(wh.dim_category, ["name"], "dim_category.name"),
        duplicate_keys(wh.dim_page, ["url"], "dim_page.url"),
        duplicate_versions(wh.dim_product),
    ]
    return reduce(DataFrame.unionByName, checks)


# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("dim_product", "category_id", "dim_category", "category_id"),
    ("fact_sales", "device_id", "dim_device", "device_id"),
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "user_id", "dim_user", "user_id"),
    ("fact_events", "device_id", "dim_device", "device_id"),
    ("fact_events", "date_id", "dim_date", "date_id"),
    ("fact_events", "page_id", "dim_page", "page_id"),
    ("fact_events", "product_id", "dim_product", "product_id"),
    ("fact_events", "user_id", "dim_user", "user_id"),
)


def key_counts(child: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows hold each non-null value of each key column: (key, value, rows), from one scan of ``child``."""
    name = F.coalesce(*(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys)).alias("key")
    value = F.coalesce(*(F.col(k).cast("long") for k in keys)).alias("value")
    return child.groupingSets([[k] for k in keys], *keys).agg(name, value, F.count(F.lit(1)).alias("rows")).select("key", "value", "rows").where(F.col("value").isNotNull())


def orphan_keys(tables: dict[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Non-null foreign-key values without a parent row: (reference, value, rows).

    Each child table is read once for all its keys, and the distinct values of all references meet all
    parents in one join.
    """
    counts = []
    for child in dict.fromkeys(c for c, *_ in foreign_keys):
        parents = {key: f"{parent}.{parent_key}" for c, key, parent, parent_key in foreign_keys if c == child}
        parent = F.coalesce(*(F.when(F.col("key") == k, F.lit(p)) for k, p in parents.items()))
        found = key_counts(tables[child], list(parents))
        counts.append(found.select(F.concat(F.lit(f"{child}."), "key").alias("reference"), parent.alias("parent"), "value", "rows"))
    known = [
        tables[parent].select(F.lit(f"{parent}.{key}").alias("parent"), F.col(key).cast("long").alias("value"))
        for parent, key in dict.fromkeys((p, k) for _, _, p, k in foreign_keys)
    ]
    values, ids = reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, known)
    return values.join(ids, ["parent", "value"], "left_anti").select("reference", "value", "rows")


def warehouse_orphan_keys(wh: Warehouse) -> DataFrame:
    """All foreign-key values of the warehouse that point to no row."""
    return orphan_keys(wh.tables())


def required_fields(raw_columns: Sequence[str], wh: Warehouse) -> DataFrame:
    """Required input column present, and required warehouse fields filled: (check, violations)."""
    spark = wh.flat.sparkSession
    present = spark.range(1).select(
        F.lit("event_params_present").alias("check"),
        F.lit(0 if "event_params" in raw_columns else 1).cast("long").alias("violations"),
    )
    checks = [("dim_date", "date"), ("dim_user", "user_key"), ("dim_category", "name"), ("dim_product", "valid_from")]
    t = wh.tables()
    parts = [
        t[table].agg(F.count_if(F.col(col).isNull()).cast("long").alias("violations")).select(
            F.lit(f"{table}.{col}").alias("check"), "violations"
        )
        for table, col in checks
    ]
    return reduce(DataFrame.unionByName, [present, *parts])


def browse(wh: Warehouse, table: str, order_by: list | None = None) -> DataFrame:
    """Full listing of a warehouse table, optionally ordered (e.g. ``[F.col("title").desc_nulls_first()]``)."""
    df = wh.tables()[table] if table in wh.tables() else getattr(wh, table)
    return df.orderBy(*order_by) if order_by else df


def browse_pages(wh: Warehouse) -> DataFrame:
    """All page rows, by title descending with NULL titles first."""
    return wh.dim_page.select("page_id", "title", "url", "page_type", "section_id", "section_name").orderBy(
        F.col("title").desc_nulls_first(), "url"
    )


def browse_sale_links(wh: Warehouse) -> DataFrame:
    """Every event row with its linked sale and user, by user descending with NULL users first."""
    return wh.fact_events.select("event_id", "sale_id", "user_id", "event_type").orderBy(
        F.col("user_id").desc_nulls_first(), "event_id"
    )


def user_events(wh: Warehouse, user_key: str) -> DataFrame:
    """All event-fact rows of the user with ``user_key`` (none when unknown).

    The user's id is looked up first (one row), so the fact is read with a literal
    filter that the Parquet scan applies to its row groups.
    """
    found = wh.dim_user.filter(F.col("user_key") == F.lit(user_key)).select("user_id").first()
    if found is None:
        return wh.fact_events.limit(0)
    return wh.fact_events.filter(F.col("user_id") == F.lit(found[0]))


def busiest_user_key(wh: Warehouse) -> str | None:
    """The user_key with the most event-fact rows (ties to the smallest key)."""
    top = (
        wh.fact_events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .join(wh.dim_user.select("user_id", "user_key"), "user_id")
        .orderBy(F.col("n").desc(), "user_key")
        .select("user_key")
        .first()
    )
    return top[0] if top else None


def event_key_conflicts(raw: DataFrame) -> DataFrame:
    """Raw event keys held by several rows: rows, and distinct whole rows (1 means exact repeats).

    Keys are counted first on the key columns alone; only rows of repeated keys are
    then compared whole, so the full-row comparison runs on a small remainder. The
    repeated keys are broadcast when their count is within ``MAX_BROADCAST_KEYS``.
    """
    keyed = raw.filter(F.col("user_pseudo_id").isNotNull())
    repeated = keyed.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*EVENT_KEY)
    # repeated keys are few; within the bound they are broadcast so raw rows are not shuffled
    if repeated.count() <= MAX_BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    rows = keyed.join(repeated, list(EVENT_KEY), "left_semi")
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return variants.groupBy(*EVENT_KEY).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("variants"),
    )


def reconcile_order_revenue(flat: DataFrame, sales: DataFrame) -> DataFrame:
    """Each order's total in the sales fact against the revenue that its purchase events report.

    Orders that agree are listed too, with difference 0; a side without any amount counts as 0 there.
    Reported values are rounded to six decimals; those that are no finite number are left out.
    """
    money = "decimal(38,6)"
    revenue = F.col("ecommerce_purchase_revenue").cast("double")
    finite = F.when(~F.isnan(revenue) & (F.abs(revenue) < F.lit(float("inf"))), revenue)
    reported = (
        flat.where(F.col("event_name") == "purchase")
        .groupBy(normalize_order_id(F.col("transaction_id").cast("string")).alias("order_id"))
        .agg(F.count("*").alias("purchases"), F.sum(finite.try_cast(money)).cast(money).alias("reported_total"))
        .where(F.col("order_id").isNotNull())
    )
    sold = sales.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("amount").cast(money).alias("sales_total"))
    zero = F.lit(0).cast(money)
    return reported.join(sold, "order_id", "left").select(
        "order_id",
        "purchases",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "sales_total",
        "reported_total",
        (F.coalesce("sales_total", zero) - F.coalesce("reported_total", zero)).cast(money).alias("difference"),
    )
