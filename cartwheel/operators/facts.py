"""Fact loads: sales lines and event-item rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import (
    IdResolver,
    join_current_version,
    join_version_at,
    link_exact_sale,
    link_next_purchase,
    purchase_candidates,
    sale_skus,
    with_date_id,
)

SALES_COLUMNS = ("sale_id", "device_id", "date_id", "product_id", "user_id", "order_id", "quantity", "amount", "is_successful", "discount")
EVENT_COLUMNS = ("event_id", "sale_id", "device_id", "date_id", "page_id", "product_id", "user_id", "event_type", "quantity")


def sales_lines(
    items: DataFrame,
    dims: dict[str, DataFrame],
    *,
    null_safe_devices: bool = False,
    keep: tuple[str, ...] = (),
    resolver: IdResolver | None = None,
) -> DataFrame:
    """Sales lines (without ``sale_id``): one per item of a purchase that carries an order id.

    Quantity is rounded half away from zero; amount is the item revenue, else the unit
    price (not price times quantity); every line is successful with no discount.
    Device, user and current product version are looked up; misses give NULL.
    ``keep`` names item-row columns carried through to the output.
    """
    ids = resolver or IdResolver(dims)
    rows = items.filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
    rows = ids.device(rows, null_safe=null_safe_devices)
    rows = ids.user(with_date_id(rows))
    rows = join_current_version(rows, dims["dim_product"])
    return rows.select(
        "device_id",
        "date_id",
        "product_id",
        "user_id",
        F.col("transaction_id").alias("order_id"),
        F.round(F.col("quantity"), 0).cast("long").alias("quantity"),
        F.coalesce(F.col("item_revenue"), F.col("price")).cast("decimal(18,6)").alias("amount"),
        F.lit(True).alias("is_successful"),
        F.lit(0).cast("decimal(18,6)").alias("discount"),
        *keep,
    )


def event_rows(
    items: DataFrame,
    dims: dict[str, DataFrame],
    sales: DataFrame,
    resolver: IdResolver | None = None,
    *,
    purchases: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Event-fact rows (without ``event_id``): one per item row, or one per exactly matching sales line.

    The sale is the line with the row's (order id, SKU) when there is one, else the
    earliest purchase of the same user and SKU within seven days that has a line.
    Only rows carrying an order id can match exactly, so only they meet the sales
    lines; the rest go straight to the forward link, which is the one shuffle of all
    item rows. ``purchases`` are the item rows that may be linked to, where ``items`` holds only
    some days. ``keep`` names columns of the item key carried through to the output.
    """
    lines = sale_skus(sales, dims["dim_product"])
    cols = ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "transaction_id", "platform", "page_location", "device", "item_id")
    rows = items.select(*cols)
    with_order = rows.filter(F.col("transaction_id").isNotNull())
    matched = link_exact_sale(with_order, lines).filter(F.col("exact_sale_id").isNotNull())
    keys = lines.select(F.col("order_id").alias("transaction_id"), F.col("sku").alias("item_id")).distinct()
    unmatched = rows.filter(F.col("transaction_id").isNull()).unionByName(with_order.join(keys, ["transaction_id", "item_id"], "left_anti"))
    linked = link_next_purchase(unmatched, purchase_candidates(items if purchases is None else purchases, lines))
    rows = matched.select(*cols, F.col("exact_sale_id").alias("sale_id")).unionByName(
        linked.select(*cols, F.col("link_sale_id").alias("sale_id"))
    )
    ids = resolver or IdResolver(dims)
    rows = ids.page(ids.user(with_date_id(ids.device(rows))))
    last = items.agg(F.max("event_timestamp")).first()[0] or 0
    rows = join_version_at(rows, dims["dim_product"], until=last)
    return rows.select(
        "sale_id",
        "device_id",
        "date_id",
        "page_id",
        "product_id",
        "user_id",
        F.col("event_name").alias("event_type"),
        F.lit(1).cast("long").alias("quantity"),
        *keep,
    )


def next_purchase_links(items: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every item row with its forward seven-day link to a purchase that has a sales line."""
    lines = sale_skus(sales, products)
    probes = items.select("user_pseudo_id", "item_id", "event_name", "event_timestamp", "pos")
    linked = link_next_purchase(probes, purchase_candidates(items, lines))
    return linked.select(
        "user_pseudo_id", "item_id", "event_name", "event_timestamp", "pos",
        "purchase_timestamp", F.col("link_sale_id").alias("sale_id"),
    )
