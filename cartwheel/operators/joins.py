"""Lookups from item rows to the stored dimensions, and the links from events to sales.

All lookups keep every row: a miss gives NULL. User, device and page ids are derived
from the rows' own natural keys when the dimensions are keyed by hash, so the largest
fact is not shuffled to find them. Product versions are found by joining the product
dimension, which Spark broadcasts or shuffles by its size. Join keys that are NULL on many rows (most item rows carry no order id) are spread
so they never gather in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import date_id
from cartwheel.functions.keys import key_hash, spread_null
from cartwheel.functions.text import canonical_url
from cartwheel.operators.dimensions import DEVICE_ATTRS, device_columns
from cartwheel.operators.history import DAY_MICROS, floor_div

WEEK_MICROS = 7 * DAY_MICROS


@dataclass
class IdResolver:
    """Attaches user, device and page ids to item rows.

    With ``remaps`` (dimensions keyed by :func:`cartwheel.functions.keys.key_hash`)
    ids are computed from the rows' own natural keys, so no join is needed; the rare
    re-keyed clashes come from small broadcast tables. Without ``remaps`` ids are
    looked up by joining the stored dimensions.
    """

    dims: dict[str, DataFrame]
    remaps: dict[str, DataFrame | None] | None = None

    def user(self, rows: DataFrame) -> DataFrame:
        if self.remaps is None:
            return lookup_user(rows, self.dims["dim_user"])
        key = F.col("user_pseudo_id")
        return _derive(rows, "user_id", [key], self.remaps.get("dim_user"), key.isNotNull())

    def device(self, rows: DataFrame, *, null_safe: bool = False) -> DataFrame:
        if self.remaps is None:
            return lookup_device(rows, self.dims["dim_device"], null_safe=null_safe)
        keys = device_columns(rows)
        valid = F.lit(True) if null_safe else reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
        return _derive(rows, "device_id", keys, self.remaps.get("dim_device"), valid)

    def page(self, rows: DataFrame) -> DataFrame:
        if self.remaps is None:
            return lookup_page(rows, self.dims["dim_page"])
        url = canonical_url(F.col("page_location"))
        return _derive(rows, "page_id", [url], self.remaps.get("dim_page"), F.col("page_location").isNotNull())


def _derive(rows: DataFrame, name: str, keys: list[Column], remap: DataFrame | None, valid: Column) -> DataFrame:
    """Id from the natural key; rows whose key was re-keyed take the id from ``remap``."""
    h = key_hash(*keys)
    if remap is None:
        return rows.withColumn(name, F.when(valid, h))
    kcols = [f"_rk{i}" for i in range(len(keys))]
    keyed = rows.select("*", *[k.alias(c) for k, c in zip(keys, kcols)])
    r = remap.toDF(*[f"_mk{i}" for i in range(len(keys))], "_remapped")
    cond = reduce(lambda a, b: a & b, [keyed[c].eqNullSafe(r[f"_mk{i}"]) for i, c in enumerate(kcols)])
    joined = keyed.join(F.broadcast(r), cond, "left")  # remap size is bounded when the dimension is built
    out = joined.withColumn(name, F.when(valid, F.coalesce(F.col("_remapped"), h)))
    return out.drop(*kcols, *[f"_mk{i}" for i in range(len(keys))], "_remapped")


def lookup_dimensions(rows: DataFrame, dims: dict[str, DataFrame], *, null_safe: bool = False) -> DataFrame:
    """Attach device, date, user and page ids to item rows by joining the stored dimensions."""
    ids = IdResolver(dims)
    return ids.page(ids.user(with_date_id(ids.device(rows, null_safe=null_safe))))


def lookup_device(rows: DataFrame, devices: DataFrame, *, null_safe: bool = False) -> DataFrame:
    """Attach ``device_id`` by the eight normalized device attributes.

    With plain equality (the default) any NULL attribute misses the device; with
    ``null_safe=True`` NULL matches NULL, so every row finds its device.
    """
    dev = devices.select("device_id", *[F.col(a).alias(f"_d_{a}") for a in DEVICE_ATTRS])
    keyed = rows.select("*", *[c.alias(f"_r_{a}") for a, c in zip(DEVICE_ATTRS, device_columns(rows))])
    if null_safe:
        cond = reduce(lambda x, y: x & y, [F.col(f"_r_{a}").eqNullSafe(F.col(f"_d_{a}")) for a in DEVICE_ATTRS])
    else:
        cond = reduce(lambda x, y: x & y, [F.col(f"_r_{a}") == F.col(f"_d_{a}") for a in DEVICE_ATTRS])
    out = keyed.join(dev, cond, "left")
    return out.drop(*[f"_r_{a}" for a in DEVICE_ATTRS], *[f"_d_{a}" for a in DEVICE_ATTRS])


def lookup_user(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Attach ``user_id`` by ``user_key = user_pseudo_id`` (exact text)."""
    u = users.select(F.col("user_key").alias("_user_key"), "user_id")
    keyed = rows.withColumn("_user_join", spread_null(F.col("user_pseudo_id"), F.col("event_timestamp")))
    return keyed.join(u, keyed["_user_join"] == u["_user_key"], "left").drop("_user_key", "_user_join")


def lookup_page(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach ``page_id`` by canonical page URL."""
    p = pages.select(F.col("url").alias("_url"), "page_id")
    keyed = rows.withColumn("_row_url", spread_null(canonical_url(F.col("page_location")), F.col("event_timestamp")))
    return keyed.join(p, keyed["_row_url"] == p["_url"], "left").drop("_row_url", "_url")


def with_date_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_id", date_id(F.col("event_date")))


def join_current_version(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the SKU's current product version as ``product_id``."""
    cur = products.filter("is_current").select(F.col("sku").alias("_sku"), "product_id")
    return rows.join(cur, rows["item_id"] == cur["_sku"], "left").drop("_sku")


# Length of the time spans that events and product versions meet in.
SPAN_MICROS = 30 * DAY_MICROS


def join_version_at(rows: DataFrame, products: DataFrame, until: int | None = None) -> DataFrame:
    """Attach the version valid at event time: valid_from <= t <= valid_to, open end when NULL.

    Time is cut into spans of 30 days, and a version is listed in each span it is valid in, so an event meets only
    versions of its own span however long the product's history is. ``until`` is the time of the last event, for
    callers that know it without computing ``rows``.
    """
    if until is None:
        until = rows.agg(F.max("event_timestamp")).first()[0] or 0
    start, end = F.unix_micros("valid_from"), F.least(F.unix_micros("valid_to"), F.lit(until))
    spans = F.sequence(floor_div(F.col("_from"), SPAN_MICROS), floor_div(F.col("_to"), SPAN_MICROS))
    ver = products.select(F.col("sku").alias("_sku"), "product_id", start.alias("_from"), end.alias("_to"))
    ver = ver.filter(F.col("_sku").isNotNull() & (F.col("_from") <= F.col("_to"))).withColumn("_span", F.explode(spans))
    at = F.col("event_timestamp")
    cond = (F.col("item_id") == F.col("_sku")) & (floor_div(at, SPAN_MICROS) == F.col("_span")) & at.between(F.col("_from"), F.col("_to"))
    return rows.join(ver, cond, "left").drop("_sku", "_from", "_to", "_span")


def sale_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the SKU of their product: (order_id, sku, sale_id)."""
    p = products.select("product_id", "sku")
    return sales.join(p, "product_id").select("order_id", "sku", "sale_id")


def link_exact_sale(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach ``exact_sale_id`` from sales lines of the row's (order id, SKU).

    A row matching n lines appears n times, once per line; rows of any event type
    match. ``lines`` is :func:`sale_skus`.
    """
    m = lines.select(F.col("order_id").alias("_order"), F.col("sku").alias("_sku"), F.col("sale_id").alias("exact_sale_id"))
    # most item rows carry no order id; spreading them keeps them out of a single task
    keyed = rows.withColumn("_order_join", spread_null(F.col("transaction_id"), F.col("event_timestamp"), F.col("item_id")))
    cond = (keyed["_order_join"] == m["_order"]) & (keyed["item_id"] == m["_sku"])
    return keyed.join(m, cond, "left").drop("_order", "_sku", "_order_join")


def purchase_candidates(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchases that a later-linking event may point to: (user, sku, time, sale_id).

    Purchase item rows with a user and SKU whose (order id, SKU) has a sales line;
    several lines, or several purchases at one instant, keep the smallest sale id.
    Lines are reduced per (order, SKU) before the join, so a placeholder order id
    shared by many purchases joins one line per SKU instead of all of them.
    """
    one_line = lines.groupBy("order_id", "sku").agg(F.min("sale_id").alias("sale_id"))
    p = items.filter(
        (F.col("event_name") == "purchase")
        & F.col("user_pseudo_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("transaction_id").isNotNull()
    ).select("user_pseudo_id", "item_id", "event_timestamp", "transaction_id")
    cond = (p["transaction_id"] == one_line["order_id"]) & (p["item_id"] == one_line["sku"])
    return (
        p.join(one_line, cond)
        .groupBy("user_pseudo_id", "item_id", "event_timestamp")
        .agg(F.min("sale_id").alias("sale_id"))
    )


# (user, SKU) pairs with a candidate purchase, up to this many, are broadcast so that
# probes of other pairs skip the as-of shuffle; beyond it every probe is shuffled.
MAX_BROADCAST_PAIRS = 1_000_000


def link_next_purchase(probes: DataFrame, candidates: DataFrame, *, within: int = WEEK_MICROS) -> DataFrame:
    """Forward as-of link (see :func:`link_in_window`), skipping probes that cannot link.

    Only probes whose (user, SKU) pair has some candidate purchase can link. When the
    set of such pairs is within ``MAX_BROADCAST_PAIRS`` it is broadcast: other probes
    get NULL links with no shuffle and only the rest enter the as-of window. Most item
    rows are views of products their user never buys, so this keeps them out of the
    one large shuffle of the link.
    """
    pairs = candidates.select(F.col("user_pseudo_id").alias("_pu"), F.col("item_id").alias("_ps")).distinct()
    n_pairs = pairs.count()
    if n_pairs > MAX_BROADCAST_PAIRS:
        return link_in_window(probes, candidates, within=within)
    probe_cols = probes.columns
    tagged = probes.join(
        F.broadcast(pairs.withColumn("_maybe", F.lit(True))),
        (probes["user_pseudo_id"] == F.col("_pu")) & (probes["item_id"] == F.col("_ps")),
        "left",
    )
    maybe = tagged.filter(F.col("_maybe").isNotNull()).select(*probe_cols)
    never = tagged.filter(F.col("_maybe").isNull()).select(
        *probe_cols,
        F.lit(None).cast("bigint").alias("purchase_timestamp"),
        F.lit(None).cast("bigint").alias("link_sale_id"),
    )
    return link_in_window(maybe, candidates, within=within).unionByName(never)


def link_in_window(probes: DataFrame, candidates: DataFrame, *, within: int = WEEK_MICROS) -> DataFrame:
    """Forward as-of link: for each probe at time t, the earliest candidate purchase of the
    same user and SKU with time in [t, t + within] (both ends inclusive).

    Adds ``purchase_timestamp`` and ``link_sale_id`` (NULL when unlinked) to every probe.

    Plan: probes and candidates are unioned and partitioned by (user, SKU, day of the
    probe). Each candidate is copied to the days whose probes it can serve (its own
    day and the ``within`` days before), so one day's partition sees every candidate
    that can link to it; a descending-time window then carries the nearest candidate
    forward. One shuffle, no pair expansion, and a hot (user, SKU) is split by day.
    """
    days_back = -(-within // DAY_MICROS)  # ceil
    probe_cols = probes.columns
    pr = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col("user_pseudo_id").alias("_u"),
        F.col("item_id").alias("_s"),
        floor_div(F.col("event_timestamp"), DAY_MICROS).alias("_day"),
        F.col("event_timestamp").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<ts:bigint,sale_id:bigint>").alias("_cand"),
    )
    cand_day = floor_div(F.col("event_timestamp"), DAY_MICROS)
    probe_types = {f.name: f.dataType for f in probes.schema.fields}
    cd = candidates.select(
        *[F.lit(None).cast(probe_types[c]).alias(c) for c in probe_cols],
        F.col("user_pseudo_id").alias("_u"),
        F.col("item_id").alias("_s"),
        F.explode(F.sequence(cand_day - F.lit(days_back), cand_day)).alias("_day"),
        F.col("event_timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("event_timestamp").alias("ts"), F.col("sale_id").cast("bigint").alias("sale_id")).alias("_cand"),
    )
    both = pr.unionByName(cd)
    w = (
        Window.partitionBy("_u", "_s", "_day")
        .orderBy(F.col("_t").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.last("_cand", ignorenulls=True).over(w)
    linked = both.withColumn("_near", nearest).filter(F.col("_kind") == 1)
    ok = F.col("_near").isNotNull() & (F.col("_near.ts") <= F.col("_t") + F.lit(within))
    return linked.select(
        *[F.col(c) for c in probe_cols],
        F.when(ok, F.col("_near.ts")).alias("purchase_timestamp"),
        F.when(ok, F.col("_near.sale_id")).alias("link_sale_id"),
    )
