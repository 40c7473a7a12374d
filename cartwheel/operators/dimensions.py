"""Dimension builders and dimension maintenance (insert-if-absent, upsert).

Builders return the dimension without its surrogate id; ids are attached when the
table is stored (see :func:`with_surrogate_key`), so every fact refers to one stored
id. Maintenance operators return a new DataFrame that callers write to a new
location, never over the table being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import event_day
from cartwheel.functions.keys import key_hash
from cartwheel.functions.text import canonical_url
from cartwheel.operators.history import history_keys, scd2_versions

DEVICE_ATTRS = ("device_type", "os", "browser", "platform", "browser_major", "brand", "model", "language")

# Device values that mean "unknown".
OTHER = "<Other>"
# Model names that are really browsers.
BROWSER_MODELS = ("Chrome", "Safari", "Edge", "Firefox")


def with_surrogate_key(df: DataFrame, name: str, offset: Column | int = 0) -> DataFrame:
    """Attach a unique long id (plus ``offset``) as the first column.

    The id comes from the row's partition and position, so it needs no shuffle and no
    global sort; it is fixed once the table is stored, which every caller does before
    any other table refers to it.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset).cast("long")
    return df.select((F.monotonically_increasing_id() + off).alias(name), *df.columns)


# Most clashing ids a dimension may re-key; the re-keyed rows are broadcast to fact loads.
MAX_REKEYED = 100_000


def with_hash_ids(dim: DataFrame, keys: Sequence[str], id_name: str, hasher=key_hash) -> DataFrame:
    """Attach ids derived from the natural key as the first column."""
    return dim.select(hasher(*[F.col(k) for k in keys]).alias(id_name), *dim.columns)


def rekey_clashes(keyed: DataFrame, keys: Sequence[str], id_name: str, hasher=key_hash) -> tuple[DataFrame, DataFrame] | None:
    """Find ids shared by different keys and give those rows salted ids.

    Runs one aggregation over the (stored) ids. Returns None when every id is unique;
    otherwise the corrected dimension and a small table of the re-keyed keys with
    their new ids, which fact loads that derive ids from natural keys consult.
    """
    clashing = keyed.groupBy(id_name).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(id_name)
    n_clashing = clashing.count()
    if n_clashing == 0:
        return None
    if n_clashing > MAX_REKEYED:
        raise ValueError(f"{n_clashing} clashing ids in {id_name}; use a wider key")
    key_cols = [F.col(k) for k in keys]
    others = [c for c in keyed.columns if c != id_name]
    bad = keyed.join(F.broadcast(clashing), id_name, "left_semi").drop(id_name)
    good = keyed.join(F.broadcast(clashing), id_name, "left_anti")
    for salt in range(1, 16):
        rekeyed = bad.select(hasher(*key_cols, salt=salt).alias(id_name), *others)
        inner = rekeyed.groupBy(id_name).count().filter("count > 1").count()
        taken = good.join(F.broadcast(rekeyed.select(id_name)), id_name, "left_semi").count()
        if inner == 0 and taken == 0:
            return good.unionByName(rekeyed), rekeyed.select(*keys, id_name)
    raise ValueError(f"could not re-key clashing ids of {id_name}")


def hash_ids(dim: DataFrame, keys: Sequence[str], id_name: str, hasher=key_hash) -> tuple[DataFrame, DataFrame | None]:
    """Key-derived ids with clashes re-keyed: the dimension and the re-keyed keys (or None)."""
    keyed = with_hash_ids(dim, keys, id_name, hasher)
    fixed = rekey_clashes(keyed, keys, id_name, hasher)
    return (keyed, None) if fixed is None else fixed


def normalize_devices(device: Column, platform: Column) -> dict[str, Column]:
    """The eight device attributes of a staged device record.

    OS ``<Other>``/``Web`` give NULL and ``Macintosh`` in any case gives ``macOS``;
    browser, brand and model ``<Other>`` give NULL, as do browser names in the model;
    the browser version keeps its part before the first dot; language keeps its first
    two characters, lower-cased.
    """
    os_ = device["operating_system"]
    browser = device["web_info"]["browser"]
    version = device["web_info"]["browser_version"]
    brand = device["mobile_brand_name"]
    model = device["mobile_model_name"]
    lang = device["language"]
    return {
        "device_type": device["category"],
        "os": F.when(os_.isin(OTHER, "Web"), F.lit(None))
        .when(F.lower(os_) == "macintosh", F.lit("macOS"))
        .otherwise(os_),
        "browser": F.when(browser == OTHER, F.lit(None)).otherwise(browser),
        "platform": platform,
        "browser_major": F.nullif(F.split_part(version, F.lit("."), F.lit(1)), F.lit("")),
        "brand": F.when(brand == OTHER, F.lit(None)).otherwise(brand),
        "model": F.when(model.isin(OTHER, *BROWSER_MODELS), F.lit(None)).otherwise(model),
        "language": F.when(lang == OTHER, F.lit(None)).otherwise(F.substring(F.lower(lang), 1, 2)),
    }


def device_columns(df: DataFrame) -> list[Column]:
    cols = normalize_devices(F.col("device"), F.col("platform"))
    return [cols[a].cast("string").alias(a) for a in DEVICE_ATTRS]


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per observed valid ``YYYYMMDD`` event date, with calendar parts (no gap filling)."""
    days = staged.select("event_date").distinct().filter(event_day(F.col("event_date")).isNotNull())
    d = event_day(F.col("event_date"))
    dow = (F.dayofweek(d) - 1).cast("int")
    return days.select(
        F.col("event_date").cast("int").alias("date_id"),
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.month(d).cast("int").alias("month_number"),
        (F.floor((F.month(d) - 1) / 4) + 1).cast("int").alias("four_month_period"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def week_calendar(dates: DataFrame) -> DataFrame:
    """date_id to the report week: calendar year and ISO week of the Monday starting its week."""
    monday = F.trunc(F.col("date"), "week")
    return dates.select(
        "date_id",
        F.year(monday).cast("int").alias("year"),
        F.weekofyear(monday).cast("int").alias("week"),
    )


USER_COLUMNS = ("user_key", "user_type", "city", "province", "country", "region", "name", "segment", "address")


def dim_user(staged: DataFrame) -> DataFrame:
    """One row per non-null browser id, placed by its earliest (event_timestamp, event_name) row.

    The per-user ``min_by`` aggregates map-side first, so a browser holding a large
    share of all rows costs one partial state per task, not one huge group.
    """
    first = (
        staged.filter(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.min_by(F.col("geo"), F.struct("event_timestamp", "event_name")).alias("g"))
    )
    null = F.lit(None).cast("string")
    return first.select(
        F.col("user_pseudo_id").alias("user_key"),
        F.lit("anon").alias("user_type"),
        F.col("g.city").alias("city"),
        F.col("g.region").alias("province"),
        F.col("g.country").alias("country"),
        F.col("g.sub_continent").alias("region"),
        null.alias("name"),
        null.alias("segment"),
        null.alias("address"),
    )


def dim_device(staged: DataFrame) -> DataFrame:
    """Distinct normalized device 8-tuples (NULLs equal for distinctness), name NULL."""
    return staged.select(*device_columns(staged)).distinct().withColumn("name", F.lit(None).cast("string"))


def dim_category(items: DataFrame) -> DataFrame:
    """Distinct non-empty item categories (exact text), description NULL."""
    return (
        items.select(F.col("item_category").alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
        .withColumn("description", F.lit(None).cast("string"))
    )


def product_points(items: DataFrame) -> DataFrame:
    """Priced item rows reduced to one per (sku, event time): the lowest (price, name, brand, category), NULLs last."""
    priced = items.filter(F.col("price").isNotNull()).withColumns(history_keys(F.col("item_id"), F.col("event_timestamp")))
    # one shuffle by (SKU, day) serves this reduction and the history windows after it
    priced = priced.repartition("_key_null", "_key_val", "_bucket")
    pick = F.min(
        F.struct(
            F.col("price"),
            F.col("item_name").isNull(), F.col("item_name"),
            F.col("item_brand").isNull(), F.col("item_brand"),
            F.col("item_category").isNull(), F.col("item_category"),
        )
    ).alias("m")
    grouped = priced.groupBy("_key_null", "_key_val", "_bucket", F.col("event_timestamp").alias("ts")).agg(
        F.min("item_id").alias("sku"), pick
    )
    return grouped.select(
        "_key_null",
        "_key_val",
        "_bucket",
        "sku",
        "ts",
        F.col("m.price").alias("price"),
        F.col("m.item_name").alias("name"),
        F.col("m.item_brand").alias("brand"),
        F.col("m.item_category").alias("category_name"),
    )


def product_day_last(items: DataFrame) -> DataFrame:
    """Each (SKU, day)'s last point price, aggregated map-side straight from the item rows.

    At the last instant of a day the point is the row with the lowest price, as in
    :func:`product_points`.
    """
    priced = items.filter(F.col("price").isNotNull()).withColumns(history_keys(F.col("item_id"), F.col("event_timestamp")))
    last = F.max_by(F.col("price"), F.struct(F.col("event_timestamp"), -F.col("price")))
    return priced.groupBy("_key_null", "_key_val", "_bucket").agg(last.alias("_last_value"))


def product_versions(points: DataFrame, day_last: DataFrame | None = None) -> DataFrame:
    """Price versions per SKU from reduced points (see :func:`product_points`)."""
    v = scd2_versions(points, "sku", "ts", "price", carry=("name", "brand", "category_name"), day_last=day_last)
    return v.select(
        "sku",
        "name",
        "brand",
        "category_name",
        F.col("price").cast("decimal(18,6)").alias("price"),
        F.timestamp_micros("valid_from_us").alias("valid_from"),
        F.timestamp_micros("valid_to_us").alias("valid_to"),
        "is_current",
        "price_changed",
    )


def attach_category(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Resolve category_name to the stored category id (NULL when blank or unknown)."""
    cats = categories.select(F.col("name").alias("category_name"), "category_id")
    return versions.join(cats, "category_name", "left")


def dim_product(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Price-versioned products over priced item rows of every event type, with key-derived ids."""
    versions = attach_category(product_versions(product_points(items), product_day_last(items)), categories)
    keyed = with_hash_ids(versions.withColumn("_from_us", F.unix_micros("valid_from")), ["sku", "_from_us"], "product_id")
    return keyed.select(*PRODUCT_COLUMNS)


PRODUCT_COLUMNS = ("product_id", "category_id", "name", "price", "brand", "valid_from", "valid_to", "sku", "is_current", "price_changed")


def page_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("page_location").isNotNull()).select(
        canonical_url(F.col("page_location")).alias("url"), F.col("page_title").alias("title")
    )


def dim_page(staged: DataFrame) -> DataFrame:
    """One row per canonical URL with its most frequent non-null title (ties to the smallest)."""
    return page_titles(page_rows(staged).groupBy("url", "title").agg(F.count(F.lit(1)).alias("n")))


def page_titles(counts: DataFrame) -> DataFrame:
    """The page dimension from how often (``n``) each title of a URL occurs; a page without titles has none.

    Titles are counted before one is chosen, so a page with very many titles needs no large buffer.
    """
    best = F.min(F.when(F.col("title").isNotNull(), F.struct(-F.col("n"), "title"))).alias("best")
    null = F.lit(None)
    return counts.groupBy("url").agg(best).select(
        F.col("best.title").alias("title"),
        "url",
        null.cast("string").alias("page_type"),
        null.cast("long").alias("section_id"),
        null.cast("string").alias("section_name"),
    )


def largest_id(target: DataFrame, id_col: str) -> int:
    """The largest stored id (0 for an empty table); one scalar reaches the Spark driver."""
    top = target.agg(F.max(id_col)).first()[0]
    return int(top) if top is not None else 0


def fresh_ids(fresh: DataFrame, taken: DataFrame, keys: Sequence[str], id_name: str, hasher=key_hash) -> DataFrame:
    """Key-derived ids for new rows that avoid each other and every id in ``taken``.

    Rows whose id is already used, or shared with another new row, take salted ids;
    only those few rows are looked at again.
    """
    key_cols = [F.col(k) for k in keys]
    others = [c for c in fresh.columns if c != id_name]
    keyed = fresh.select(hasher(*key_cols).alias(id_name), *others)
    used = taken.select(id_name)
    for salt in range(1, 16):
        shared = keyed.groupBy(id_name).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(id_name)
        clashing = shared.unionByName(keyed.join(used, id_name, "left_semi").select(id_name)).distinct()
        n_clashing = clashing.count()
        if n_clashing == 0:
            return keyed
        if n_clashing > MAX_REKEYED:
            raise ValueError(f"{n_clashing} clashing ids in {id_name}; use a wider key")
        ok = keyed.join(F.broadcast(clashing), id_name, "left_anti")
        again = keyed.join(F.broadcast(clashing), id_name, "left_semi").drop(id_name)
        keyed = ok.unionByName(again.select(hasher(*key_cols, salt=salt).alias(id_name), *others))
    raise ValueError(f"could not find unused ids for {id_name}")


def insert_if_absent(target: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Stored rows unchanged, plus one row per new key value absent from ``target``.

    New rows get key-derived ids that no stored row uses. Keys compare exactly;
    running it again with the same new rows adds nothing.
    """
    keys = list(keys)
    absent = new.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    absent = absent.select(*[c for c in target.columns if c != id_col and c in absent.columns])
    fresh = fresh_ids(absent, target, keys, id_col)
    fresh = fresh.select(
        *[F.col(c) if c in fresh.columns else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    return target.unionByName(fresh)


def upsert_coalesce(target: DataFrame, new: DataFrame, key: str, value: str, id_col: str, new_value: str | None = None) -> DataFrame:
    """Merge ``new`` into ``target`` on ``key``: matched rows take the new value unless it is NULL.

    Unmatched new keys become rows with key-derived ids no stored row uses and NULL in
    the other columns; stored rows without a match stay unchanged.
    """
    new_value = new_value or value
    incoming = new.select(F.col(key), F.col(new_value).alias("_new_value")).dropDuplicates([key])
    merged = target.join(incoming, key, "left").withColumn(value, F.coalesce("_new_value", value)).drop("_new_value")
    absent = incoming.join(target.select(key), key, "left_anti").select(key, F.col("_new_value").alias(value))
    fresh = fresh_ids(absent, target, [key], id_col)
    fresh = fresh.select(
        *[F.col(c) if c in (id_col, key, value) else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    return merged.select(*target.columns).unionByName(fresh)
