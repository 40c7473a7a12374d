"""Staging: cleaning flat events and unnesting their items.

``stage_events`` is one projection over the flat table: blanks become NULL, measures
get types, order ids are normalized, device and geo fields are packed into records
and the JSON item list is parsed. ``explode_items`` unnests items into one row per
item with its list position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.text import blank_to_null, canonical_url, normalize_order_id

# Flat text columns whose empty string means "missing".
BLANKABLE = ("platform", "page_title", "page_location", "page_referrer", "source", "medium", "campaign", "currency")

DEVICE_FIELDS = ("category", "mobile_brand_name", "mobile_model_name", "operating_system", "operating_system_version", "language")
WEB_INFO_FIELDS = ("browser", "browser_version")
GEO_FIELDS = ("continent", "sub_continent", "country", "region", "city", "metro")

# The item fields the warehouse reads; numbers may come bare or quoted, so all parse as text.
ITEM_TEXT_FIELDS = ("item_id", "item_name", "item_brand", "item_category")
ITEM_NUMBER_FIELDS = ("price", "quantity", "item_revenue")
ITEM_JSON_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(f, T.StringType()) for f in ITEM_TEXT_FIELDS + ITEM_NUMBER_FIELDS])
)
MONEY = "decimal(18,6)"

# Strict JSON: no NaN/Infinity, no single quotes, no comments, no leading zeros.
STRICT_JSON = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

ITEM_TYPE = T.StructType(
    [T.StructField(f, T.StringType()) for f in ITEM_TEXT_FIELDS]
    + [T.StructField(f, T.DecimalType(18, 6)) for f in ITEM_NUMBER_FIELDS]
)


def _flat(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def blanks_to_null(df: DataFrame, columns=BLANKABLE) -> DataFrame:
    """Exactly ``''`` becomes NULL in the listed columns that exist (no trimming)."""
    return df.withColumns({c: blank_to_null(F.col(c)) for c in columns if c in df.columns})


def normalize_order_ids(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Order ids in the warehouse form (see :func:`cartwheel.functions.text.normalize_order_id`)."""
    return df.withColumn(column, normalize_order_id(F.col(column).cast("string")))


def canonicalize_urls(df: DataFrame, column: str = "page_location", into: str = "url") -> DataFrame:
    """Adds the canonical URL of ``column`` as ``into``."""
    return df.withColumn(into, canonical_url(F.col(column)))


def cast_measures(df: DataFrame) -> dict[str, Column]:
    """Typed measures: engagement time as long (0 when missing), value and tax as decimals."""
    eng = blank_to_null(_flat(df, "engagement_time_msec").cast("string"))
    return {
        "engagement_time_msec": F.coalesce(eng.try_cast("bigint"), F.lit(0).cast("bigint")),
        "value": blank_to_null(_flat(df, "value").cast("string")).try_cast("decimal(38,6)"),
        "tax": blank_to_null(_flat(df, "tax").cast("string")).try_cast("decimal(38,6)"),
    }


def pack_context(df: DataFrame) -> dict[str, Column]:
    """Device and geo records from the flat ``device_*`` and ``geo_*`` columns, blanks as NULL."""
    device = F.struct(
        *[blank_to_null(_flat(df, f"device_{f}")).alias(f) for f in DEVICE_FIELDS],
        F.struct(*[blank_to_null(_flat(df, f"device_web_info_{f}")).alias(f) for f in WEB_INFO_FIELDS]).alias("web_info"),
    )
    geo = F.struct(*[blank_to_null(_flat(df, f"geo_{f}")).alias(f) for f in GEO_FIELDS])
    return {"device": device, "geo": geo}


def parse_items(items_text: Column) -> Column:
    """Item list from JSON text.

    Parsed only when the space-trimmed text starts with ``[`` and is strict JSON;
    anything else (NULL, blank, ``null``, ``{}``, cut-off text, ``NaN``) gives an empty
    list. Numbers given bare or quoted become ``decimal(18,6)``; unreadable numbers NULL.
    """
    trimmed = F.trim(items_text)
    parsed = F.from_json(items_text, ITEM_JSON_SCHEMA, STRICT_JSON)
    typed = F.transform(
        parsed,
        lambda it: F.struct(
            *[it[f].alias(f) for f in ITEM_TEXT_FIELDS],
            *[it[f].try_cast(MONEY).alias(f) for f in ITEM_NUMBER_FIELDS],
        ),
    )
    empty = F.array().cast(T.ArrayType(ITEM_TYPE))
    # the parser stops after the first complete value, so trailing text is checked here
    whole = trimmed.startswith("[") & items_text.rlike(r"\]\s*$")
    return F.when(whole, F.coalesce(typed, empty)).otherwise(empty)


def stage_events(flat: DataFrame) -> DataFrame:
    """Clean flat events into the 19-column staged form (one row per flat row)."""
    measures = cast_measures(flat)
    ctx = pack_context(flat)
    tid = _flat(flat, "transaction_id").cast("string")
    return flat.select(
        F.col("event_date"),
        F.col("event_timestamp").cast("bigint").alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        *[blank_to_null(_flat(flat, c).cast("string")).alias(c) for c in ("platform", "page_title", "page_location", "page_referrer", "source", "medium", "campaign")],
        measures["engagement_time_msec"].alias("engagement_time_msec"),
        normalize_order_id(tid).alias("transaction_id"),
        measures["value"].alias("value"),
        measures["tax"].alias("tax"),
        blank_to_null(_flat(flat, "currency").cast("string")).alias("currency"),
        ctx["device"].alias("device"),
        ctx["geo"].alias("geo"),
        parse_items(_flat(flat, "items").cast("string")).alias("items"),
    )


# Staged columns carried onto every item row for the warehouse loads.
ITEM_CONTEXT = ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "transaction_id",
                "platform", "page_location", "source", "device", "geo")


def explode_items(staged: DataFrame, context: tuple[str, ...] = ITEM_CONTEXT) -> DataFrame:
    """One row per item with its position from 0; events with an empty list disappear."""
    return staged.select(
        *context,
        F.posexplode("items").alias("pos", "item"),
    ).select(*context, "pos", *[F.col("item")[f].alias(f) for f in ITEM_TEXT_FIELDS + ITEM_NUMBER_FIELDS])


def explode_items_report(staged: DataFrame) -> DataFrame:
    """The published item-row columns: event keys, order id, position and the seven item fields."""
    return explode_items(staged, ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "transaction_id"))
