"""DuckDB reference SQL for queries with reproducible results, used to cross-check the Spark plans.

``sql/warehouse.sql`` rebuilds the staged events, dimensions and facts as CTEs over
the input tables (registered as views under their own names); each ``sql/<query>.sql``
file is the final SELECT of one query over those CTEs. ``{{ratio:num|den|factor|scale}}``
in a file stands for ``round(num * factor / den, 2)`` computed exactly in integers,
half away from zero, for operands with at most ``scale`` decimals; ``{{key:a|b|...}}``
stands for the MD5-derived surrogate key of those parts (see
:mod:`cartwheel.functions.keys`).
"""

from __future__ import annotations

import re
from pathlib import Path

from cartwheel.functions.keys import NULL_PART, PART_SEPARATOR

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose results carry no run-dependent ids (dimension ids are key-derived), so both engines must agree exactly.
REFERENCE_QUERIES = (
    "explode_items", "dim_date", "week_calendar", "average_ticket", "weekly_ticket_trend", "bought_together",
    "conversion_by_source", "weekly_conversion", "ticket_by_source", "abandonment_total", "abandonment_by_device",
    "abandonment_weekly", "abandonment_weekly_by_device", "abandonment_week_over_week", "revenue_by_device",
    "revenue_by_device_null_safe", "conversion_by_country", "conversion_by_country_month", "conversion_at_most",
    "conversion_by_country_month_activity", "event_key_conflicts", "export_daily_shards", "table_counts",
    "required_fields", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page", "browse_pages",
    "best_sellers", "best_sellers_all", "worst_sellers", "sales_by_category", "top_categories_by_month",
    "abandoned_products", "abandoned_products_monthly", "abandoned_products_weekly", "duplicate_keys", "orphan_keys",
    "merge_product_versions", "merge_new_categories", "upsert_pages", "merge_new_users", "checkout_funnel",
    "session_engagement",
)

_KEY = re.compile(r"\{\{key:(.+?)\}\}", re.S)
_RATIO = re.compile(r"\{\{ratio:(.+?)\|(.+?)\|(\d+)\|(\d+)\}\}", re.S)


def _ratio(m: re.Match) -> str:
    num, den, factor, scale = m.group(1), m.group(2), int(m.group(3)), int(m.group(4))
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    q = f"((2 * abs({n}) * {factor * 100} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END)"
    )


def _key(m: re.Match) -> str:
    parts = [
        f"CASE WHEN ({p}) IS NULL THEN '{NULL_PART}' ELSE '=' || CAST(({p}) AS VARCHAR) END"
        for p in m.group(1).split("|")
    ]
    text = f"concat_ws(chr({ord(PART_SEPARATOR)}), {', '.join(parts)})"
    return f"CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"


def expand(sql: str) -> str:
    return _KEY.sub(_key, _RATIO.sub(_ratio, sql))


def warehouse_ctes() -> str:
    return expand((SQL_DIR / "warehouse.sql").read_text())


def query_sql(name: str) -> str:
    """Full DuckDB statement for one query: the warehouse CTEs, then its final SELECT."""
    body = expand((SQL_DIR / f"{name}.sql").read_text())
    return f"WITH {warehouse_ctes()}\n{body}"


def reference_sql() -> dict[str, str]:
    return {name: query_sql(name) for name in REFERENCE_QUERIES}
