"""Named SQL views over a build, and the end-to-end report run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import flatten as FL
from cartwheel.operators import reports as R
from cartwheel.operators.staging import explode_items_report
from cartwheel.plans.warehouse import Warehouse, build_warehouse
from cartwheel.sources.events import read_table, spread_small_input
from cartwheel.sources.storage import materialize, register_views, replace_table


def warehouse_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Staging, warehouse and week relations by their SQL names."""
    return {
        "stg_events": wh.stg_events,
        "stg_items": explode_items_report(wh.stg_events),
        **wh.tables(),
        "week_calendar": wh.week_calendar,
    }


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, rows) for registered views, counted through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts)


def all_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The twenty-two reports over one build (the country-month pair reads a stored snapshot)."""
    snapshot = materialize(R.conversion_by_country_month(wh), f"{wh.location}/snapshots/conversion_by_country_month")
    weekly = R.abandonment_weekly(wh)
    return {
        "best_sellers": R.best_sellers(wh, 50),
        "worst_sellers": R.worst_sellers(wh, 50),
        "sales_by_category": R.sales_by_category(wh),
        "top_categories_by_month": R.top_categories_by_month(wh, 5),
        "abandoned_products": R.abandoned_products(wh),
        "abandoned_products_monthly": R.abandoned_products_monthly(wh, 10),
        "abandoned_products_weekly": R.abandoned_products_weekly(wh, 10),
        "average_ticket": R.average_ticket(wh),
        "weekly_ticket_trend": R.weekly_ticket_trend(wh),
        "bought_together": R.bought_together(wh, 20),
        "conversion_by_source": R.conversion_by_source(wh),
        "weekly_conversion": R.weekly_conversion(wh),
        "ticket_by_source": R.ticket_by_source(wh),
        "abandonment_total": R.abandonment_total(wh),
        "abandonment_by_device": R.abandonment_by_device(wh),
        "abandonment_weekly": weekly,
        "abandonment_weekly_by_device": R.abandonment_weekly_by_device(wh),
        "abandonment_week_over_week": R.abandonment_week_over_week(weekly),
        "revenue_by_device": R.revenue_by_device(wh),
        "conversion_by_country": R.conversion_by_country(wh),
        "conversion_by_country_month": snapshot,
        "conversion_at_most": R.conversion_at_most(snapshot, 30),
    }


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events, add them to the flat events, build and register the warehouse,
    store every report; returns (report, rows) read from the stored reports."""
    raw = read_table(spark, data_dir, "shop_events")
    flat = read_table(spark, data_dir, "shop_events_flat")
    combined = FL.flatten_events(spread_small_input(raw)).unionByName(spread_small_input(flat))
    wh = build_warehouse(combined)
    register_views(warehouse_views(wh))
    reports = all_reports(wh)

    def store(item):
        name, df = item
        return name, replace_table(df, f"{wh.location}/reports/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = dict(pool.map(store, reports.items()))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("report"), "rows") for n, df in stored.items()]
    return reduce(DataFrame.unionByName, parts)
