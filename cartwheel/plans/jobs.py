"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``shop_events`` / ``shop_events_flat`` (and the stored dimensions of an
earlier load where it merges into them), builds what it needs through the warehouse
plan and returns the result DataFrame. Jobs over the warehouse share one stored build
per input within a session (:func:`cartwheel.plans.warehouse.warehouse_for`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import facts as FX
from cartwheel.operators import flatten as FL
from cartwheel.operators import quality as Q
from cartwheel.operators import reports as R
from cartwheel.operators import staging as ST
from cartwheel.operators import visits as V
from cartwheel.operators import approx as AP
from cartwheel.operators import dimensions as D
from cartwheel.plans import incremental as INC
from cartwheel.plans import views as VIEWS
from cartwheel.plans.refresh import DailyWarehouse, described_events
from cartwheel.plans.warehouse import warehouse_for
from cartwheel.sources import events as SRC
from cartwheel.sources import storage as SRC_STORE
from cartwheel.sources.events import read_event_shards, read_table
from cartwheel.sources.storage import materialize, new_table_path, shared_root, stage_table


def _wh(spark: SparkSession, data_dir: str):
    return warehouse_for(spark, data_dir)


# ------------------------------------------------------------- flatten and staging


def pivot_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept raw events (exact repeats collapsed) with one text column per discovered parameter key."""
    raw = read_table(spark, data_dir, "shop_events")
    kept = FL.filter_event_types(raw)
    # repeats carry the same keys, so keys are found before they are dropped
    keys = FL.order_param_keys(FL.discover_param_keys(kept))
    wanted = ["event_timestamp", "event_name", "user_pseudo_id", "event_bundle_sequence_id", "event_params"]
    return FL.pivot_params(FL.without_repeats(kept, wanted), keys)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested export in flat form, 68 columns; shards may differ in columns."""
    return FL.flatten_events(read_event_shards(spark, f"{data_dir.rstrip('/')}/shop_events.parquet"))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events cleaned into the staged form."""
    return ST.stage_events(read_table(spark, data_dir, "shop_events_flat"))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events unnested into one row per item with its position."""
    return ST.explode_items_report(ST.stage_events(read_table(spark, data_dir, "shop_events_flat")))


# ------------------------------------------------------------- warehouse tables


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_date


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).week_calendar


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_user


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_device


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_category


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_product


def dim_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_page


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_sales


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_events


def link_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged item row with the earliest purchase of the same user and SKU within seven days."""
    wh = _wh(spark, data_dir)
    return FX.next_purchase_links(wh.stg_items, wh.fact_sales, wh.dim_product)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds (or reuses) the stored warehouse and reports each table's row and column count."""
    wh = _wh(spark, data_dir)
    return Q.table_counts(wh).filter(F.col("table_name") != "shop_events_flat")


# ------------------------------------------------------------- reports


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_sellers(_wh(spark, data_dir), 50)


def best_sellers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_sellers(_wh(spark, data_dir), None)


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.worst_sellers(_wh(spark, data_dir), 50)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_category(_wh(spark, data_dir))


def top_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories_by_month(_wh(spark, data_dir), 5)


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandoned_products(_wh(spark, data_dir))


def abandoned_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandoned_products_monthly(_wh(spark, data_dir), 10)


def abandoned_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandoned_products_weekly(_wh(spark, data_dir), 10)


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_ticket(_wh(spark, data_dir))


def weekly_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_ticket_trend(_wh(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bought_together(_wh(spark, data_dir), 20)


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversion_by_source(_wh(spark, data_dir))


def weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_conversion(_wh(spark, data_dir))


def ticket_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ticket_by_source(_wh(spark, data_dir))


def abandonment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandonment_total(_wh(spark, data_dir))


def abandonment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandonment_by_device(_wh(spark, data_dir))


def abandonment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandonment_weekly(_wh(spark, data_dir))


def abandonment_weekly_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandonment_weekly_by_device(_wh(spark, data_dir))


def abandonment_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abandonment_week_over_week(R.abandonment_weekly(_wh(spark, data_dir)))


def revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_device(_wh(spark, data_dir))


def revenue_by_device_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per device type with device lookups where NULL attributes match NULL."""
    wh = _wh(spark, data_dir)
    lines = FX.sales_lines(wh.stg_items, wh.dims(), null_safe_devices=True, resolver=wh.ids())
    return R.revenue_by_device_from(lines, wh.dim_device)


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users reaching view, cart, checkout and purchase, with step-to-step rates."""
    return R.checkout_funnel(_wh(spark, data_dir))


def session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sessions of the flat events, the share that engaged and mean engagement time."""
    return R.session_engagement(read_table(spark, data_dir, "shop_events_flat"))


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit of the raw events, with its span, source, pages, activity and revenue."""
    return V.build_sessions(read_table(spark, data_dir, "shop_events"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of browsers first seen in a week that come back in each later week."""
    return V.weekly_retention(read_table(spark, data_dir, "shop_events"))


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the source that first brought its buyer and the last one before it."""
    return V.attribute_purchases(ST.stage_events(read_table(spark, data_dir, "shop_events_flat")))


def reconcile_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals of the sales fact against the revenue that the shop reported."""
    return Q.reconcile_order_revenue(read_table(spark, data_dir, "shop_events_flat"), _wh(spark, data_dir).fact_sales)


def conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversion_by_country(_wh(spark, data_dir))


def conversion_by_country_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversion_by_country_month_activity(_wh(spark, data_dir))


# ------------------------------------------------------------- quality and listings


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_counts(_wh(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.warehouse_duplicate_keys(_wh(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.warehouse_orphan_keys(_wh(spark, data_dir))


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "shop_events")
    return Q.required_fields(raw.columns, _wh(spark, data_dir))


def browse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.browse_pages(_wh(spark, data_dir))


def browse_sale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.browse_sale_links(_wh(spark, data_dir))


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-fact rows of the user with the most event-fact rows."""
    wh = _wh(spark, data_dir)
    key = Q.busiest_user_key(wh)
    return Q.user_events(wh, key if key is not None else "")


def event_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.event_key_conflicts(read_table(spark, data_dir, "shop_events"))


# ------------------------------------------------------------- merges and incremental loads


def export_daily_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every raw event into one stored shard per event_date and reports each shard's rows and users."""
    raw = read_table(spark, data_dir, "shop_events")
    return SRC.export_daily_shards(raw, new_table_path(spark, "daily_shards"))


def merge_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users of an earlier load plus users first seen in the raw events, as a new table."""
    stored = read_table(spark, data_dir, "prior_users")
    staged = ST.stage_events(FL.flatten_events(SRC.spread_small_input(read_table(spark, data_dir, "shop_events"))))
    return stage_table(INC.merge_new_users(stored, staged), "dim_user_merged")


def merge_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories plus category names first seen in the flat events, as a new table."""
    stored = read_table(spark, data_dir, "prior_categories")
    items = ST.explode_items(ST.stage_events(read_table(spark, data_dir, "shop_events_flat")))
    return stage_table(INC.merge_new_categories(stored, items), "dim_category_merged")


def upsert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages merged with the pages built from the flat events, as a new table."""
    stored = read_table(spark, data_dir, "prior_pages")
    staged = ST.stage_events(read_table(spark, data_dir, "shop_events_flat"))
    return stage_table(INC.upsert_pages(stored, staged), "dim_page_merged")


MAX_DAYS = 100_000


def event_dates(flat: DataFrame) -> list[str]:
    """Distinct event_date values, sorted; a calendar-bounded list brought to the Spark driver."""
    rows = flat.select("event_date").distinct().limit(MAX_DAYS + 1).collect()
    if len(rows) > MAX_DAYS:
        raise ValueError("too many distinct event dates")
    return sorted(r[0] for r in rows if r[0] is not None)


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product history of the earlier half of the days, extended with the later half."""
    flat = read_table(spark, data_dir, "shop_events_flat")
    dates = event_dates(flat)
    cutoff = dates[len(dates) // 2] if dates else ""
    items = ST.explode_items(ST.stage_events(flat))
    before = items.filter(F.col("event_date") <= F.lit(cutoff))
    after = items.filter(F.col("event_date") > F.lit(cutoff))
    history = INC.product_history(before).withColumn("_from_us", F.unix_micros("valid_from"))
    history = stage_table(
        D.with_hash_ids(history, ["sku", "_from_us"], "product_id").select(*INC.VERSION_COLUMNS), "dim_product_history"
    )
    return stage_table(INC.merge_product_versions(history, after), "dim_product_merged")


def incremental_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales loaded in batches of whole days (later days first, one day re-delivered); the final stored fact."""
    flat = read_table(spark, data_dir, "shop_events_flat")
    dates = event_dates(flat)
    loader = INC.IncrementalSales(spark)
    if not dates:
        return _empty_sales(spark)
    half = len(dates) // 2
    batches = [dates[half:], dates[:half], dates[half:half + 1]]
    for batch in batches:
        if batch:
            loader.load(flat.filter(F.col("event_date").isin(batch)))
    return loader.fact()


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw events taken to the stored warehouse, a month of days at a time; every event row with what it points to."""
    raw = read_event_shards(spark, f"{data_dir.rstrip('/')}/shop_events.parquet")
    home, dates = DailyWarehouse(spark), event_dates(raw)
    for month in sorted({d[:6] for d in dates}):
        days = [d for d in dates if d.startswith(month)]
        home.deliver(FL.flatten_events(raw.where(F.col("event_date").isin(days))), days)
    return described_events(home.tables())


def _empty_sales(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "sale_id long, device_id long, date_id int, product_id long, user_id long, order_id string, "
        "quantity long, amount decimal(18,6), is_successful boolean, discount decimal(18,6)",
    )


# ------------------------------------------------------------- snapshot, approximations, views


def conversion_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of this input folder, which later sessions find again under the shared folder."""
    wh = _wh(spark, data_dir)
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    path = f"{shared_root(spark)}/cartwheel/snapshots/{source}/conversion_by_country_month"
    return materialize(R.conversion_by_country_month(wh), path)


def conversion_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country conversion repeated per month, stored once as a snapshot and read back."""
    return conversion_snapshot(spark, data_dir)


def conversion_at_most(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored country-month snapshot with conversion at most 30 percent."""
    return R.conversion_at_most(conversion_snapshot(spark, data_dir), 30)


def approx_conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_conversion_by_country(_wh(spark, data_dir))


def approx_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_weekly_visitors(read_table(spark, data_dir, "shop_events"))


def active_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsers active by day, 7 and 28 days, from daily summaries stored first."""
    return AP.active_browsers(stage_table(AP.daily_browsers(read_table(spark, data_dir, "shop_events")), "daily-browsers"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers staging, warehouse and week relations for SQL and reports each one's rows."""
    wh = _wh(spark, data_dir)
    names = SRC_STORE.register_views(VIEWS.warehouse_views(wh))
    return VIEWS.view_counts(spark, names)


def end_to_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattens the raw events, builds the warehouse from the flat events, registers its views
    and produces all twenty-two reports; returns one row per report with its row count."""
    return VIEWS.run_all_reports(spark, data_dir)
