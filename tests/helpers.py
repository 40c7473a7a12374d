"""Tiny hand-made warehouses for report tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cartwheel.operators.dimensions import week_calendar
from cartwheel.plans.warehouse import Warehouse

SCHEMAS = {
    "dim_user": "user_id long, user_key string, user_type string, city string, province string, country string, region string, name string, segment string, address string",
    "dim_device": "device_id long, device_type string, os string, browser string, platform string, browser_major string, brand string, model string, language string, name string",
    "dim_category": "category_id long, name string, description string",
    "dim_product": "product_id long, category_id long, name string, price decimal(18,6), brand string, valid_from timestamp, valid_to timestamp, sku string, is_current boolean, price_changed boolean",
    "dim_page": "page_id long, title string, url string, page_type string, section_id long, section_name string",
    "fact_sales": "sale_id long, device_id long, date_id int, product_id long, user_id long, order_id string, quantity long, amount decimal(18,6), is_successful boolean, discount decimal(18,6)",
    "fact_events": "event_id long, sale_id long, device_id long, date_id int, page_id long, product_id long, user_id long, event_type string, quantity long",
    "stg_events": "event_date string, user_pseudo_id string, source string, transaction_id string",
}


def date_rows(spark, date_ids):
    days = [datetime.date(d // 10000, d // 100 % 100, d % 100) for d in sorted(set(date_ids))]
    df = spark.createDataFrame([(int(d.strftime("%Y%m%d")), d) for d in days], "date_id int, date date")
    return df.select(
        "date_id", "date",
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"), F.year("date").alias("year"),
    )


def make_warehouse(spark, **rows) -> Warehouse:
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    ids = [r[2] for r in rows.get("fact_sales", [])] + [r[3] for r in rows.get("fact_events", [])] + rows.get("dates", [])
    dates = date_rows(spark, ids or [20201101])
    return Warehouse(
        location="",
        flat=frames["stg_events"],
        stg_events=frames["stg_events"],
        stg_items=frames["stg_events"],
        dim_date=dates,
        week_calendar=week_calendar(dates),
        dim_user=frames["dim_user"],
        dim_device=frames["dim_device"],
        dim_category=frames["dim_category"],
        dim_product=frames["dim_product"],
        dim_page=frames["dim_page"],
        fact_sales=frames["fact_sales"],
        fact_events=frames["fact_events"],
    )


def user(uid, key, country=None):
    return (uid, key, "anon", None, None, country, None, None, None, None)


def sale(sid, date_id, product_id, user_id, order, amount, quantity=1, device_id=None):
    from decimal import Decimal

    return (sid, device_id, date_id, product_id, user_id, order, quantity, Decimal(amount), True, Decimal(0))


def event(eid, sale_id, date_id, product_id, user_id, kind, device_id=None):
    return (eid, sale_id, device_id, date_id, None, product_id, user_id, kind, 1)


def product(pid, name, category_id=None, sku=None, current=True):
    return (pid, category_id, name, None, None, None, None, sku or f"sku{pid}", current, False)
