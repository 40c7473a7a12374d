"""A warehouse kept by days against one built in one go over the same days."""

import random

import pytest
from pyspark.sql import functions as F
from cartwheel.operators.reports import best_sellers
from cartwheel.plans.refresh import DailyWarehouse, described_events
from cartwheel.plans.warehouse import build_warehouse


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    """The events of three weeks, long enough for links that reach seven days ahead."""
    return spark.read.parquet(f"{small_dir}/shop_events.parquet").where("event_date < '20201122'").cache()


def rows(df, *without):
    return sorted(map(tuple, df.drop(*without).collect()), key=repr)


def natural(tables):
    """All tables with natural keys in the place of ids."""
    products = tables["dim_product"].join(tables["dim_category"].select("category_id", F.col("name").alias("category")), "category_id", "left")
    sales = tables["fact_sales"]
    for name, key, columns in (
        ("dim_user", "user_id", ["user_key"]),
        ("dim_device", "device_id", ["os", "browser", "device_type", "language"]),
        ("dim_product", "product_id", ["sku", "valid_from"]),
    ):
        sales = sales.join(tables[name].select(key, *columns), key, "left")
    sold = tables["fact_sales"].select("sale_id", F.col("date_id").alias("sale_date"))
    linked = tables["fact_events"].join(sold, "sale_id", "left").groupBy("date_id", "event_type", "sale_date").count()
    return {
        "dim_date": rows(tables["dim_date"]),
        "dim_user": rows(tables["dim_user"], "user_id"),
        "dim_device": rows(tables["dim_device"], "device_id"),
        "dim_category": rows(tables["dim_category"], "category_id"),
        "dim_page": rows(tables["dim_page"], "page_id"),
        "dim_product": rows(products, "product_id", "category_id"),
        "fact_sales": rows(sales.select(sorted(sales.columns)), "sale_id", "device_id", "user_id", "product_id"),
        "fact_events": rows(described_events(tables)),
        "links": rows(linked),
    }


def test_placeholder_orders_leave_other_events_of_earlier_days_alone(spark, small_dir):
    """Purchases of one placeholder order id match on all days; views of weeks ago are not written again for that."""
    schema = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet").schema
    items = '[{"item_id": "lamp", "item_name": "Lamp", "price": 5.0, "quantity": 1}]'

    def day(date, second, *events):
        return spark.createDataFrame(
            [
                {"event_date": date, "event_timestamp": (second + i) * 1_000_000, "event_name": name, "user_pseudo_id": user,
                 "items": items, "transaction_id": order, "stream_id": 1, "event_bundle_sequence_id": i}
                for i, (name, user, order) in enumerate(events)
            ],
            schema,
        )

    home = DailyWarehouse(spark).deliver(day("20201101", 1604188800, ("view_item", "ann", None), ("purchase", "ann", "(not set)")))
    written = home.state.days["fact_events"]["20201101"]
    home.deliver(day("20201120", 1605830400, ("purchase", "bob", "(not set)")))
    assert home.state.days["fact_events"]["20201101"] == written
    got = [(r["date_id"], r["event_type"], r["sale_id"] is not None) for r in home.tables()["fact_events"].collect()]
    assert sorted(got) == [(20201101, "purchase", True)] * 2 + [(20201101, "view_item", True)] + [(20201120, "purchase", True)] * 2
