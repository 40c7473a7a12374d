import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.operators import dimensions as D
from cartwheel.operators.staging import explode_items, stage_events

FLAT = (
    "event_date string, event_timestamp long, event_name string, user_pseudo_id string, items string, "
    "platform string, page_location string, page_title string, geo_city string, geo_country string, "
    "device_operating_system string, device_mobile_model_name string, device_web_info_browser_version string, device_language string"
)


def _staged(spark, rows):
    return stage_events(spark.createDataFrame(rows, FLAT))


def test_dim_date_and_week_calendar(spark):
    staged = _staged(spark, [("20201101", 1, "x", "u", None, None, None, None, None, None, None, None, None, None),
                             ("20210101", 2, "x", "u", None, None, None, None, None, None, None, None, None, None),
                             ("2021013", 3, "x", "u", None, None, None, None, None, None, None, None, None, None)])
    dates = D.dim_date(staged)
    row = dates.filter("date_id = 20201101").first()
    assert (row["day_of_week"], row["iso_week"], row["four_month_period"], row["is_weekend"]) == (0, 44, 3, True)
    assert row["date"] == datetime.date(2020, 11, 1)
    assert dates.count() == 2
    weeks = {r["date_id"]: (r["year"], r["week"]) for r in D.week_calendar(dates).collect()}
    assert weeks[20210101] == (2020, 53)


def test_dim_user_takes_earliest_place(spark):
    rows = [
        ("20201101", 2, "b", "u", None, None, None, None, "A", "X", None, None, None, None),
        ("20201101", 1, "a", "u", None, None, None, None, "B", "", None, None, None, None),
        ("20201101", 1, "a", None, None, None, None, None, "C", "Y", None, None, None, None),
    ]
    users = D.dim_user(_staged(spark, rows)).collect()
    assert [(u["user_key"], u["city"], u["country"], u["user_type"]) for u in users] == [("u", "B", None, "anon")]


def test_device_normalization(spark):
    rows = [("20201101", 1, "a", "u", None, "WEB", None, None, None, None, "MACINTOSH", "Safari", "87.0", "EN-us")]
    dev = D.dim_device(_staged(spark, rows)).first()
    assert (dev["os"], dev["model"], dev["browser_major"], dev["language"], dev["platform"]) == ("macOS", None, "87", "en", "WEB")


def test_dim_page_most_frequent_title_ties_to_smallest(spark):
    titles = ["b", "a", "b", "a", None, None, None]
    rows = [("20201101", i, "a", "u", None, None, "https://www.S.com/p/?x=1", t, None, None, None, None, None, None) for i, t in enumerate(titles)]
    pages = D.dim_page(_staged(spark, rows)).collect()
    assert [(p["url"], p["title"]) for p in pages] == [("s.com/p", "a")]


def test_product_points_pick_lowest_at_one_instant(spark):
    items = '[{"item_id": "s", "item_name": "n", "price": 12}, {"item_id": "s", "item_name": "n", "price": 10}]'
    rows = [("20201101", 5, "view_item", "u", items, None, None, None, None, None, None, None, None, None)]
    versions = D.product_versions(D.product_points(explode_items(_staged(spark, rows)))).collect()
    assert [(v["sku"], v["price"]) for v in versions] == [("s", Decimal("10.000000"))]


def test_upsert_keeps_title_when_new_is_null(spark):
    stored = spark.createDataFrame([(1, "x", "u1", None, None, None)], "page_id long, page_title string, url string, page_type string, section_id long, section_name string")
    new_null = spark.createDataFrame([("u1", None), ("u2", "t2")], "url string, page_title string")
    step1 = D.upsert_coalesce(stored, new_null, key="url", value="page_title", id_col="page_id")
    got = {r["url"]: r["page_title"] for r in step1.collect()}
    assert got == {"u1": "x", "u2": "t2"}
    step2 = D.upsert_coalesce(step1, spark.createDataFrame([("u1", "y")], "url string, page_title string"), key="url", value="page_title", id_col="page_id")
    assert {r["url"]: r["page_title"] for r in step2.collect()}["u1"] == "y"
    assert step2.select("page_id").distinct().count() == 2


def test_insert_if_absent_is_idempotent(spark):
    stored = spark.createDataFrame([(5, "apparel", None)], "category_id long, name string, description string")
    new = spark.createDataFrame([("Apparel", None), ("apparel", None)], "name string, description string")
    once = D.insert_if_absent(stored, new, ["name"], "category_id")
    twice = D.insert_if_absent(once, new, ["name"], "category_id")
    assert sorted(r["name"] for r in twice.collect()) == ["Apparel", "apparel"]
    assert twice.filter(F.col("name") == "Apparel").first()["category_id"] > 5
