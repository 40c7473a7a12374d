from decimal import Decimal

from pyspark.sql import functions as F
from cartwheel.operators.staging import explode_items, parse_items, stage_events


def test_parse_items_rejects_non_lists_and_non_strict_json(spark):
    texts = [None, "", "null", "{}", "[bad", '[{"item_id": "x", "price": NaN}]', '[{"item_id": "a"}] junk', "  []"]
    df = spark.createDataFrame([(t,) for t in texts], "items string")
    assert [r[0] for r in df.select(F.size(parse_items(F.col("items")))).collect()] == [0] * len(texts)


def test_parse_items_reads_bare_and_quoted_numbers(spark):
    df = spark.createDataFrame([('[{"item_id": 7, "price": "10.5", "quantity": 2, "item_revenue": "x"}]',)], "items string")
    item = df.select(parse_items(F.col("items"))[0].alias("i")).first()["i"]
    assert item["item_id"] == "7"
    assert item["price"] == Decimal("10.500000")
    assert item["quantity"] == Decimal("2.000000")
    assert item["item_revenue"] is None


def test_stage_and_explode(spark):
    cols = "event_date string, event_timestamp long, event_name string, user_pseudo_id string, items string, platform string, transaction_id string, engagement_time_msec string, value string, device_category string"
    rows = [
        ("20201101", 1, "purchase", "u1", '[{"item_id": "s1", "price": 10}, {"item_id": "s1", "price": 10}]', "", "881281.0", "", "x", ""),
        ("20201101", 2, "view_item", "u1", "[]", "WEB", None, "15", "12.5", "mobile"),
    ]
    staged = stage_events(spark.createDataFrame(rows, cols))
    s = staged.orderBy("event_timestamp").collect()
    assert s[0]["platform"] is None and s[0]["transaction_id"] == "881281"
    assert s[0]["engagement_time_msec"] == 0 and s[1]["engagement_time_msec"] == 15
    assert s[0]["value"] is None and s[1]["value"] == Decimal("12.500000")
    assert s[0]["device"]["category"] is None and s[1]["device"]["category"] == "mobile"
    items = explode_items(staged).orderBy("pos").collect()
    assert [(r["pos"], r["item_id"]) for r in items] == [(0, "s1"), (1, "s1")]
