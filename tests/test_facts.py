"""Sales lines and event rows of a few made-up events, with values worked out by hand."""

import json
from decimal import Decimal

from cartwheel.plans.refresh import described_events
from cartwheel.plans.warehouse import build_warehouse

DAY = 86_400_000_000
START = 1_604_224_800_000_000  # 2020-11-01 10:00 UTC


def test_events_link_to_sales_exactly_or_to_the_next_purchase(spark):
    def event(day, name, user, items, order=None, page="https://www.shop.example.com/a/?q=1"):
        listed = [dict(zip(("item_id", "price", "quantity", "item_revenue"), item)) for item in items]
        return (f"202011{day + 1:02}", START + day * DAY, name, user, order, page, json.dumps(listed))

    flat = spark.createDataFrame(
        [
            event(0, "view_item", "u1", [("A", 10)]),  # over seven days before the purchase
            event(2, "view_item", "u1", [("A", 10), ("C", 5)]),  # seven days before; C is never bought
            event(3, "add_to_cart", "u2", [("A", 12)], order="881"),  # another user, same order id
            event(5, "view_item", None, [("A", 10)], page=None),
            event(9, "purchase", "u1", [("A", 10, 2, 20), ("B", 7, 1.5, None)], order="8.81e2"),
            event(10, "view_item", "u1", [("A", 10)]),  # after the purchase
            event(11, "purchase", "u1", [("D", None, 1, 3)], order="882"),  # never priced, so no product
            event(12, "session_start", "u1", []),
        ],
        "event_date string, event_timestamp long, event_name string, user_pseudo_id string, transaction_id string, page_location string, items string",
    )
    tables = build_warehouse(flat).tables()
    sales = tables["fact_sales"].join(tables["dim_product"].select("product_id", "sku"), "product_id", "left")
    lines = {(r["order_id"], r["sku"]): (r["date_id"], r["quantity"], r["amount"], r["is_successful"], r["discount"]) for r in sales.collect()}
    assert lines == {
        ("881", "A"): (20201110, 2, Decimal(20), True, Decimal(0)),
        ("881", "B"): (20201110, 2, Decimal(7), True, Decimal(0)),
        ("882", None): (20201112, 1, Decimal(3), True, Decimal(0)),
    }
    rows = described_events(tables).selectExpr("date_id % 100 AS day", "event_type", "user_key", "url", "sku", "datediff(version_from, '2020-11-01') AS since", "linked")
    page = "shop.example.com/a"
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (1, "view_item", "u1", page, "A", 0, False),
        (3, "view_item", "u1", page, "A", 0, True),
        (3, "view_item", "u1", page, "C", 2, False),
        (4, "add_to_cart", "u2", page, "A", 3, True),
        (6, "view_item", None, None, "A", 5, False),
        (10, "purchase", "u1", page, "A", 5, True),
        (10, "purchase", "u1", page, "B", 9, True),
        (11, "view_item", "u1", page, "A", 5, False),
        (12, "purchase", "u1", page, None, None, False),
    ], key=str)
