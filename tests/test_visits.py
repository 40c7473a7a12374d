import datetime
from decimal import Decimal

from cartwheel.operators import quality as Q
from tests.helpers import make_warehouse, sale

RAW = (
    "event_date string, event_timestamp long, event_name string, user_pseudo_id string, "
    "event_params array<struct<key: string, value: struct<string_value: string, int_value: long, float_value: double, double_value: double>>>, "
    "ecommerce struct<purchase_revenue: double>"
)
STAGED = (
    "event_name string, user_pseudo_id string, event_timestamp long, source string, medium string, campaign string, "
    "transaction_id string, items array<struct<price: decimal(18,6), item_revenue: decimal(18,6)>>"
)


def raw(ts, name, user, session=None, page=None, source=None, revenue=None, date="20201102"):
    params = [("ga_session_id", (None, session, None, None))] if session is not None else []
    params += [(k, (v, None, None, None)) for k, v in (("page_location", page), ("source", source)) if v is not None]
    return (date, ts, name, user, params, (revenue,))


def test_orders_are_compared_with_the_reported_revenue(spark):
    flat = [("purchase", "7.0", 10.0), ("purchase", "7", float("nan")), ("purchase", "x", None), ("purchase", " ", 9.0), ("view_item", "7", 1.0)]
    rows = spark.createDataFrame(flat, "event_name string, transaction_id string, ecommerce_purchase_revenue double")
    wh = make_warehouse(spark, fact_sales=[sale(1, 20201101, 1, 1, "7", 4), sale(2, 20201101, 1, 1, "7", 5)])
    found = Q.reconcile_order_revenue(rows, wh.fact_sales).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [("7", 2, 2, Decimal(9), Decimal(10), Decimal(-1)), ("x", 1, 0, None, None, Decimal(0))]
