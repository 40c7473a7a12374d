import random
from decimal import Decimal

from cartwheel.operators import reports as R
from tests.helpers import event, make_warehouse, product, sale, user


def test_weekly_ticket_trend_skips_missing_weeks(spark):
    # Mondays of four consecutive weeks; the third week has no sales
    sales = [sale(1, 20201102, 1, 1, "o1", 10), sale(2, 20201109, 1, 1, "o2", 20), sale(3, 20201123, 1, 1, "o3", 60)]
    wh = make_warehouse(spark, fact_sales=sales, dates=[20201116])
    rows = R.weekly_ticket_trend(wh).collect()
    assert [r["moving_avg_3"] for r in rows] == [Decimal("10.00"), Decimal("15.00"), Decimal("30.00")]
    assert [r["delta_pct"] for r in rows] == [None, Decimal("100.00"), Decimal("200.00")]


def test_top_categories_rank_month_number_across_years(spark):
    sales = [sale(1, 20200115, 1, 1, "o1", 30), sale(2, 20210115, 1, 1, "o2", 10)]
    wh = make_warehouse(
        spark, fact_sales=sales, dim_product=[product(1, "p", category_id=7)], dim_category=[(7, "c", None)]
    )
    rows = R.top_categories_by_month(wh).collect()
    assert [(r["year"], r["rank"], r["revenue_pct"]) for r in rows] == [(2020, 1, Decimal("75.00")), (2021, 2, Decimal("25.00"))]


def test_abandonment_counts_user_as_both(spark):
    events = [event(1, 5, 20201101, 1, 1, "begin_checkout"), event(2, None, 20201101, 1, 1, "begin_checkout")]
    wh = make_warehouse(spark, fact_events=events)
    r = R.abandonment_total(wh).first()
    assert (r["checkout_users"], r["purchased_users"], r["abandoned_users"], r["abandonment_pct"]) == (1, 1, 1, Decimal("100.00"))


def test_conversion_by_country_month_repeats_all_time_rate(spark):
    users = [user(1, "a", "X"), user(2, "b", "X")]
    wh = make_warehouse(spark, dim_user=users, fact_sales=[sale(1, 20201105, 1, 1, "o", 5)], dates=[20201201])
    rows = sorted((r["year"], r["month"], r["conversion_pct"]) for r in R.conversion_by_country_month(wh).collect())
    assert rows == [(2020, 11, Decimal("50.00")), (2020, 12, Decimal("50.00"))]


def test_conversion_by_source_credits_every_source(spark):
    staged = [("20201101", "a", "x", None), ("20201101", "a", None, None)]
    wh = make_warehouse(spark, stg_events=staged, dim_user=[user(1, "a")], fact_sales=[sale(1, 20201101, 1, 1, "o", 5)])
    got = {r["source"]: (r["visitors"], r["buyers"]) for r in R.conversion_by_source(wh).collect()}
    assert got == {"x": (1, 1), None: (1, 0)}


def test_abandoned_monthly_rank_delta_skips_absent_months(spark):
    # product 1 ranks 12th in November (11 products abandon more), is absent in December, ranks 3rd in January
    events, eid = [], 0

    def carts(pid, n, date_id):
        nonlocal eid
        for _ in range(n):
            eid += 1
            events.append(event(eid, None, date_id, pid, 1, "add_to_cart"))

    for pid in range(2, 13):
        carts(pid, 5, 20201110)
    carts(1, 1, 20201110)
    carts(2, 1, 20201210)
    carts(20, 9, 20210110)
    carts(21, 8, 20210110)
    carts(1, 3, 20210110)
    products = [product(p, f"p{p}") for p in [1, *range(2, 13), 20, 21]]
    wh = make_warehouse(spark, fact_events=events, dim_product=products)
    jan = {r["product_id"]: (r["rank"], r["rank_delta"]) for r in R.abandoned_products_monthly(wh).collect() if r["year"] == 2021}
    assert jan[1] == (3, 9)


def test_bought_together_counts_distinct_orders_by_name(spark):
    sales = [sale(1, 20201101, 1, 1, "o1", 1), sale(2, 20201101, 2, 1, "o1", 1), sale(3, 20201101, 3, 1, "o1", 1),
             sale(4, 20201101, 1, 1, "o2", 1), sale(5, 20201101, 2, 1, "o2", 1)]
    wh = make_warehouse(spark, fact_sales=sales, dim_product=[product(1, "b"), product(2, "a"), product(3, "a")])
    got = {(r["product_a"], r["product_b"]): r["orders_together"] for r in R.bought_together(wh).collect()}
    assert got == {("a", "b"): 2, ("a", "a"): 1}


def test_bought_together_large_orders_without_pairs(spark):
    # order L holds all five products, the others two each
    sales, sid = [], 0
    for order, pids in {"o1": [1, 2], "o2": [1, 2], "o3": [2, 3], "o4": [3, 4], "L": [1, 2, 3, 4, 5]}.items():
        for pid in pids:
            sid += 1
            sales.append(sale(sid, 20201101, pid, 1, order, 1))
    products = [product(1, "a"), product(2, "b"), product(3, "c"), product(4, "d"), product(5, "a")]
    wh = make_warehouse(spark, fact_sales=sales, dim_product=products)
    exact = {(r["product_a"], r["product_b"]): r["orders_together"] for r in R.bought_together(wh, 3).collect()}
    assert exact == {("a", "b"): 3, ("b", "c"): 2, ("c", "d"): 2}


def test_bought_together_equals_all_pairs(spark):
    """Made-up orders, a few of them with every product; several products share a name."""
    draw = random.Random(8)
    names = {p: f"n{p % 23}" for p in range(40)}
    orders = {f"o{i}": set(draw.choices(range(40), weights=range(1, 41), k=draw.randint(1, 5))) for i in range(150)}
    for huge in range(4):
        wanted = {}
        for held in orders.values():
            for pair in {tuple(sorted((names[a], names[b]))) for a in held for b in held if a != b}:
                wanted[pair] = wanted.get(pair, 0) + 1
        lines = [(i, 20201101, p, 1, order, 5) for i, (order, p) in enumerate((o, p) for o, held in orders.items() for p in held)]
        wh = make_warehouse(spark, dim_product=[product(p, name) for p, name in names.items()], fact_sales=[sale(*x) for x in lines])
        for n in (3, 400):
            got = [tuple(r) for r in R.bought_together(wh, n).collect()]
            assert got == sorted(((*p, k) for p, k in wanted.items()), key=lambda r: (-r[2], r[0], r[1]))[:n]
        orders[f"huge{huge}"] = set(range(40))

def test_checkout_funnel_counts_users_per_step(spark):
    wh = make_warehouse(spark, dates=[20201102])
    rows = spark.createDataFrame(
        [("20201102", u, e) for u, e in [("a", "view_item"), ("b", "view_item"), ("c", "view_item"), ("d", "view_item"),
                                         ("a", "add_to_cart"), ("b", "add_to_cart"), ("a", "begin_checkout"),
                                         ("a", "purchase"), ("a", "purchase"), (None, "purchase")]],
        "event_date string, user_pseudo_id string, event_name string",
    )
    wh.stg_events = rows
    r = R.checkout_funnel(wh).first()
    assert (r["viewers"], r["carters"], r["checkouts"], r["buyers"]) == (4, 2, 1, 1)
    assert (r["cart_pct"], r["checkout_pct"], r["purchase_pct"]) == (Decimal("50.00"), Decimal("50.00"), Decimal("100.00"))


def test_session_engagement_by_first_event_week(spark):
    cols = "event_date string, event_timestamp long, user_pseudo_id string, ga_session_id string, session_engaged string, engagement_time_msec string"
    flat = spark.createDataFrame(
        [
            # session s1 starts on Sunday 2020-11-08 (week 45) and runs into Monday
            ("20201108", 1, "u", "s1", "0", "100"),
            ("20201109", 2, "u", "s1", "1", ""),
            ("20201109", 3, "u", "s2", None, "50"),
            ("20201109", 4, "v", "s2", "0", None),
            ("20201109", 5, None, "s3", "1", "999"),
        ],
        cols,
    )
    rows = {(r["year"], r["week"]): r for r in R.session_engagement(flat).collect()}
    assert (rows[(2020, 45)]["sessions"], rows[(2020, 45)]["engaged_sessions"]) == (1, 1)
    assert rows[(2020, 45)]["avg_engagement_msec"] == Decimal("100.00")
    w46 = rows[(2020, 46)]
    assert (w46["sessions"], w46["engaged_sessions"], w46["engagement_pct"], w46["avg_engagement_msec"]) == (2, 0, Decimal("0.00"), Decimal("25.00"))
