from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import quality as Q
from cartwheel.operators.facts import next_purchase_links
from cartwheel.operators.joins import WEEK_MICROS
from cartwheel.plans import jobs
from cartwheel.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_for(spark, small_dir)


def test_flat_columns_and_table_shapes(wh):
    got = {r["table_name"]: r["columns"] for r in Q.table_counts(wh).collect()}
    assert got == {
        "shop_events_flat": 68, "dim_date": 11, "dim_user": 10, "dim_device": 10, "dim_category": 3,
        "dim_product": 10, "dim_page": 6, "fact_sales": 10, "fact_events": 9,
    }


def test_build_is_clean(spark, small_dir, wh):
    assert Q.warehouse_duplicate_keys(wh).count() == 0
    assert Q.warehouse_orphan_keys(wh).count() == 0
    raw_cols = spark.read.parquet(f"{small_dir}/shop_events.parquet").columns
    assert {r["check"]: r["violations"] for r in Q.required_fields(raw_cols, wh).collect()} == {
        "event_params_present": 0, "dim_date.date": 0, "dim_user.user_key": 0, "dim_category.name": 0, "dim_product.valid_from": 0,
    }


def test_versions_never_overlap_or_gap(wh):
    p = wh.dim_product.select("sku", F.unix_micros("valid_from").alias("f"), F.unix_micros("valid_to").alias("t"), "is_current")
    rows = sorted(((r["sku"] or ""), r["f"], r["t"], r["is_current"]) for r in p.collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] == b[1] - 1 and not a[3]


def test_every_item_row_is_in_the_event_fact(wh):
    matched = wh.fact_events.count()
    assert matched >= wh.stg_items.count()


def test_link_matches_brute_force(wh):
    items = wh.stg_items.select("user_pseudo_id", "item_id", "event_timestamp", "event_name", "transaction_id").collect()
    lines = wh.fact_sales.join(wh.dim_product.select("product_id", "sku"), "product_id").select("order_id", "sku", "sale_id").collect()
    keys = {}
    for r in lines:
        keys.setdefault((r["order_id"], r["sku"]), []).append(r["sale_id"])
    cands = {}
    for r in items:
        if r["event_name"] == "purchase" and r["user_pseudo_id"] and r["item_id"] and (r["transaction_id"], r["item_id"]) in keys:
            k = (r["user_pseudo_id"], r["item_id"])
            cands.setdefault(k, []).append((r["event_timestamp"], min(keys[(r["transaction_id"], r["item_id"])])))
    got = next_purchase_links(wh.stg_items, wh.fact_sales, wh.dim_product).collect()
    assert len(got) == len(items)
    for r in got:
        t = r["event_timestamp"]
        hits = sorted(c for c in cands.get((r["user_pseudo_id"], r["item_id"]), []) if t <= c[0] <= t + WEEK_MICROS)
        assert r["purchase_timestamp"] == (hits[0][0] if hits else None)


def test_user_events_of_busiest_user(spark, small_dir, wh):
    rows = jobs.user_events(spark, small_dir)
    key = Q.busiest_user_key(wh)
    uid = wh.dim_user.filter(F.col("user_key") == key).first()["user_id"]
    assert rows.count() == wh.fact_events.filter(F.col("user_id") == uid).count() > 0


def test_checks_find_planted_faults(wh):
    user = wh.dim_user.limit(1)
    faulty = replace(
        wh,
        dim_user=wh.dim_user.unionByName(user).unionByName(user.withColumn("user_key", F.lit(None).cast("string"))),
        fact_sales=wh.fact_sales.unionByName(wh.fact_sales.limit(1).withColumn("product_id", F.lit(-5).cast("long"))),
    )
    assert [tuple(r) for r in Q.warehouse_duplicate_keys(faulty).collect()] == [("dim_user.user_key", user.first()["user_key"], 2)]
    assert [tuple(r) for r in Q.warehouse_orphan_keys(faulty).collect()] == [("fact_sales.product_id", -5, 1)]
    found = {r[0]: r[1] for r in Q.required_fields(["event_date"], faulty).collect()}
    assert found["event_params_present"] == 1 and found["dim_user.user_key"] == 1 and found["dim_date.date"] == 0
