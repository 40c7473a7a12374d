"""Queries without reference SQL, against brute-force versions or exact counts."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from cartwheel.plans import jobs
from cartwheel.plans.reference_sql import warehouse_ctes


def _python_text(value):
    if value is None:
        return None
    for slot in ("string_value", "int_value", "float_value", "double_value"):
        v = value[slot]
        if v is not None:
            return v if isinstance(v, str) else repr(v) if isinstance(v, float) else str(v)
    return json.dumps({k: None for k in ("string_value", "int_value", "float_value", "double_value")})


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small_dir}/{f}')")
    return con


def test_facts_match_sql_rebuild_apart_from_row_ids(spark, small_dir, duck):
    sales_cols = "device_id, date_id, product_id, user_id, order_id, quantity, amount"
    want = duck.execute(f"WITH {warehouse_ctes()} SELECT {sales_cols} FROM fact_sales").fetchall()
    got = jobs.fact_sales(spark, small_dir).select(*sales_cols.split(", ")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    event_cols = "device_id, date_id, page_id, product_id, user_id, event_type, quantity"
    want = duck.execute(f"WITH {warehouse_ctes()} SELECT {event_cols}, sale_id IS NOT NULL FROM fact_events").fetchall()
    got = jobs.fact_events(spark, small_dir).select(*event_cols.split(", "), F.col("sale_id").isNotNull()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_estimates_stay_within_their_bounds(spark, small_dir):
    exact = {r["country"]: (r["visitors"], r["buyers"]) for r in jobs.conversion_by_country(spark, small_dir).collect()}
    approx = {r["country"]: (r["visitors"], r["buyers"]) for r in jobs.approx_conversion_by_country(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for country, (v, b) in exact.items():
        av, ab = approx[country]
        assert abs(av - v) <= 0.05 * v and abs(ab - b) <= 0.05 * max(b, 1)
    weekly = jobs.approx_weekly_visitors(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/shop_events.parquet")
    assert sum(r["events"] for r in weekly) == raw.count()


def test_end_to_end_produces_all_reports(spark, small_dir):
    rows = {r["report"]: r["rows"] for r in jobs.end_to_end_reports(spark, small_dir).collect()}
    assert len(rows) == 22 and rows["average_ticket"] == 1
    assert spark.sql("SELECT count(*) FROM fact_events").first()[0] > 0
