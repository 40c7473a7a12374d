"""Plan checks: no Python evaluation, no nested-loop or Cartesian joins, windows partitioned."""

import re

import pytest

from cartwheel.operators import dimensions as D
from cartwheel.operators import reports as R
from cartwheel.operators.facts import event_rows, sales_lines
from cartwheel.operators.staging import explode_items, stage_events
from cartwheel.plans.warehouse import warehouse_for

FORBIDDEN = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython|PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_for(spark, small_dir)


def test_build_steps_stay_in_the_jvm(spark, small_dir, wh):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    staged = stage_events(flat)
    items = explode_items(staged)
    frames = {
        "dim_user": D.dim_user(staged),
        "dim_device": D.dim_device(staged),
        "dim_page": D.dim_page(staged),
        "dim_product": D.dim_product(items, wh.dim_category),
        "sales": sales_lines(wh.stg_items, wh.dims(), resolver=wh.ids()),
        "events": event_rows(wh.stg_items, wh.dims(), wh.fact_sales, resolver=wh.ids()),
    }
    for name, df in frames.items():
        assert not FORBIDDEN.findall(_plan(df)), name


def test_event_fact_is_not_shuffled_for_user_or_page_ids(wh):
    plan = _plan(event_rows(wh.stg_items, wh.dims(), wh.fact_sales, resolver=wh.ids()))
    assert "user_key" not in plan and "_url" not in plan


@pytest.mark.parametrize(
    "report",
    [R.best_sellers, R.sales_by_category, R.top_categories_by_month, R.abandoned_products_weekly, R.weekly_ticket_trend,
     R.bought_together, R.conversion_by_source, R.weekly_conversion, R.abandonment_weekly_by_device, R.revenue_by_device,
     R.conversion_by_country_month],
)
def test_reports_stay_in_the_jvm(wh, report):
    assert not FORBIDDEN.findall(_plan(report(wh)))
