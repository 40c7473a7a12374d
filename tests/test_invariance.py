"""Results do not depend on how the input is split."""

from cartwheel.operators import reports as R
from cartwheel.plans.warehouse import build_warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_build_and_reports_ignore_input_partitioning(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    a = build_warehouse(flat)
    b = build_warehouse(flat.repartition(5).sortWithinPartitions("event_name"))
    for name in ("dim_date", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page"):
        assert _rows(getattr(a, name)) == _rows(getattr(b, name)), name
    sales_cols = [c for c in a.fact_sales.columns if c != "sale_id"]
    assert _rows(a.fact_sales.select(*sales_cols)) == _rows(b.fact_sales.select(*sales_cols))
    for report in (R.best_sellers, R.abandoned_products_weekly, R.weekly_conversion, R.bought_together, R.abandonment_weekly):
        assert _rows(report(a)) == _rows(report(b)), report.__name__
