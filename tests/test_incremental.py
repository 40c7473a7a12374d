from pyspark.sql import functions as F

from cartwheel.operators import dimensions as D
from cartwheel.operators.staging import explode_items, stage_events
from cartwheel.plans import incremental as INC
from cartwheel.plans.jobs import event_dates
from cartwheel.plans.warehouse import warehouse_for

VERSION_KEY = ("sku", "valid_from", "valid_to", "price", "name", "brand", "category_name", "is_current", "price_changed")


def _history_rows(df):
    return sorted(tuple(r[c] for c in VERSION_KEY) for r in df.collect())


def test_merged_history_equals_full_rebuild(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    items = explode_items(stage_events(flat)).cache()
    full = _history_rows(INC.product_history(items))
    dates = event_dates(flat)
    for cut in (dates[0], dates[len(dates) // 3], dates[-2]):
        before = items.filter(F.col("event_date") <= cut)
        after = items.filter(F.col("event_date") > cut)
        history = D.with_surrogate_key(INC.product_history(before), "product_id").select(*INC.VERSION_COLUMNS).cache()
        merged = INC.merge_product_versions(history, after)
        assert _history_rows(merged) == full, cut
        assert merged.select("product_id").distinct().count() == merged.count()


def test_day_by_day_load_equals_full_build(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    dates = event_dates(flat)
    loader = INC.IncrementalSales(spark)
    half = len(dates) // 2
    for batch in (dates[half:], dates[:half], dates[half:half + 2]):
        loader.load(flat.filter(F.col("event_date").isin(batch)))
    wh = warehouse_for(spark, small_dir)
    cols = [c for c in wh.fact_sales.columns if c != "sale_id"]
    full = sorted(map(tuple, wh.fact_sales.select(*cols).collect()), key=str)
    fact = loader.fact()
    got = sorted(map(tuple, fact.select(*cols).collect()), key=str)
    assert got == full
    assert fact.select("sale_id").distinct().count() == fact.count()


def test_redelivered_day_keeps_ids_and_replaces_lines(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    buying_days = sorted(
        r[0] for r in flat.filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .select("event_date").distinct().collect()
    )
    day = buying_days[0]
    loader = INC.IncrementalSales(spark)
    first = loader.load(flat)
    total = first.count()
    before = {r["sale_id"] for r in first.filter(F.col("date_id") == int(day)).collect()}
    assert before
    again = loader.load(flat.filter(F.col("event_date") == day))
    assert {r["sale_id"] for r in again.filter(F.col("date_id") == int(day)).collect()} == before
    assert again.count() == total
    # the same day delivered without its purchases loses its lines; other days stay
    fewer = loader.load(flat.filter((F.col("event_date") == day) & (F.col("event_name") != "purchase")))
    assert fewer.filter(F.col("date_id") == int(day)).count() == 0
    assert fewer.count() == total - len(before)


def test_merges_are_idempotent(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    staged = stage_events(flat)
    items = explode_items(staged)
    cases = [
        (spark.read.parquet(f"{small_dir}/prior_users.parquet"), lambda t: INC.merge_new_users(t, staged)),
        (spark.read.parquet(f"{small_dir}/prior_categories.parquet"), lambda t: INC.merge_new_categories(t, items)),
        (spark.read.parquet(f"{small_dir}/prior_pages.parquet"), lambda t: INC.upsert_pages(t, staged)),
    ]
    for stored, merge in cases:
        once = merge(stored).cache()
        twice = merge(once)
        assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
        prior = {tuple(r) for r in stored.collect()}
        ids = [r[0] for r in once.collect()]
        assert len(ids) == len(set(ids))
        if "page_title" not in stored.columns:
            assert prior <= {tuple(r) for r in once.collect()}
        once.unpersist()


def test_a_new_loader_goes_on_where_the_last_one_ended(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    dates = event_dates(flat)
    half = len(dates) // 2
    location = INC.IncrementalSales(spark).location
    first = INC.IncrementalSales(spark, location).load(flat.filter(F.col("event_date").isin(dates[:half])))
    ids = {r["sale_id"] for r in first.select("sale_id").collect()}
    INC.IncrementalSales(spark, location).load(flat.filter(F.col("event_date").isin(dates[half:])))
    fact = INC.IncrementalSales(spark, location).fact()
    full = warehouse_for(spark, small_dir).fact_sales
    cols = [c for c in full.columns if c != "sale_id"]
    assert sorted(map(tuple, fact.select(*cols).collect()), key=str) == sorted(map(tuple, full.select(*cols).collect()), key=str)
    now = [r["sale_id"] for r in fact.select("sale_id").collect()]
    assert ids and ids <= set(now) and len(set(now)) == len(now)


def test_lines_without_a_valid_date_are_kept_apart(spark, small_dir):
    """Two made-up invalid dates, delivered one after the other."""
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet").where("event_name = 'purchase'")
    loader = INC.IncrementalSales(spark)
    first, second = (flat.withColumn("event_date", F.lit(day)) for day in ("2020113", "no day"))
    lines = loader.load(first).count()
    assert lines and loader.load(second).count() == 2 * lines
    assert loader.load(first).count() == loader.fact().where("date_id IS NULL").count() == 2 * lines
