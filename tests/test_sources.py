import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.plans import jobs
from cartwheel.functions.text import canonical_url
from cartwheel.sources import schemas
from cartwheel.sources.events import export_daily_shards, read_daily_shards
from cartwheel.sources.storage import materialize, new_table_path


def test_daily_shards_round_trip_and_partial_rewrite(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/shop_events.parquet")
    path = new_table_path(spark, "shards-test")
    summary = export_daily_shards(raw, path)
    back = read_daily_shards(spark, path).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert summary.agg(F.sum("rows")).first()[0] == raw.count()
    days = sorted(r[0] for r in raw.select("event_date").distinct().collect())
    first, second = days[0], days[1]
    # re-write one day with a single row: that day is replaced, every other day kept
    one = raw.filter(F.col("event_date") == first).limit(1)
    export_daily_shards(one, path)
    again = {r["event_date"]: r["rows"] for r in read_daily_shards(spark, path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")).collect()}
    assert again[first] == 1
    assert again[second] == raw.filter(F.col("event_date") == second).count()
    assert len(again) == len(days)


def test_materialize_keeps_the_first_snapshot(spark):
    path = f"{new_table_path(spark, 'snap-test')}-{uuid.uuid4().hex}"
    a = materialize(spark.range(3), path)
    b = materialize(spark.range(10), path)
    assert a.count() == 3 and b.count() == 3


def test_register_views_exposes_every_relation(spark, small_dir):
    counts = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, small_dir).collect()}
    assert set(counts) == {
        "stg_events", "stg_items", "dim_date", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page",
        "fact_sales", "fact_events", "week_calendar",
    }
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == counts["fact_sales"]
    again = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, small_dir).collect()}
    assert again == counts


def test_materialize_replaces_what_a_dead_write_left(spark):
    path = new_table_path(spark, "snap-dead")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert materialize(spark.range(10), path).count() == 10
    assert materialize(spark.range(2), path).count() == 10


def test_urls_are_cut_from_a_backslash(spark):
    rows = spark.createDataFrame([("https://www.A.com\\",), ("a.com\\x/y",), ("http://a.com//?q=1",)], "u string")
    assert [r[0] for r in rows.select(canonical_url(F.col("u"))).collect()] == ["a.com", "a.com", "a.com"]


def test_widest_types():
    def widest(a, b):
        return schemas.widest(StructType.fromDDL(f"x {a}")["x"].dataType, StructType.fromDDL(f"x {b}")["x"].dataType).simpleString()

    assert [widest(*p.split("|")) for p in ("int|bigint", "int|double", "bigint|double", "string|bigint", "float|double", "date|timestamp")] == [
        "bigint", "double", "string", "string", "double", "string",
    ]
    assert widest("struct<a: int, b: string>", "struct<b: int, c: date>") == "struct<a:int,b:string,c:date>"
    assert widest("array<int>", "array<string>") == "array<string>"


def test_rows_of_a_day_are_brought_together_before_shards_are_written(spark):
    path = new_table_path(spark, "shards")
    days = F.concat(F.lit("2020110"), (F.col("id") % 3 + 1).cast("string"))
    events = spark.range(0, 300, 1, 4).select(days.alias("event_date"), F.col("id").cast("string").alias("user_pseudo_id"))
    export_daily_shards(events, path)
    assert len(spark.read.parquet(path).inputFiles()) == 3  # not one file for each day and task
