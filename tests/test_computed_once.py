from pyspark.sql import functions as F

from cartwheel.plans.warehouse import build_warehouse


def test_events_still_to_be_computed_are_computed_once(spark, small_dir):
    flat = spark.read.parquet(f"{small_dir}/shop_events_flat.parquet")
    seen = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda day: seen.add(1) or day).asNondeterministic()
    build_warehouse(flat.withColumn("event_date", counted("event_date")).repartition(1))
    assert seen.value == flat.count()
