import datetime

from pyspark.sql import functions as F

from cartwheel.operators import approx

EVENTS = "event_date string, user_pseudo_id string"


def test_periods_are_answered_from_daily_summaries(spark):
    rows = [("20210101", "a"), ("20210101", "b"), ("20210101", "a"), ("20210107", "a"), ("20210108", None), ("20210129", "c"), ("2021-01-02", "d"), (None, "e")]
    daily = approx.daily_browsers(spark.createDataFrame(rows, EVENTS))
    want = [(1, 2.0, 2.0, 2.0), (7, 1.0, 2.0, 2.0), (8, 0.0, 1.0, 2.0), (29, 1.0, 1.0, 2.0)]
    for summaries in (daily, daily.unionByName(daily)):  # a day delivered twice counts no browser twice
        found = approx.active_browsers(summaries).orderBy("day").collect()
        assert [(r["day"].day, r["active_1"], r["active_7"], r["active_28"]) for r in found] == want


def test_many_browsers_are_estimated_closely(spark):
    day = F.date_add(F.lit(datetime.date(2021, 1, 1)), (F.col("id") % 40).cast("int"))
    events = spark.range(200_000).select(F.date_format(day, "yyyyMMdd").alias("event_date"), (F.col("id") % 70_001).cast("string").alias("user_pseudo_id"))
    daily = approx.daily_browsers(events)
    exact = events.groupBy(F.substring("event_date", 5, 2).cast("int").alias("month")).agg(F.countDistinct("user_pseudo_id").alias("exact"), F.count("*").alias("n"))
    for row in approx.visitors_by(daily, F.month("day").alias("month")).join(exact, "month").collect():
        assert abs(row["visitors"] / row["exact"] - 1) < 0.05 and row["events"] == row["n"]
    last = approx.active_browsers(daily, [28]).orderBy(F.desc("day")).first()
    exact = events.where("event_date > '20210112'").select("user_pseudo_id").distinct().count()
    assert abs(last["active_28"] / exact - 1) < 0.05


def test_no_events_give_no_days(spark):
    assert approx.active_browsers(approx.daily_browsers(spark.createDataFrame([], EVENTS))).count() == 0
