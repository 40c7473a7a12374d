import uuid

from pyspark.sql import functions as F

from cartwheel.sources.storage import shared_root
from cartwheel.streaming.maintain import (
    ACTIVITY,
    DAILY_STATE,
    FIRST_PLACE,
    StateStore,
    _sum_daily,
    daily_sales_from_state,
    flat_event_stream,
    run_stream,
    weekly_conversion_from_state,
)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), DAILY_STATE)


def test_compaction_and_replays_never_double_count(spark):
    from decimal import Decimal

    store = StateStore(spark, f"{shared_root(spark)}/state-test-{uuid.uuid4().hex}", compact_every=2)
    batches = [
        _rows(spark, (20201101, "o1", 1, 2, Decimal("10"))),
        _rows(spark, (20201101, "o1", 1, 1, Decimal("5")), (20201102, "o2", 2, 2, Decimal("7"))),
        _rows(spark, (20201102, "o2", 1, None, Decimal("1"))),
    ]
    for i, b in enumerate(batches):
        store.put("sales", i, b)
        store.compact("sales", DAILY_STATE, _sum_daily, i)
    # batches 0 and 1 are folded; replaying batch 1 must not add it again
    store.put("sales", 1, batches[1])
    store.compact("sales", DAILY_STATE, _sum_daily, 1)
    got = {r["date_id"]: (r["lines"], r["orders"], r["units"], r["revenue"]) for r in daily_sales_from_state(store.get("sales", DAILY_STATE)).collect()}
    assert got == {20201101: (2, 1, 3, Decimal("15.000000")), 20201102: (3, 1, 2, Decimal("8.000000"))}
    # replaying the newest, unfolded batch overwrites its own folder
    store.put("sales", 2, batches[2])
    again = daily_sales_from_state(store.get("sales", DAILY_STATE)).filter(F.col("date_id") == 20201102).first()
    assert again["lines"] == 3


def test_one_batch_takes_many_small_files(spark):
    run = f"{shared_root(spark)}/stream-test-{uuid.uuid4().hex}"
    spark.range(40).repartition(5).write.parquet(f"{run}/landing")
    rows = []
    stream = flat_event_stream(spark, f"{run}/landing", spark.range(0).schema)
    run_stream(stream, lambda batch, batch_id: rows.append(batch.count()), f"{run}/checkpoint")
    assert rows == [40]


def test_weekly_conversion_sends_no_users_through_the_driver(spark):
    first = spark.createDataFrame([("a", (2, "page_view", "Peru")), ("a", (1, "page_view", "Chile")), ("b", (1, "page_view", None))], FIRST_PLACE)
    activity = spark.createDataFrame([(20201103, "a", True, False), (20201104, "a", True, True), (20201103, "b", True, True)], ACTIVITY)
    result = weekly_conversion_from_state(first, activity)
    assert [(r["visitors"], r["buyers"]) for r in result.collect()] == [(1, 2)]
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
