"""Streaming maintenance of daily sales, weekly conversion and weekly checkout abandonment.

Flat events arrive as files in a landing folder and are read with Structured
Streaming. Each micro-batch is reduced to compact state rows (sales per day and
order, per-user first place and weekly activity, checkout and purchase item rows)
written under ``state/<name>/batch_id=<id>``. Writing a batch's state overwrites that
batch's folder, so a micro-batch replayed after a failure leaves the same state, and
the checkpoint makes a restarted query resume after the last committed batch.
After every batch the published result is recomputed from the state, which is far
smaller than the events, and replaces the stored result. Late rows simply add state,
so every day or week they touch is revised, never duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.calendar import date_id, day_from_date_id, report_week, report_year
from cartwheel.functions.numeric import pct
from cartwheel.operators.joins import link_in_window
from cartwheel.operators.reports import _abandonment
from cartwheel.operators.staging import explode_items, stage_events
from cartwheel.sources.storage import replace_table


def flat_event_stream(spark: SparkSession, landing: str, schema: T.StructType, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Flat events arriving as Parquet files in ``landing``, oldest file first.

    A micro-batch takes all waiting files up to ``bytes_per_batch``, and one file at least. Every batch revises the
    published result, so their number follows the amount of data, not the number of files it comes in.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


class StateStore:
    """Per-batch state folders of one streaming job, plus its published result.

    Every ``compact_every`` batches the batch folders of a state are folded into one
    base with that state's own reducer (sums, minima or distinct rows), so the number
    of folders a recomputation reads stays bounded. A base records the last batch it
    holds (``base-<id>``); reads take the newest base plus later batch folders, and a
    batch replayed after it was folded is skipped, so nothing is counted twice. Old
    bases and folded batch folders, which this store wrote itself, are then removed.
    """

    def __init__(self, spark: SparkSession, location: str, compact_every: int = 20):
        self.spark = spark
        self.location = location.rstrip("/")
        self.compact_every = compact_every

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _bases(self, name: str) -> list[int]:
        """Batch ids of the complete bases of ``name``, oldest first."""
        pattern, fs = self._fs(f"{self.location}/base-*/{name}/_SUCCESS")
        found = fs.globStatus(pattern) or []
        ids = []
        for st in found:
            folder = st.getPath().getParent().getParent().getName()
            ids.append(int(folder.split("-", 1)[1]))
        return sorted(ids)

    def put(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Store a batch's state rows and return them read back, until the batch is folded."""
        bases = self._bases(name)
        if bases and batch_id <= bases[-1]:
            return df  # a replay of a batch already folded into the base
        return replace_table(df, f"{self.location}/state/{name}/batch_id={batch_id}")

    def get(self, name: str, schema: T.StructType) -> DataFrame:
        """All state rows of ``name``: the newest base plus every batch folder after it."""
        parts = []
        bases = self._bases(name)
        upto = bases[-1] if bases else -1
        if bases:
            parts.append(self.spark.read.schema(schema).parquet(f"{self.location}/base-{upto}/{name}"))
        batches = f"{self.location}/state/{name}"
        if self._exists(batches):
            with_id = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
            rows = self.spark.read.schema(with_id).parquet(batches).filter(F.col("batch_id") > upto)
            parts.append(rows.select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self, name: str, schema: T.StructType, reduce_state: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Fold the state of ``name`` into a new base when ``batch_id`` closes a compaction round."""
        if (batch_id + 1) % self.compact_every:
            return
        previous = self._bases(name)
        if previous and previous[-1] >= batch_id:
            return
        folded = reduce_state(self.get(name, schema)).select(*schema.fieldNames())
        folded.write.mode("overwrite").parquet(f"{self.location}/base-{batch_id}/{name}")
        for old in previous:
            p, fs = self._fs(f"{self.location}/base-{old}/{name}")
            fs.delete(p, True)
        for st in self._batch_folders(name):
            if int(st.getPath().getName().split("=", 1)[1]) <= batch_id:
                st.getPath().getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(st.getPath(), True)

    def _batch_folders(self, name: str):
        pattern, fs = self._fs(f"{self.location}/state/{name}/batch_id=*")
        return fs.globStatus(pattern) or []

    def publish(self, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{self.location}/result")

    def publish_days(self, df: DataFrame, days: list) -> None:
        """Replace only the listed day partitions of the stored result (dynamic overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("date_id").parquet(f"{self.location}/result")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/result")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in micro-batches, committing progress to ``checkpoint``."""
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------------ daily sales

DAILY_STATE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 6)),
    ]
)


def daily_sales_state(batch: DataFrame) -> DataFrame:
    """Sales lines of a batch summed per (day, order)."""
    items = explode_items(stage_events(batch))
    lines = items.filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()).select(
        date_id(F.col("event_date")).alias("date_id"),
        F.col("transaction_id").alias("order_id"),
        F.round(F.col("quantity"), 0).cast("long").alias("quantity"),
        F.coalesce(F.col("item_revenue"), F.col("price")).cast("decimal(18,6)").alias("amount"),
    )
    return lines.groupBy("date_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("amount").cast("decimal(38,6)").alias("revenue"),
    )


def daily_sales_from_state(state: DataFrame) -> DataFrame:
    """Per-day lines, distinct orders, units and revenue from accumulated (day, order) state."""
    per_order = state.groupBy("date_id", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("date_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )


def _sum_daily(state: DataFrame) -> DataFrame:
    return state.groupBy("date_id", "order_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )


def stream_daily_sales(stream: DataFrame, location: str, checkpoint: str, *, compact_every: int = 20) -> DataFrame:
    """Maintain per-day sales totals from a stream of flat events; returns the stored totals.

    The stored totals are partitioned by date_id and updated in place: each batch
    rewrites only the days it brought lines for, recomputed from the state of those days.
    """
    store = StateStore(stream.sparkSession, location, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = store.put("sales", batch_id, daily_sales_state(batch))
        # only the days this batch touched are recomputed and rewritten
        days = [r[0] for r in state.select("date_id").distinct().collect()]
        store.compact("sales", DAILY_STATE, _sum_daily, batch_id)
        if not days:
            return
        touched = F.col("date_id").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("date_id").isNull()
        store.publish_days(daily_sales_from_state(store.get("sales", DAILY_STATE).filter(touched)), days)

    run_stream(stream, handle, checkpoint)
    return store.result().select("date_id", "lines", "orders", "units", "revenue")


# ------------------------------------------------------------------ weekly conversion

FIRST_PLACE = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("first", T.StructType([
            T.StructField("event_timestamp", T.LongType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("country", T.StringType()),
        ])),
    ]
)
ACTIVITY = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("visited", T.BooleanType()),
        T.StructField("bought", T.BooleanType()),
    ]
)


def conversion_state(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user earliest place and per-(day, user) item and purchase activity of a batch."""
    staged = stage_events(batch).filter(F.col("user_pseudo_id").isNotNull())
    first = staged.groupBy("user_pseudo_id").agg(
        F.min(F.struct("event_timestamp", "event_name", F.col("geo.country").alias("country"))).alias("first")
    )
    items = explode_items(staged)
    activity = items.groupBy(date_id(F.col("event_date")).alias("date_id"), "user_pseudo_id").agg(
        F.lit(True).alias("visited"),
        F.max((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()).alias("bought"),
    )
    return first, activity


def weekly_conversion_from_state(first: DataFrame, activity: DataFrame) -> DataFrame:
    """Weekly visitors, buyers and conversion from accumulated state.

    Every batch joins all users seen so far with their place, so both sides are shuffled: a broadcast would send
    every user through the driver, batch after batch.
    """
    place = first.groupBy("user_pseudo_id").agg(F.min("first").alias("first")).select(
        "user_pseudo_id", F.col("first.country").alias("country")
    )
    day = day_from_date_id(F.col("date_id"))
    act = activity.filter(F.col("date_id").isNotNull()).select(
        report_year(day).alias("year"), report_week(day).alias("week"), "user_pseudo_id", "visited", "bought"
    )
    per_user = act.groupBy("year", "week", "user_pseudo_id").agg(
        F.max("visited").alias("visited"), F.max("bought").alias("bought")
    ).join(place.hint("merge"), "user_pseudo_id", "left")
    g = per_user.groupBy("year", "week").agg(
        F.count(F.when(F.col("visited") & F.col("country").isNotNull(), F.lit(1))).alias("visitors"),
        F.count(F.when(F.col("bought"), F.lit(1))).alias("buyers"),
    ).filter((F.col("visitors") > 0) | (F.col("buyers") > 0))
    return g.select(
        "year", "week", F.col("visitors").cast("long"), F.col("buyers").cast("long"),
        pct(F.col("buyers"), F.col("visitors")).alias("conversion_pct"),
    )


def stream_weekly_conversion(stream: DataFrame, location: str, checkpoint: str, *, compact_every: int = 20) -> DataFrame:
    """Maintain weekly visitors (with a known country), buyers and conversion from a stream of flat events."""
    store = StateStore(stream.sparkSession, location, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first, activity = conversion_state(batch)
        store.put("first_place", batch_id, first)
        store.put("activity", batch_id, activity)
        store.compact("first_place", FIRST_PLACE, lambda s: s.groupBy("user_pseudo_id").agg(F.min("first").alias("first")), batch_id)
        store.compact(
            "activity", ACTIVITY,
            lambda s: s.groupBy("date_id", "user_pseudo_id").agg(F.max("visited").alias("visited"), F.max("bought").alias("bought")),
            batch_id,
        )
        store.publish(weekly_conversion_from_state(store.get("first_place", FIRST_PLACE), store.get("activity", ACTIVITY)))

    run_stream(stream, handle, checkpoint)
    return store.result()


# ------------------------------------------------------------------ weekly abandonment

CHECKOUTS = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
PURCHASES = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
PRICED = T.StructType([T.StructField("item_id", T.StringType())])


def abandonment_state(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout item rows, purchase item rows with an order id, and priced SKUs of a batch."""
    items = explode_items(stage_events(batch))
    checkouts = items.filter(F.col("event_name") == "begin_checkout").select(
        date_id(F.col("event_date")).alias("date_id"), "user_pseudo_id", "item_id", "event_timestamp", "transaction_id"
    )
    purchases = items.filter((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()).select(
        "user_pseudo_id", "item_id", "event_timestamp", "transaction_id"
    )
    priced = items.filter(F.col("price").isNotNull() & F.col("item_id").isNotNull()).select("item_id").distinct()
    return checkouts, purchases, priced


def weekly_abandonment_from_state(checkouts: DataFrame, purchases: DataFrame, priced: DataFrame) -> DataFrame:
    """Weekly abandonment: a checkout is linked by a sales line of its (order, SKU) or a purchase within 7 days."""
    skus = priced.distinct()
    sale_keys = purchases.join(skus, "item_id", "left_semi").select(
        F.col("transaction_id").alias("order_id"), F.col("item_id").alias("sku")
    ).distinct()
    cands = (
        purchases.filter(F.col("user_pseudo_id").isNotNull() & F.col("item_id").isNotNull())
        .join(sale_keys, (F.col("transaction_id") == F.col("order_id")) & (F.col("item_id") == F.col("sku")), "left_semi")
        .groupBy("user_pseudo_id", "item_id", "event_timestamp")
        .agg(F.lit(0).cast("long").alias("sale_id"))
    )
    linked = link_in_window(checkouts, cands)  # checkouts are few enough to be shuffled whole, batch after batch
    exact = sale_keys.withColumn("_exact", F.lit(True))
    rows = linked.join(
        exact, (linked["transaction_id"] == exact["order_id"]) & (linked["item_id"] == exact["sku"]), "left"
    ).select(
        "date_id", "user_pseudo_id",
        F.when(F.col("_exact") | F.col("purchase_timestamp").isNotNull(), F.lit(0)).alias("sale_id"),
    )
    day = day_from_date_id(F.col("date_id"))
    rows = rows.filter(F.col("date_id").isNotNull()).select(
        report_year(day).alias("year"), report_week(day).alias("week"),
        F.col("user_pseudo_id").alias("user_id"), "sale_id",
    )
    return _abandonment(rows, ("year", "week")).select(
        "year", "week", "checkout_users", "purchased_users", "abandoned_users", "abandonment_pct"
    )


def stream_abandonment_weekly(stream: DataFrame, location: str, checkpoint: str, *, compact_every: int = 20) -> DataFrame:
    """Maintain weekly checkout abandonment from a stream of flat events; returns the stored result."""
    store = StateStore(stream.sparkSession, location, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checkouts, purchases, priced = abandonment_state(batch)
        store.put("checkouts", batch_id, checkouts)
        store.put("purchases", batch_id, purchases)
        store.put("priced", batch_id, priced)
        for name, schema in (("checkouts", CHECKOUTS), ("purchases", PURCHASES), ("priced", PRICED)):
            store.compact(name, schema, lambda s: s.distinct(), batch_id)
        store.publish(
            weekly_abandonment_from_state(
                store.get("checkouts", CHECKOUTS), store.get("purchases", PURCHASES), store.get("priced", PRICED)
            )
        )

    run_stream(stream, handle, checkpoint)
    return store.result()
