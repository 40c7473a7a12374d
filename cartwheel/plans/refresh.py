"""Keeps a stored warehouse current while days of events arrive.

A delivery changes more than its own days: the place of a user first seen earlier than thought, a page's most
frequent title, the price versions of its products, and through them the sales lines and the sale links of
events on other days. Each delivery works out which stored rows it affects and rewrites those days alone, so the
tables always equal a build over all days delivered so far, in whatever order and however often they came.

Event rows that carry an order id are stored apart from the others. A placeholder such as "(not set)" stands for an
order on nearly every day, so each delivery changes such rows on all days; the far more numerous others stay as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.keys import key_hash, key_text
from cartwheel.operators import dimensions as D
from cartwheel.operators.facts import EVENT_COLUMNS, SALES_COLUMNS, event_rows, sales_lines
from cartwheel.operators.joins import WEEK_MICROS, IdResolver
from cartwheel.operators.staging import explode_items, stage_events
from cartwheel.plans.warehouse import Warehouse
from cartwheel.sources.storage import exists, new_table_path, replace_table

# Item columns that price versions are made of.
POINT_COLUMNS = ("item_id", "event_timestamp", "price", "item_name", "item_brand", "item_category")
VERSION_COLUMNS = ("sku", "name", "brand", "category_name", "price", "valid_from", "valid_to", "is_current", "price_changed")
# The natural keys of the dimensions whose ids are derived from them.
KEYS = {"dim_user": ("user_key",), "dim_device": D.DEVICE_ATTRS, "dim_page": ("url",), "dim_category": ("name",)}
IDS = {"dim_user": "user_id", "dim_device": "device_id", "dim_page": "page_id", "dim_category": "category_id"}


@dataclass(frozen=True)
class State:
    """What one finished delivery left: where each table lies, and which delivery last wrote each day of it."""

    number: int = 0
    paths: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    days: dict[str, dict[str, str]] = field(default_factory=dict)
    next_id: int = 0


class DailyWarehouse:
    """The eight warehouse tables, kept equal to a full build over the days delivered so far.

    Nothing stored is changed in place: a delivery writes its tables and days beside the earlier ones and takes
    effect with one last small write, its record. One that dies before that has no effect and can be
    repeated. Opened on the same location, a new process goes on from the last record. With ``sales_only``
    just the sales fact and what it needs are kept.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, *, sales_only: bool = False) -> None:
        self.spark = spark
        self.sales_only = sales_only
        self.location = location or new_table_path(spark, "daily_warehouse")
        self.state = State()
        if exists(spark, f"{self.location}/records"):
            last = spark.read.schema("number long, state string").parquet(f"{self.location}/records").orderBy(F.desc("number")).first()
            self.state = State(**json.loads(last["state"])) if last else self.state

    # ---------------------------------------------------------------- stored tables

    def table(self, name: str, state: State | None = None) -> DataFrame | None:
        """A table stored as a whole, or None before there is one."""
        state = state or self.state
        return self.spark.read.schema(_schema(state.schemas[name])).parquet(state.paths[name]) if name in state.paths else None

    def by_day(self, name: str, days: Sequence[str] | None = None, state: State | None = None) -> DataFrame | None:
        """The rows of a table stored by day, of all days or of those given, or None before there is one."""
        state = state or self.state
        if name not in state.schemas:
            return None
        written = {d: by for d, by in state.days[name].items() if days is None or d in days}
        if not written:
            return self.spark.createDataFrame([], _schema(state.schemas[name])).drop("delivery")
        folders = [f"{self.location}/{name}/delivery={by}" for by in sorted(set(written.values()))]
        rows = self.spark.read.schema(_schema(state.schemas[name])).option("basePath", f"{self.location}/{name}").parquet(*folders)
        live = F.concat_ws("/", "delivery", "event_date").isin([f"{by}/{d}" for d, by in written.items()])
        return rows.where(live).drop("delivery")

    def tables(self) -> dict[str, DataFrame]:
        """The eight warehouse tables as of the last delivery."""
        if not self.state.number:
            raise ValueError("nothing delivered yet")
        whole = {name: self.table(name) for name in ("dim_date", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page")}
        events = self.by_day("fact_events").select(*EVENT_COLUMNS)
        if "order_events" in self.state.schemas:
            events = events.unionByName(self.by_day("order_events").select(*EVENT_COLUMNS))
        return whole | {"fact_sales": self.by_day("fact_sales").select(*SALES_COLUMNS), "fact_events": events}

    def warehouse(self) -> Warehouse:
        """The stored tables in the form that reports read; the staged events stand for the flat ones."""
        staged, tables = self.by_day("stg_events"), self.tables()
        return Warehouse(self.location, staged, staged, self.by_day("stg_items"), week_calendar=D.week_calendar(tables["dim_date"]), **tables)

    # ---------------------------------------------------------------- one delivery

    def deliver(self, flat: DataFrame, days: Sequence[str] | None = None) -> DailyWarehouse:
        """Take in flat events of whole days; a day delivered before is replaced.

        ``days`` are the event dates delivered, by default those of the events; name them where a day may have none
        left. Events without an event date belong to no day and are left out.
        """
        flat = flat.where("event_date != ''")
        if days is None:
            days = [r[0] for r in flat.select("event_date").distinct().collect()]
        days = sorted(set(days))
        if days:
            delivery = _Delivery(self, days)
            delivery.run(flat)
            record = self.spark.createDataFrame([(delivery.new.number, json.dumps(asdict(delivery.new)))], "number long, state string")
            record.coalesce(1).write.mode("append").parquet(f"{self.location}/records")
            self.state = delivery.new
        return self


class _Delivery:
    """The work of one delivery: ``old`` is the state it starts from, ``new`` the one it leaves."""

    def __init__(self, home: DailyWarehouse, days: list[str]) -> None:
        self.home, self.days, self.old = home, days, home.state
        self.label = f"d{uuid.uuid4().hex}"
        self.new = replace(
            self.old, number=self.old.number + 1, paths=dict(self.old.paths), schemas=dict(self.old.schemas),
            days={name: dict(written) for name, written in self.old.days.items()},
        )
        self.replaced = [d for d in days if d in self.old.days.get("stg_events", {})]

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.home.location}/{name}-{self.label}"
        stored = replace_table(rows, path)
        self.new.paths[name], self.new.schemas[name] = path, stored.schema.json()
        return stored

    def store_days(self, rows: DataFrame, name: str, days: Sequence[str]) -> DataFrame:
        """Write these days of a table, one folder a day; large days are spread over several files."""
        rows = rows.withColumn("delivery", F.lit(self.label))
        spread = rows.hint("rebalance", F.col("event_date")) if len(days) > 1 else rows
        spread.write.mode("append").partitionBy("delivery", "event_date").parquet(f"{self.home.location}/{name}")
        self.new.schemas[name] = rows.schema.json()
        written = self.new.days.setdefault(name, {})
        for day in days:
            written.pop(day, None)
        if exists(self.home.spark, f"{self.home.location}/{name}/delivery={self.label}"):  # not so without any row
            written.update(dict.fromkeys(days, self.label))
        return self.now(name, days)

    def now(self, name: str, days: Sequence[str] | None = None) -> DataFrame:
        return self.home.by_day(name, days, self.new)

    def before(self, name: str, days: Sequence[str] | None) -> DataFrame:
        """Rows that these days (None: all) held before this delivery; none for days that are new."""
        rows = self.home.by_day(name, days, self.old)
        return self.now(name, []) if rows is None else rows

    def run(self, flat: DataFrame) -> None:
        staged = self.store_days(stage_events(flat), "stg_events", self.days)
        items = self.store_days(explode_items(staged), "stg_items", self.days)
        priced = items.where("price IS NOT NULL").select("event_date", *POINT_COLUMNS).distinct()
        self.store_days(priced, "points", self.days)
        gone, gone_items = self.before("stg_events", self.replaced), self.before("stg_items", self.replaced)
        with ThreadPoolExecutor(max_workers=5) as pool:  # independent tables, each its own Spark jobs
            jobs = [
                pool.submit(self.users, staged),
                pool.submit(self.counted, "dim_device", lambda rows: rows.select(*D.device_columns(rows)), staged, gone, _devices),
                pool.submit(self.counted, "dim_category", _categories, items, gone_items, _described),
            ]
            if not self.home.sales_only:
                jobs += [
                    pool.submit(self.store, D.dim_date(self.now("stg_events")), "dim_date"),
                    pool.submit(self.counted, "dim_page", D.page_rows, staged, gone, D.page_titles),
                ]
            for job in jobs:
                job.result()
        versions = self.versions()
        dims = {name: self.home.table(name, self.new) for name in (*KEYS, "dim_product")}
        ids = IdResolver(dims, {name: self.other_ids(name) for name in ("dim_user", "dim_device", "dim_page") if dims[name] is not None})
        lines = self.sales(items, dims, ids)
        if not self.home.sales_only:
            touched, with_orders = self.touched_days(versions, lines)
            self.events("fact_events", "transaction_id IS NULL", sorted({*self.days, *touched}), dims, ids)
            self.events("order_events", "transaction_id IS NOT NULL", sorted({*self.days, *touched, *with_orders}), dims, ids)

    # ---------------------------------------------------------------- dimensions

    def identified(self, rows: DataFrame, name: str, keys: Sequence[str], id_name: str) -> DataFrame:
        """Store a dimension; keys that were there keep their ids, others get key-derived ids that none of them uses."""
        keyed = rows.withColumn("_key", key_text(*(F.col(k) for k in keys)))
        known = self.home.table(name, self.old)
        if known is not None:
            keyed = keyed.join(known.select(key_text(*(F.col(k) for k in keys)).alias("_key"), id_name), "_key", "left")
        else:
            keyed = keyed.withColumn(id_name, F.lit(None).cast("long"))
        keyed = self.store(keyed.drop("_key"), f"{name}_keys")
        kept = keyed.where(F.col(id_name).isNotNull())
        fresh = D.fresh_ids(keyed.where(F.col(id_name).isNull()).drop(id_name), kept, keys, id_name)
        return self.store(kept.unionByName(fresh).select(id_name, *rows.columns), name)

    def other_ids(self, name: str) -> DataFrame | None:
        """Keys whose id isn't the one derived from them alone, as two keys shared it; None where there are none."""
        keys, id_name = KEYS[name], IDS[name]
        rows = self.home.table(name, self.new)
        rows = rows.where(F.col(id_name) != key_hash(*(F.col(k) for k in keys))).select(*keys, id_name)
        return None if rows.isEmpty() else rows

    def counted(self, name: str, values: Callable, added: DataFrame, removed: DataFrame, dimension: Callable) -> None:
        """A dimension that follows from how often its values occur: new rows are added to the counts, replaced ones taken off."""
        counts = values(added).withColumn("n", F.lit(1)).unionByName(values(removed).withColumn("n", F.lit(-1)))
        keys = [c for c in counts.columns if c != "n"]
        counts = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
        known = self.home.table(f"{name}_counts", self.old)
        if known is not None:
            counts = known.unionByName(counts).groupBy(*keys).agg(F.sum("n").alias("n"))
        counts = self.store(counts.where("n > 0"), f"{name}_counts")
        self.identified(dimension(counts), name, KEYS[name], IDS[name])

    def users(self, staged: DataFrame) -> None:
        """Users with their first event. Only those whose first event stood in a replaced day are looked up in all days."""
        event = F.struct("event_timestamp", "event_name", "geo", "event_date").alias("first")

        def first(rows: DataFrame) -> DataFrame:
            return rows.groupBy("user_pseudo_id").agg(F.min("first").alias("first"))

        rows = first(staged.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id", event))
        known = self.home.table("first_events", self.old)
        if known is not None:
            lost = F.col("first.event_date").isin(self.replaced)
            rows = rows.unionByName(known.where(~lost))
            if self.replaced:
                again = self.now("stg_events").select("user_pseudo_id", event).join(known.where(lost).select("user_pseudo_id"), "user_pseudo_id", "left_semi")
                rows = rows.unionByName(again)
            rows = first(rows)
        rows = self.store(rows, "first_events").select("user_pseudo_id", "first.*")
        self.identified(D.dim_user(rows), "dim_user", KEYS["dim_user"], "user_id")

    def versions(self) -> DataFrame:
        """Rebuild the price versions of products priced in the delivered days; returns the spans of time whose version changed."""
        changed = self.now("points", self.days).select("item_id").unionByName(self.before("points", self.replaced).select("item_id")).distinct()
        same = F.col("item_id").eqNullSafe(F.col("_sku"))
        points = self.now("points").join(changed.withColumnRenamed("item_id", "_sku"), same, "left_semi")
        rebuilt = D.product_versions(D.product_points(points)).select(*VERSION_COLUMNS)
        known = self.home.table("versions", self.old)
        if known is not None:
            others = known.join(changed, F.col("sku").eqNullSafe(F.col("item_id")), "left_anti")
            rebuilt = rebuilt.unionByName(others.select(*VERSION_COLUMNS))
        versions = self.identified(rebuilt.withColumn("from_us", F.unix_micros("valid_from")), "versions", ("sku", "from_us"), "product_id")
        categories = self.home.table("dim_category", self.new)
        self.store(D.attach_category(versions, categories).select(*D.PRODUCT_COLUMNS), "dim_product")
        spans = [F.col("sku"), F.col("product_id"), F.col("from_us"), F.coalesce(F.unix_micros("valid_to"), F.lit(2**62)).alias("to_us")]
        old = versions.limit(0) if known is None else known
        started = ["sku", "product_id", "from_us"]
        now, then = versions.where("sku IS NOT NULL").select(*spans), old.where("sku IS NOT NULL").select(*spans)
        return self.store(now.join(then, started, "left_anti").unionByName(then.join(now, started, "left_anti")), "changed_versions")

    # ---------------------------------------------------------------- facts

    def sales(self, items: DataFrame, dims: dict[str, DataFrame], ids: IdResolver) -> DataFrame:
        """Write the delivered days' sales lines, and those of other days whose product has another current version.

        A line delivered again keeps its id. Returns the (order_id, sku) pairs whose lines changed, and whether their
        first line, the one that earlier events are linked to, is another one (``relinked``).
        """
        sold = items.where("event_name = 'purchase' AND transaction_id IS NOT NULL")
        sold = sold.withColumn("line", key_text(*(F.col(c) for c in ("user_pseudo_id", "event_timestamp", "transaction_id", "pos"))))
        repeat = F.row_number().over(Window.partitionBy("event_date", "line").orderBy("item_id", "price", "quantity", "item_revenue"))
        lines = sales_lines(sold.withColumn("line", F.concat_ws("#", "line", repeat)), dims, keep=("event_date", "item_id", "line"), resolver=ids)
        columns, rewritten = [*SALES_COLUMNS, "item_id", "line", "event_date"], list(self.days)
        earlier = self.home.by_day("fact_sales", self.replaced, self.old) if self.replaced else None
        fresh = F.lit(self.old.next_id) + F.monotonically_increasing_id()
        if earlier is None:
            lines = lines.withColumn("sale_id", fresh)
        else:
            lines = lines.join(earlier.select("event_date", "line", "sale_id"), ["event_date", "line"], "left").withColumn("sale_id", F.coalesce("sale_id", fresh))
        written = self.store_days(lines.select(*columns), "fact_sales", self.days)
        others = self.home.by_day("fact_sales", [d for d in self.old.days.get("fact_sales", {}) if d not in self.days], self.old)
        if others is not None:
            current = dims["dim_product"].where("is_current AND sku IS NOT NULL").select(F.col("sku").alias("item_id"), F.col("product_id").alias("_now"))
            pointed = others.join(current, "item_id", "left")
            moved = [r[0] for r in pointed.where(~F.col("_now").eqNullSafe(F.col("product_id"))).select("event_date").distinct().collect()]
            if moved:
                pointed = pointed.where(F.col("event_date").isin(moved)).withColumn("product_id", F.col("_now"))
                self.store_days(pointed.select(*columns), "fact_sales", moved)
                rewritten += moved
        top = written.agg(F.max("sale_id")).first()[0]
        self.new = replace(self.new, next_id=max(self.old.next_id, (top or 0) + 1))

        def linkable(rows: DataFrame) -> DataFrame:
            return rows.where("product_id IS NOT NULL").select("order_id", F.col("item_id").alias("sku"), "sale_id")

        now, then = linkable(self.now("fact_sales", rewritten)), linkable(self.before("fact_sales", rewritten))
        changed = now.exceptAll(then).unionByName(then.exceptAll(now))
        changed, pair = changed.select("order_id", "sku").distinct(), ["order_id", "sku"]
        for rows, first in ((self.now("fact_sales"), "_now"), (self.before("fact_sales", None), "_then")):
            changed = changed.join(linkable(rows).groupBy(*pair).agg(F.min("sale_id").alias(first)), pair, "left")
        return self.store(changed.select(*pair, (~F.col("_now").eqNullSafe(F.col("_then"))).alias("relinked")), "changed_lines")

    def touched_days(self, versions: DataFrame, lines: DataFrame) -> tuple[set[str], set[str]]:
        """Other days that hold an event whose product version or sale link this delivery may have changed.

        The second set are days where only events that carry an order id may be concerned.
        """
        others = [d for d in self.new.days["stg_items"] if d not in self.days]
        if not others:
            return set(), set()
        if "order_events" not in self.old.schemas:  # stored when all event rows were kept together
            return set(others), set()
        rows = self.now("stg_items", others)
        pair = (F.col("transaction_id") == F.col("order_id")) & (F.col("item_id") == F.col("sku"))
        delivered = self.now("stg_items", self.days).unionByName(self.before("stg_items", self.replaced))
        bought = delivered.join(lines, pair, "left_semi").unionByName(rows.join(lines.where("relinked"), pair, "left_semi"))
        bought = bought.where("event_name = 'purchase' AND user_pseudo_id IS NOT NULL")
        bought = bought.select(F.col("user_pseudo_id").alias("user"), F.col("item_id").alias("sku"), F.col("event_timestamp").alias("to_us")).distinct()
        bought = self.store(bought.withColumn("from_us", F.col("to_us") - WEEK_MICROS), "changed_purchases")
        found = []
        for spans, same in ((versions, F.lit(True)), (bought, F.col("user_pseudo_id") == F.col("user"))):
            low, high = spans.agg(F.min("from_us"), F.max("to_us")).first()
            if low is not None:  # the bounds spare the files of days that lie outside them
                inside = F.col("event_timestamp").between(F.col("from_us"), F.col("to_us"))
                near = rows.where(F.col("event_timestamp").between(low, high))
                found.append(near.join(spans, same & (F.col("item_id") == F.col("sku")) & inside, "left_semi"))

        def days(part: DataFrame) -> set[str]:
            return {r[0] for r in part.select("event_date").distinct().collect()}

        return set().union(*map(days, found)), days(rows.where("transaction_id IS NOT NULL").join(lines, pair, "left_semi"))

    def events(self, name: str, which: str, days: list[str], dims: dict[str, DataFrame], ids: IdResolver) -> None:
        """Write the event rows of these days for ``which`` item rows, linked to the purchases of all days."""
        bought = self.now("stg_items").where("event_name = 'purchase'")
        rows = event_rows(self.now("stg_items", days).where(which), dims, self.now("fact_sales"), ids, purchases=bought, keep=("event_date",))
        rows = rows.withColumn("event_id", F.lit(self.new.next_id) + F.monotonically_increasing_id())
        written = self.store_days(rows.select(*EVENT_COLUMNS, "event_date"), name, days)
        top = written.agg(F.max("event_id")).first()[0]
        self.new = replace(self.new, next_id=self.new.next_id if top is None else top + 1)


def _schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def _devices(counts: DataFrame) -> DataFrame:
    return counts.drop("n").withColumn("name", F.lit(None).cast("string"))


def _categories(items: DataFrame) -> DataFrame:
    return items.where("item_category != ''").select(F.col("item_category").alias("name"))


def _described(counts: DataFrame) -> DataFrame:
    return counts.drop("n").withColumn("description", F.lit(None).cast("string"))


def described_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Every event row with the natural keys of what it points to, and whether it is linked to a sale."""
    rows = tables["fact_events"]
    for name, id_name, columns in (
        ("dim_user", "user_id", ["user_key"]),
        ("dim_page", "page_id", ["url"]),
        ("dim_device", "device_id", ["device_type"]),
        ("dim_product", "product_id", ["sku", F.col("valid_from").alias("version_from")]),
    ):
        rows = rows.join(tables[name].select(id_name, *columns), id_name, "left")
    return rows.select("date_id", "event_type", "user_key", "url", "device_type", "sku", "version_from", F.col("sale_id").isNotNull().alias("linked"))
