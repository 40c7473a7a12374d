"""Building the star schema from flat events.

``build_warehouse`` stages the flat events, builds the six dimensions and two facts in
dependency order and stores every table. Storing does three jobs at once: it fixes
the generated surrogate ids before other tables refer to them, it cuts lineage so a
lost executor never recomputes the whole build, and it lets every report read the
same build. ``warehouse_for`` keeps one build per input within a session.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dimensions as D
from cartwheel.operators.facts import EVENT_COLUMNS, SALES_COLUMNS, event_rows, sales_lines
from cartwheel.operators.joins import IdResolver
from cartwheel.operators.staging import explode_items, stage_events
from cartwheel.sources.events import read_table, spread_small_input
from cartwheel.sources.storage import new_table_path, replace_table

WAREHOUSE_TABLES = ("dim_date", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page", "fact_sales", "fact_events")


@dataclass
class Warehouse:
    """The stored star schema plus the staged relations reports read."""

    location: str
    flat: DataFrame
    stg_events: DataFrame
    stg_items: DataFrame
    dim_date: DataFrame
    week_calendar: DataFrame
    dim_user: DataFrame
    dim_device: DataFrame
    dim_category: DataFrame
    dim_product: DataFrame
    dim_page: DataFrame
    fact_sales: DataFrame
    fact_events: DataFrame
    extras: dict = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """The eight warehouse tables by name."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def dims(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in ("dim_date", "dim_user", "dim_device", "dim_category", "dim_product", "dim_page")}

    def ids(self) -> IdResolver:
        """Resolver that derives fact ids the way this build keyed its dimensions."""
        return IdResolver(self.dims(), self.extras.get("remaps", {}))


def build_warehouse(flat: DataFrame, location: str | None = None) -> Warehouse:
    """Build and store all eight tables from flat events; returns them read back from storage."""
    spark = flat.sparkSession
    location = location or new_table_path(spark, "warehouse")

    def store(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, f"{location}/{name}")

    stg_events = store(stage_events(flat), "stg_events")
    remaps: dict[str, DataFrame | None] = {}

    def store_dim(dim: DataFrame, name: str, keys: list[str], id_name: str) -> DataFrame:
        # ids are checked for clashes on the stored table, so the dimension is computed once
        stored = store(D.with_hash_ids(dim, keys, id_name), name)
        fixed = D.rekey_clashes(stored, keys, id_name)
        if fixed is None:
            remaps[name] = None
            return stored
        corrected, remap = fixed
        remaps[name] = store(remap, f"remap_{name}")
        return store(corrected, f"{name}_rekeyed")

    # Independent tables are written concurrently; each write is its own Spark job.
    with ThreadPoolExecutor(max_workers=5) as pool:
        jobs = {
            "stg_items": pool.submit(store, explode_items(stg_events), "stg_items"),
            "dim_date": pool.submit(store, D.dim_date(stg_events), "dim_date"),
            "dim_user": pool.submit(store_dim, D.dim_user(stg_events), "dim_user", ["user_key"], "user_id"),
            "dim_device": pool.submit(store_dim, D.dim_device(stg_events), "dim_device", list(D.DEVICE_ATTRS), "device_id"),
            "dim_page": pool.submit(store_dim, D.dim_page(stg_events), "dim_page", ["url"], "page_id"),
        }
        done = {k: f.result() for k, f in jobs.items()}
    stg_items, dim_date = done["stg_items"], done["dim_date"]
    dim_user, dim_device, dim_page = done["dim_user"], done["dim_device"], done["dim_page"]
    week_calendar = store(D.week_calendar(dim_date), "week_calendar")
    dim_category = store_dim(D.dim_category(stg_items), "dim_category", ["name"], "category_id")
    versions = D.attach_category(D.product_versions(D.product_points(stg_items), D.product_day_last(stg_items)), dim_category)
    versions = versions.withColumn("_from_us", F.unix_micros("valid_from"))
    dim_product = store_dim(versions, "dim_product", ["sku", "_from_us"], "product_id").select(*D.PRODUCT_COLUMNS)

    dims = {
        "dim_date": dim_date,
        "dim_user": dim_user,
        "dim_device": dim_device,
        "dim_category": dim_category,
        "dim_product": dim_product,
        "dim_page": dim_page,
    }
    ids = IdResolver(dims, remaps)
    lines = sales_lines(stg_items, dims, resolver=ids)
    fact_sales = store(D.with_surrogate_key(lines, "sale_id").select(*SALES_COLUMNS), "fact_sales")
    fact_events = store(
        D.with_surrogate_key(event_rows(stg_items, dims, fact_sales, resolver=ids), "event_id").select(*EVENT_COLUMNS),
        "fact_events",
    )
    return Warehouse(
        location=location,
        flat=flat,
        stg_events=stg_events,
        stg_items=stg_items,
        dim_date=dim_date,
        week_calendar=week_calendar,
        dim_user=dim_user,
        dim_device=dim_device,
        dim_category=dim_category,
        dim_product=dim_product,
        dim_page=dim_page,
        fact_sales=fact_sales,
        fact_events=fact_events,
        extras={"remaps": remaps},
    )


_BUILDS: dict[tuple, Warehouse] = {}


def _signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    stamp = tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))
    try:
        app = spark.sparkContext.applicationId
    except Exception:  # sessions without a SparkContext handle
        app = spark.conf.get("spark.app.id", str(id(spark)))
    return (app, path, stamp)


_BUILD_LOCK = threading.Lock()


def _still_stored(spark: SparkSession, wh: Warehouse) -> bool:
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{wh.location}/fact_events/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse built from ``<data_dir>/shop_events_flat.parquet``, built once per input and session.

    A build whose stored tables have since been removed is built again; concurrent
    callers wait for one build instead of starting their own.
    """
    path = f"{data_dir.rstrip('/')}/shop_events_flat.parquet"
    key = _signature(spark, path)
    with _BUILD_LOCK:
        wh = _BUILDS.get(key)
        if wh is None or not _still_stored(spark, wh):
            wh = build_warehouse(spread_small_input(read_table(spark, data_dir, "shop_events_flat")))
            _BUILDS[key] = wh
    return wh
