"""Event sources and sinks: the raw daily export, the flat table, and stored dimensions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.schemas import appended


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session's parallelism.

    Large inputs arrive in many splits and are returned unchanged; a small input held
    in one or two Parquet row groups would otherwise be parsed and stored by a single
    task, and every stored table read from it would stay single-task too. Give it tables
    as they are read: to count the splits of a table that is still to be computed, Spark
    would run its shuffles.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD API keep the input as it is
        return df
    return df.repartition(parallelism) if splits * 2 < parallelism else df


def read_event_shards(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read daily event shards and append them, aligning columns by name.

    Shards written by different export versions may add columns; Parquet schema
    merging aligns them by name and fills absent columns with NULL. Where a column's type
    differs too, it is widened without loss: to a wider number, a record of all fields, or text.
    """
    if isinstance(paths, str):
        paths = [paths]
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = spark.read.schema("event_date string").parquet(*paths).inputFiles()  # lists them, reads none
    reader = spark.read.option("basePath", paths[0]) if len(paths) == 1 else spark.read  # keeps partition columns
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(lambda file: reader.parquet(file).schema.json(), sorted(files)))
    alike: dict[str, list[str]] = {}
    for file, schema in zip(sorted(files), schemas):
        alike.setdefault(schema, []).append(file)
    return appended([reader.parquet(*group) for group in alike.values()])


def export_daily_shards(events: DataFrame, path: str, *, max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Store raw events as one shard per ``event_date``, replacing only the dates written.

    Uses dynamic partition overwrite, so re-writing a day replaces that day's shard and
    leaves the other days untouched. A task sorts its rows by day before it writes them, and
    nested events take many times the memory of their files, so rows are first brought
    together by day in parts of even size; a large day is spread over several of them. Files are capped at
    ``max_rows_per_file`` rows. Returns what each shard holds after the write: rows
    and distinct non-null users per ``event_date``.
    """
    (
        events.hint("rebalance", F.col("event_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("event_date")
        .parquet(path)
    )
    return shard_summary(events.sparkSession, path)


def read_daily_shards(spark: SparkSession, path: str) -> DataFrame:
    """All stored daily shards, with ``event_date`` as text exactly as written."""
    spark_conf_key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(spark_conf_key, None)
    spark.conf.set(spark_conf_key, "false")
    try:
        df = spark.read.parquet(path)
        df = df.select([F.col(c) for c in df.columns])
        df.schema  # resolve the partition schema while inference is off
    finally:
        if previous is None:
            spark.conf.unset(spark_conf_key)
        else:
            spark.conf.set(spark_conf_key, previous)
    return df


def shard_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows and distinct non-null users per stored daily shard."""
    shards = read_daily_shards(spark, path)
    return shards.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )
