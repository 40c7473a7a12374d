"""Table storage: where jobs write, and the write modes the warehouse relies on.

Every intermediate or final table is written under the shared folder named by the
session's ``spark.checkpoint.dir`` (or a caller-given path). Writing and reading back
cuts lineage, fixes generated ids, and lets several reports reuse one build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for a table written by this run."""
    return f"{shared_root(spark)}/cartwheel/{name}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back from storage.

    Re-running with the same input gives the same stored state. ``path`` must not be
    a location that ``df`` itself reads.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` only when no finished snapshot is there yet; return the stored one.

    What a write that died has left is replaced.
    """
    spark = df.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of this name is there."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where))


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new location under the shared folder and read it back."""
    return replace_table(df, new_table_path(df.sparkSession, name))


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame to SQL under its name; re-registering replaces the view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
