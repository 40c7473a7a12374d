"""Slowly changing history (type 2): one version per key and value period.

The plain formulation orders each key's whole history in one task. Here the change
points are found per (key, day) first and only bucket boundaries are compared across
days, through a small per-(key, day) summary; the final lead/lag runs over change
points only. A key holding a large share of all rows is therefore spread over as
many tasks as it has active days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def floor_div(c: Column, d: int) -> Column:
    """Floor division of a long column by a positive constant, in exact integer arithmetic."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def history_keys(key: Column, ts: Column, bucket_micros: int = DAY_MICROS) -> dict[str, Column]:
    """The (NULL-flagged key, day) columns the history is partitioned by.

    Computing them before an aggregation that feeds :func:`scd2_versions`, and
    repartitioning on them, lets the aggregation and the per-day windows share one
    shuffle.
    """
    return {
        "_bucket": floor_div(ts, bucket_micros),
        "_key_null": key.isNull(),
        "_key_val": F.coalesce(key.cast("string"), F.lit("")),
    }


def scd2_versions(
    points: DataFrame,
    key: str,
    ts: str,
    value: str,
    carry: Sequence[str] = (),
    *,
    bucket_micros: int = DAY_MICROS,
    day_last: DataFrame | None = None,
) -> DataFrame:
    """Versions of ``value`` per ``key`` over time.

    ``points`` holds at most one row per (key, ts) and a non-null ``value``. A version
    starts at the key's first point and at every point whose value differs from the
    previous point's (A, B, A gives three versions). NULL keys form one history.

    ``day_last`` may give each (key, day)'s last value (columns ``_key_null``,
    ``_key_val``, ``_bucket``, ``_last_value``) computed elsewhere, for instance with
    map-side aggregation straight from the raw rows, so the points are read once.

    Returns ``key``, ``value``, the ``carry`` columns of the version's first point,
    ``valid_from_us``, ``valid_to_us`` (next start minus 1, NULL when current),
    ``is_current`` and ``price_changed`` (false on a key's first version only).
    """
    knull, kval = "_key_null", "_key_val"
    if {knull, kval, "_bucket"} <= set(points.columns):
        b = points  # already partitioned by (key, day) upstream, see history_keys
    else:
        b = points.withColumns(history_keys(F.col(key), F.col(ts), bucket_micros))
    w_bucket = Window.partitionBy(knull, kval, "_bucket").orderBy(ts)
    b = b.withColumns(
        {
            "_prev_in_bucket": F.lag(value).over(w_bucket),
            "_first_in_bucket": F.row_number().over(w_bucket) == 1,
        }
    )
    if day_last is None:
        summary = b.groupBy(knull, kval, "_bucket").agg(F.max_by(value, ts).alias("_last_value"))
    else:
        summary = day_last
    w_days = Window.partitionBy(knull, kval).orderBy("_bucket")
    summary = summary.select(
        knull, kval, "_bucket", F.lag("_last_value").over(w_days).alias("_prev_bucket_value")
    )
    b = b.join(summary, [knull, kval, "_bucket"], "left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_value")).otherwise(F.col("_prev_in_bucket"))
    starts = b.filter(~prev.eqNullSafe(F.col(value)))
    w_key = Window.partitionBy(knull, kval).orderBy(ts)
    nxt = F.lead(ts).over(w_key)
    return starts.select(
        F.col(key),
        F.col(value),
        *[F.col(c) for c in carry],
        F.col(ts).alias("valid_from_us"),
        (nxt - F.lit(1)).alias("valid_to_us"),
        nxt.isNull().alias("is_current"),
        (F.row_number().over(w_key) > 1).alias("price_changed"),
    )
