"""Approximate distinct counts for very large user sets.

HyperLogLog sketches merge map-side, so per-group distinct counts need no shuffle of the
distinct values themselves, and memory per group is fixed. Sketches kept by day answer any
longer period later on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.calendar import event_day, report_week, report_year
from cartwheel.plans.warehouse import Warehouse

#: Base-two logarithm of a stored sketch's registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def approx_conversion_by_country(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated visitors (users with a country), buyers and conversion per country."""
    users = wh.dim_user.filter(F.col("country").isNotNull()).select("user_id", "country")
    visitors = users.groupBy("country").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors"))
    lines = wh.fact_sales.filter(F.col("user_id").isNotNull()).select("user_id")
    buyers = lines.join(users, "user_id").groupBy("country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers")
    )
    g = visitors.join(buyers, "country", "left").select(
        "country", "visitors", F.coalesce("buyers", F.lit(0.0)).alias("buyers")
    )
    return g.withColumn(
        "conversion_pct", F.when(F.col("visitors") > 0, F.col("buyers") / F.col("visitors") * 100.0)
    )


def daily_browsers(raw: DataFrame) -> DataFrame:
    """One small summary per day of raw events: (day, events, browsers), the last a sketch of distinct browsers.

    Rows without a valid event date are left out. Sketches of any days merge, so every longer period is
    answered from them without the events; each holds at most 2^SKETCH_BITS bytes, however many browsers came.
    """
    return raw.groupBy(event_day(F.col("event_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("browsers"),
    ).where(F.col("day").isNotNull())


def _browsers(sketches: Column) -> Column:
    """Estimated distinct browsers of all sketches in a group, 0 where it has none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("double")


def active_browsers(daily: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Browsers active on each day and in the last days up to it: a column ``active_<n>`` per period of n days.

    ``daily`` are rows of :func:`daily_browsers`; a day may have several, from deliveries that came in parts or
    twice, since merged sketches count a browser once. Each sketch goes to the days whose longest period holds it.
    """
    first = daily.select(F.col("day").alias("active"), "browsers")
    reached = F.explode(F.sequence("active", F.date_add("active", max(periods) - 1))).alias("day")
    age = F.date_diff("day", "active")
    return (
        first.select("active", "browsers", reached)
        .groupBy("day")
        .agg(F.min(age).alias("age"), *(_browsers(F.when(age < n, F.col("browsers"))).alias(f"active_{n}") for n in periods))
        .where(F.col("age") == 0)  # days with rows of their own
        .drop("age")
    )


def visitors_by(daily: DataFrame, *period: Column) -> DataFrame:
    """Estimated distinct browsers and event rows of each period, from rows of :func:`daily_browsers`.

    ``period``: named columns over ``day``, such as its year and month.
    """
    return daily.groupBy(*period).agg(_browsers(F.col("browsers")).alias("visitors"), F.sum("events").alias("events"))


def approx_weekly_visitors(raw: DataFrame) -> DataFrame:
    """Estimated distinct browsers and exact event rows per report week, over all raw events."""
    return visitors_by(daily_browsers(raw), report_year(F.col("day")).alias("year"), report_week(F.col("day")).alias("week"))
