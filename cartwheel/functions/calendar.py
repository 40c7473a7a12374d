"""Calendar expressions: event-date parsing and the report week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_day(event_date: Column) -> Column:
    """``YYYYMMDD`` text as a date; NULL when it is not a valid calendar date."""
    return F.when(event_date.rlike(r"^[0-9]{8}$"), F.try_to_date(event_date, "yyyyMMdd"))


def date_id(event_date: Column) -> Column:
    """Integer date key ``YYYYMMDD`` of a valid event date, else NULL."""
    return F.when(event_day(event_date).isNotNull(), event_date.cast("int"))


def week_monday(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def report_year(day: Column) -> Column:
    """Calendar year of the Monday that starts the day's week (2021-01-01 belongs to 2020)."""
    return F.year(week_monday(day)).cast("int")


def report_week(day: Column) -> Column:
    """ISO week number of the Monday that starts the day's week."""
    return F.weekofyear(week_monday(day)).cast("int")


def day_from_date_id(date_id_col: Column) -> Column:
    return F.to_date(date_id_col.cast("string"), "yyyyMMdd")
