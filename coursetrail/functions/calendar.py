"""Calendar expressions and the calendar dimension.

Dates follow ISO conventions: weekdays run from 1 (Monday) to 7 (Sunday),
weeks are ISO weeks, and day and month names are written in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reference date of a job, fixed once when the plan is built."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def previous_year_bounds(as_of: dt.date | str | None) -> tuple[dt.datetime, dt.datetime]:
    """[1 January of last year, 1 January of this year) for ``as_of``.

    Written as a half-open timestamp range rather than ``year(ts) = y`` so
    that the predicate reaches the Parquet scan as pushed filters.
    """
    d = resolve_as_of(as_of)
    return dt.datetime(d.year - 1, 1, 1), dt.datetime(d.year, 1, 1)


def in_previous_year(col: Column | str, as_of: dt.date | str | None) -> Column:
    lo, hi = previous_year_bounds(as_of)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def iso_weekday(col: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(col) + F.lit(1)


def is_weekend(col: Column | str) -> Column:
    return F.weekday(col) >= F.lit(5)


def calendar_dimension(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Columns follow the ``dim_dates`` table: an integer ``date_id`` counting
    days from 1, ISO weekday, full day and month names, day of month and
    year, ISO week, month, quarter, year and a weekend flag.  The day range
    is a distributed ``range`` of day offsets; an empty range (end before
    start) gives no rows.
    """
    s, e = resolve_as_of(start), resolve_as_of(end)
    n_days = max((e - s).days + 1, 0)
    days = spark.range(0, n_days).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.lit(s)) + 1).cast("int").alias("date_id"),
        d,
        iso_weekday(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        is_weekend(d).alias("is_weekend"),
    )
