"""Attempt-level building blocks: exact de-duplication and latest attempts.

The attempt feed re-delivers some rows as exact copies (same
``progress_id``, all columns equal).  ``distinct_attempts`` removes them;
every count, sum or quantile over attempts goes through it, while max, min
and distinct counts are copy-proof and skip the extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.partitions import partitions_for
from coursetrail.schema import PROGRESS
from coursetrail.sources.tables import replace_table


def distinct_attempts(progress: DataFrame) -> DataFrame:
    """One row per ``progress_id``; copies share all columns, so any survivor is exact.

    Copies are few, so looking for them before the shuffle would only fill the memory of the reading tasks.
    """
    return progress.repartition(partitions_for(progress), "progress_id").dropDuplicates(["progress_id"])


def latest_order(prefix: str = "") -> Column:
    """Ordering of attempts of one key: greatest start time, then greatest progress id."""
    return F.struct(F.col(prefix + "start_time").alias("start_time"),
                    F.col(prefix + "progress_id").alias("progress_id"))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest row per key, by ``start_time`` then ``progress_id``.

    A single ``max`` over a struct that leads with the ordering fields: it
    aggregates map-side, so a hot key costs one row per partition in the
    shuffle and no group is ever materialised in one task.
    """
    ordered = F.struct(
        F.col("start_time"), F.col("progress_id"), *[F.col(v) for v in values if v not in ("start_time", "progress_id")]
    )
    latest = df.groupBy(*keys).agg(F.max(ordered).alias("_latest"))
    return latest.select(*keys, "_latest.start_time", "_latest.progress_id",
                         *[F.col(f"_latest.{v}") for v in values if v not in ("start_time", "progress_id")])


def start_month(col: str = "start_time") -> Column:
    return F.trunc(F.to_date(F.col(col)), "month").alias("start_month")


def write_deduplicated(progress: DataFrame, path: str) -> None:
    """Write the de-duplicated attempt table to a new location."""
    distinct_attempts(progress).select(*PROGRESS.column_names).write.mode("errorifexists").parquet(path)


def by_month(progress: DataFrame) -> DataFrame:
    """De-duplicated attempts with ``start_month``, laid out for storage by month.

    Rows are range partitioned on (month, course, lesson, progress id): a busy
    month is split over as many tasks and files as its size needs rather than
    landing in one task, and within each file rows are clustered by course and
    lesson, which keeps per-course and per-lesson reads to few row groups.  Tasks
    sort their rows, so there are as many as the number of attempts needs.
    """
    out = distinct_attempts(progress).select(*PROGRESS.column_names, start_month())
    return out.repartitionByRange(partitions_for(progress), "start_month", "course_id", "lesson_id", "progress_id").sortWithinPartitions("start_month", "course_id", "lesson_id")


def write_month_partitioned(progress: DataFrame, path: str) -> None:
    """Write de-duplicated attempts to ``path``, a new folder, partitioned by month of attempt start."""
    by_month(progress).write.mode("errorifexists").partitionBy("start_month").parquet(path)


def replace_month_table(progress: DataFrame, table: str) -> None:
    """Replace the contents of a catalogue table, partitioned by month of attempt start.

    Months that ``progress`` lacks are gone afterwards.
    """
    replace_table(by_month(progress), table, partition_by="start_month")


def read_month_partitioned(spark, path: str, months: list[str] | None = None) -> DataFrame:
    """Read a month-partitioned folder, optionally only some months (see ``select_months``)."""
    return select_months(spark.read.parquet(path), months)


def select_months(df: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Attempts of some months, or all, of a table partitioned by month.

    The month filter is on the partition column, so only those folders are
    listed and scanned.
    """
    if months is not None:
        df = df.where(F.col("start_month").isin([F.lit(m).cast("date") for m in months]))
    return df.select(*PROGRESS.column_names, "start_month")


# Reference SQL (DuckDB dialect): the distinct attempts.
PROGRESS_EXACT_DEDUP_SQL = """
SELECT DISTINCT * FROM fact_student_progress
"""

DAILY_COURSE_ACTIVITY_SQL = """
SELECT course_id, CAST(start_time AS DATE) AS activity_date, count(DISTINCT progress_id) AS attempts,
       count(DISTINCT student_id) AS students,
       count(DISTINCT CASE WHEN is_completed THEN progress_id END) AS completed
FROM fact_student_progress GROUP BY 1, 2
"""

PROGRESS_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS start_month
FROM (SELECT DISTINCT * FROM fact_student_progress)
"""
