"""Caller-supplied SQL over the warehouse, and tab-separated report export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.operators.ordering import number_rows
from coursetrail.sources.warehouse import Warehouse


def run_sql(wh: Warehouse, text: str, args: dict | list | None = None) -> DataFrame:
    """Run SQL text with bound parameters over the warehouse tables.

    The tables are registered as temporary views under their table names;
    parameters bind as named (``:name`` with a dict) or positional (``?``
    with a list) markers, never by string formatting.  The result is a lazy
    DataFrame: ``columns`` gives the column names, any action the rows.
    """
    wh.register_views()
    return wh.spark.sql(text, args=args)


# Study time and completed elements of every active course since a given day.
COURSE_STUDY_SQL = """
WITH attempts AS (
    SELECT DISTINCT progress_id, course_id, element_id, student_id, duration_seconds, is_completed
    FROM fact_student_progress WHERE start_time >= CAST(:since AS TIMESTAMP_NTZ)
)
SELECT c.course_id, c.course_name, count(DISTINCT a.student_id) AS students,
       count(DISTINCT CASE WHEN a.is_completed THEN a.element_id END) AS elements_completed,
       round(sum(greatest(a.duration_seconds, 0)) / 3600, 1) AS study_hours
FROM dim_courses c JOIN attempts a USING (course_id)
WHERE c.is_active
GROUP BY c.course_id, c.course_name
ORDER BY study_hours DESC, c.course_id
"""
COURSE_STUDY_ARGS = {"since": "2024-01-01"}


def _cell(col: str) -> F.Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("None"))


def report_lines(report: DataFrame, order_cols: list[str]) -> DataFrame:
    """A report as numbered tab-separated text lines.

    Line 1 is the column names joined by tabs; report rows follow from line 2
    in ``order_cols`` order, each value as text with NULL written as
    ``None``.  No quoting, no trailing tab.  Rows are numbered without a
    global window (see ``number_rows``).
    """
    header = report.sparkSession.createDataFrame([(1, "\t".join(report.columns))], "line_no bigint, line string")
    body = number_rows(report, order_cols, start=2, column="line_no").select(
        "line_no", F.concat_ws("\t", *[_cell(c) for c in report.columns]).alias("line")
    )
    return header.unionByName(body)


def write_tsv(lines: DataFrame, path: str) -> None:
    """Write numbered lines as text files whose concatenation in name order is the report.

    Range partitioning on the line number puts the header in the first file
    and keeps every file's lines contiguous and sorted.
    """
    (
        lines.repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
