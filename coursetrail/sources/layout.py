"""A partitioned storage layout for the large tables.

Reports filter attempts by start time and enrolments by enrolment year, so
the layout writes:

* attempts de-duplicated and partitioned by ``start_month`` (first day of
  the month of ``start_time``), clustered by course and lesson inside;
* enrolments partitioned by ``reg_year`` (year of ``registration_date``),
  clustered by student and course;
* the catalogue and lookup tables unpartitioned.

``Warehouse`` reads the layout like the flat one; the partition columns
appear as extra columns, and the reports add filters on them so that only
the months or years they need are listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from coursetrail.operators.attempts import write_month_partitioned
from coursetrail.schema import PROGRESS, REGISTRATIONS, WAREHOUSE_TABLES
from coursetrail.sources.warehouse import Warehouse, table_path


def write_registrations_by_year(registrations, path: str) -> None:
    """Enrolments partitioned by enrolment year, range-laid out on (year, student, course)."""
    (
        registrations.select(*REGISTRATIONS.column_names, F.year("registration_date").alias("reg_year"))
        .repartitionByRange("reg_year", "student_id", "course_id")
        .sortWithinPartitions("reg_year", "student_id", "course_id")
        .write.mode("errorifexists")
        .partitionBy("reg_year")
        .parquet(path)
    )


def write_partitioned_warehouse(wh: Warehouse, root: str) -> None:
    """Write every warehouse table under a new ``root`` in the partitioned layout."""
    for spec in WAREHOUSE_TABLES:
        path = table_path(root, spec.name)
        if spec.name == PROGRESS.name:
            write_month_partitioned(wh.progress, path)
        elif spec.name == REGISTRATIONS.name:
            write_registrations_by_year(wh.registrations, path)
        else:
            wh.table(spec.name).select(*spec.column_names).write.mode("errorifexists").parquet(path)
