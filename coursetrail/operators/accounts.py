"""Merging of student accounts that share an e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast
from coursetrail.functions.partitions import partitions_for
from coursetrail.operators.attempts import distinct_attempts
from coursetrail.operators.audits import normalize_email
from coursetrail.schema import PROGRESS, REGISTRATIONS, STUDENTS
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse, table_path

#: Enrolments that a merge sets aside, since the student keeps another one in the same course.
SET_ASIDE = "repeated_registrations"


def merged_accounts(students: DataFrame) -> DataFrame:
    """(student_id, survivor_id) of every account whose address a smaller id holds too.

    Addresses are compared without case and outer white space; accounts without an address stay.
    """
    accounts = students.select("student_id", normalize_email().alias("address")).where("address is not null").repartition(partitions_for(students), "address")
    survivors = accounts.groupBy("address").agg(F.min("student_id").alias("survivor_id"), F.count("*").alias("n")).where("n > 1")
    return accounts.join(survivors, "address").where("student_id > survivor_id").groupBy("student_id").agg(F.min("survivor_id").alias("survivor_id"))


def merge_student_accounts(wh: Warehouse, out: str) -> DataFrame:
    """Write students, enrolments and attempts with merged accounts as new tables in the folder ``out``.

    The smallest id of an address survives and takes over the others' enrolments
    and attempts.  Of several enrolments in one course a student keeps the
    earliest; the rest go to the table ``SET_ASIDE``.  Returns student_id,
    survivor_id, enrolments and attempts of every account merged away.
    """
    merged = materialize(merged_accounts(wh.students), "merged-accounts")
    mapping = sized_broadcast(merged)

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(mapping, "student_id", "left").withColumn("student_id", F.coalesce("survivor_id", "student_id"))

    wh.students.join(mapping, "student_id", "left_anti").select(STUDENTS.column_names).write.mode("errorifexists").parquet(table_path(out, STUDENTS.name))
    partitions = partitions_for(wh.progress)
    distinct = distinct_attempts(wh.progress)
    if merged.count() > DEFAULT_BROADCAST_ROWS:
        # Both sides are sorted then, so the attempts are dealt out by their number again.
        distinct = distinct.repartition(partitions, "student_id")
    moved(distinct).select(PROGRESS.column_names).write.mode("errorifexists").parquet(table_path(out, PROGRESS.name))

    earliest = Window.partitionBy("student_id", "course_id").orderBy("registration_date", "registration_id")
    ranked = materialize(moved(wh.registrations).withColumn("place", F.row_number().over(earliest)), "merged-registrations")
    for name, rows in ((REGISTRATIONS.name, "place = 1"), (SET_ASIDE, "place > 1")):
        ranked.where(rows).select(REGISTRATIONS.column_names).write.mode("errorifexists").parquet(table_path(out, name))

    def of_merged(rows: DataFrame) -> DataFrame:
        return rows.join(mapping, "student_id", "left_semi")

    enrolments = of_merged(wh.registrations).groupBy("student_id").agg(F.count("*").alias("enrolments"))
    # Most accounts may be merged ones, so their attempts get as many partitions as all attempts.
    carried = of_merged(wh.progress.select("student_id", "progress_id")).repartition(partitions, "student_id", "progress_id")
    attempts = carried.groupBy("student_id").agg(F.count_distinct("progress_id").alias("attempts"))
    return merged.join(enrolments, "student_id", "left").join(attempts, "student_id", "left").fillna(0, ["enrolments", "attempts"])
