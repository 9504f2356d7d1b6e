"""Expected rows over the hand-made warehouse, with attempts made up for each case."""

import datetime as dt
import os

from golden import ELEMENTS, PROGRESS, REGISTRATIONS, STUDENTS, golden_warehouse, ts
from table_rows import duck_rows, spark_rows

from coursetrail.operators.accounts import SET_ASIDE, merge_student_accounts, merged_accounts
from coursetrail.plans import engagement as E
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import Warehouse, table_path


def attempt(pid, student, start, end, element=1):
    return (pid, student, 1, 1, 1, element, ts(start), end and ts(end), None, None, True, False)


def test_study_sessions_end_after_a_pause(spark):
    rows = [
        attempt(1, 1, "2025-01-01 10:00:00", "2025-01-01 12:00:00"),
        attempt(2, 1, "2025-01-01 10:10:00", "2025-01-01 10:20:00", 2),
        attempt(2, 1, "2025-01-01 10:10:00", "2025-01-01 10:20:00", 2),
        attempt(3, 1, "2025-01-01 12:30:00", None),  # a pause of exactly half an hour
        attempt(4, 1, "2025-01-01 13:00:01", "2025-01-01 12:00:00"),
        attempt(5, 1, "2025-01-01 13:00:01", None, 3),
        attempt(6, 2, "2025-01-01 10:00:00", None),
    ]
    assert spark_rows(E.study_sessions(golden_warehouse(spark, fact_student_progress=rows))) == [
        (1, ts("2025-01-01 10:00:00"), ts("2025-01-01 12:30:00"), 3, 2, 1),
        (1, ts("2025-01-01 13:00:01"), ts("2025-01-01 13:00:01"), 2, 2, 1),
        (2, ts("2025-01-01 10:00:00"), ts("2025-01-01 10:00:00"), 1, 1, 1),
    ]


def test_active_students_equal_plain_counts(spark, wh, duck_sf001):
    got = E.active_students_calendar(wh, os.path.join(work_dir(spark, "dates"), "dim_dates"))
    windows = ", ".join(f"(SELECT count(DISTINCT student_id) FROM f WHERE day BETWEEN d - {n - 1} AND d)" for n in E.ACTIVE_DAYS)
    plain = duck_rows(duck_sf001, f"""
        WITH f AS (SELECT DISTINCT progress_id, student_id, start_time::DATE AS day FROM fact_student_progress),
        days AS (SELECT unnest(range((SELECT min(day) FROM f), (SELECT max(day) + 1 FROM f), INTERVAL 1 DAY))::DATE AS d)
        SELECT d, (SELECT count(*) FROM f WHERE day = d), {windows} FROM days""")
    assert spark_rows(got.select("full_date", "attempts", *[f"students_{n}d" for n in E.ACTIVE_DAYS])) == plain
    nothing = golden_warehouse(spark, fact_student_progress=[])
    assert E.active_students_calendar(nothing, os.path.join(work_dir(spark, "dates"), "dim_dates")).count() == 0


def test_dropoff_funnel_follows_the_course(spark):
    repeated = golden_warehouse(spark, fact_student_progress=PROGRESS + PROGRESS[:3], dim_learning_elements=ELEMENTS + ELEMENTS[:1], dim_course_registrations=REGISTRATIONS + REGISTRATIONS[:1])
    for warehouse in (golden_warehouse(spark), repeated):
        assert spark_rows(E.course_dropoff_funnel(warehouse)) == [
            (1, 1, 1, 3, 3, 3, 2), (1, 2, 2, 3, 2, 1, 1), (1, 3, 3, 3, 2, 1, 1), (1, 4, 5, 3, 2, 2, 2), (1, 6, 4, 3, 2, 1, 1),
            (2, 5, 1, 1, 1, 1, 1), (2, 7, 2, 1, 0, 0, 0),
        ]


def test_retention_counts_quiet_months(spark):
    rows = {r[:2]: r[2:] for r in spark_rows(E.signup_cohort_retention(golden_warehouse(spark)))}
    assert len(rows) == 14 + 13 + 2 + 1  # up to January 2025
    first = dt.date(2024, 1, 1)
    assert rows[first, 2] == (1, 1, 1.0) and rows[first, 3] == (1, 0, 0.0) and rows[first, 12] == (1, 1, 1.0)
    assert rows[dt.date(2023, 12, 1), 1] == (1, 1, 1.0) and rows[dt.date(2025, 1, 1), 0] == (1, 1, 1.0)


def test_accounts_with_one_address_become_one(spark):
    twin = (9, "Ann", "Lee", " ANN@example.com ", ts("2024-02-01 00:00:00"), None)
    enrolments = [*REGISTRATIONS, (5, 9, 1, ts("2024-03-01 00:00:00"), None, True), (6, 9, 2, ts("2025-02-01 00:00:00"), None, True)]
    attempts = [*PROGRESS, attempt(20, 9, "2024-03-02 10:00:00", None), attempt(20, 9, "2024-03-02 10:00:00", None)]
    before = golden_warehouse(spark, dim_students=[*STUDENTS, twin], dim_course_registrations=enrolments, fact_student_progress=attempts)
    out = work_dir(spark, "merged")
    assert spark_rows(merge_student_accounts(before, out)) == [(9, 1, 2, 1)]
    after = Warehouse(spark, out)
    assert spark_rows(after.students.select("student_id")) == [(1,), (2,), (3,), (4,)]
    assert spark_rows(after.registrations.select("registration_id", "student_id")) == [(2, 2), (3, 3), (4, 1), (5, 1)]
    assert spark_rows(spark.read.parquet(table_path(out, SET_ASIDE)).select("registration_id", "student_id")) == [(1, 1), (6, 1)]
    assert after.progress.count() == len(PROGRESS) + 1 and after.progress.where("progress_id = 20").first()["student_id"] == 1
    assert merged_accounts(after.students).count() == 0
