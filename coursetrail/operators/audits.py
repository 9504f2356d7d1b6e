"""Consistency audits beyond the declared rules.

* ``progress_ancestry_audit``: attempts whose course, module or lesson
  disagree with their element's place in the catalogue.
* ``unregistered_progress_audit``: students with attempts in a course they
  are not enrolled in.
* ``enrolment_timeline_audit``: enrolments dated before sign-up or course
  creation, and active flags that contradict completion.
* ``email_variant_duplicates``: addresses that differ only by case or
  surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators.attempts import distinct_attempts
from coursetrail.sources.warehouse import Warehouse


def _problems(*checks: tuple[str, F.Column]) -> F.Column:
    return F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    ))


def progress_ancestry_audit(wh: Warehouse) -> DataFrame:
    """Attempts whose course, module or lesson differ from the element's ancestry.

    ``mismatched`` lists the differing levels among course, lesson and
    module; ``['element']`` when the element is unknown.  A level that cannot
    be derived because a catalogue link is missing counts as differing.
    Copies appear once.  The catalogue (element -> lesson -> module ->
    course) is resolved first and joined to attempts by broadcast after a
    size check, so the skewed element key never shuffles.
    """
    catalogue = (
        wh.elements.select("element_id", F.col("lesson_id").alias("e_lesson"))
        .join(wh.lessons.select(F.col("lesson_id").alias("e_lesson"), F.col("module_id").alias("e_module")),
              "e_lesson", "left")
        .join(wh.modules.select(F.col("module_id").alias("e_module"), F.col("course_id").alias("e_course")),
              "e_module", "left")
        .withColumn("_known", F.lit(True))
    )
    facts = wh.progress.select("progress_id", "element_id", "course_id", "module_id", "lesson_id")
    checked = facts.join(sized_broadcast(catalogue), "element_id", "left")
    mismatched = F.when(F.col("_known").isNull(), F.array(F.lit("element"))).otherwise(
        _problems(
            ("course", ~F.col("course_id").eqNullSafe(F.col("e_course")) | F.col("e_course").isNull()),
            ("lesson", ~F.col("lesson_id").eqNullSafe(F.col("e_lesson")) | F.col("e_lesson").isNull()),
            ("module", ~F.col("module_id").eqNullSafe(F.col("e_module")) | F.col("e_module").isNull()),
        )
    )
    return (
        checked.select("progress_id", "element_id", mismatched.alias("mismatched"))
        .where(F.size("mismatched") > 0)
        .dropDuplicates(["progress_id"])
    )


def unregistered_progress_audit(wh: Warehouse) -> DataFrame:
    """(student, course) pairs with attempts but no enrolment in that course.

    Columns: ``student_id``, ``course_id``, ``attempts`` (distinct attempts),
    ``first_start`` and ``last_start``.  Attempts are aggregated per pair
    before the anti-join with enrolments, so the join sees one row per pair.
    """
    per_pair = wh.progress.groupBy("student_id", "course_id").agg(
        F.count_distinct("progress_id").alias("attempts"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    enrolled = wh.registrations.select("student_id", "course_id")
    return per_pair.join(enrolled, ["student_id", "course_id"], "left_anti")


def enrolment_timeline_audit(wh: Warehouse) -> DataFrame:
    """Enrolments with timeline or flag problems, as a sorted ``problems`` array.

    ``before_signup``, ``before_course``, ``completion_before_start``,
    ``active_but_completed`` and ``inactive_not_completed``.  Unknown
    students or courses and NULL values raise no problem for the
    comparisons they touch.
    """
    students = wh.students.select("student_id", F.col("registration_date").alias("signup"))
    courses = sized_broadcast(wh.courses.select("course_id", "creation_date"))
    regs = wh.registrations.join(students, "student_id", "left").join(courses, "course_id", "left")
    reg = F.col("registration_date")
    problems = _problems(
        ("before_signup", F.coalesce(reg < F.col("signup"), F.lit(False))),
        ("before_course", F.coalesce(reg < F.col("creation_date"), F.lit(False))),
        ("completion_before_start", F.coalesce(F.col("completion_date") < reg, F.lit(False))),
        ("active_but_completed", F.coalesce(F.col("is_active") & F.col("completion_date").isNotNull(), F.lit(False))),
        ("inactive_not_completed",
         F.coalesce(~F.col("is_active") & F.col("completion_date").isNull(), F.lit(False))),
    )
    return (
        regs.select("registration_id", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def normalize_email(col: str = "email") -> F.Column:
    """Lower-case with leading and trailing white space (Unicode) removed."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def email_variant_duplicates(wh: Warehouse) -> DataFrame:
    """Normalised addresses held by two or more distinct students.

    The number of students per address is counted first; ids are gathered
    only for the addresses that repeat.
    """
    pairs = wh.students.select(normalize_email().alias("normalized_email"), "student_id").where(
        F.col("normalized_email").isNotNull()
    ).distinct()
    repeated = pairs.groupBy("normalized_email").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (
        pairs.join(repeated, "normalized_email", "left_semi")
        .groupBy("normalized_email")
        .agg(F.array_sort(F.collect_list("student_id")).alias("student_ids"), F.count(F.lit(1)).alias("n"))
    )


def attempt_duration_audit(wh: Warehouse, limit_seconds: int = 86_400) -> DataFrame:
    """Attempts whose stored duration is missing, contradicts their times, or is too long for one sitting.

    One row per ``progress_id`` with at least one problem; ``elapsed_seconds``
    are the whole seconds from start to end.
    """
    attempts = distinct_attempts(wh.progress.select("progress_id", "start_time", "end_time", "duration_seconds"))
    start, end, stored, elapsed = (F.col(c) for c in ("start_time", "end_time", "duration_seconds", "elapsed_seconds"))
    # From the interval's parts, since these times have no zone whose clock changes could count.
    seconds = sum(F.extract(F.lit(part), end - start) * size for part, size in (("DAY", 86_400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    found = F.array(
        F.when(end < start, "ends_before_start"),
        F.when(end.isNotNull() & stored.isNull(), "missing_duration"),
        F.when(end.isNull() & stored.isNotNull(), "missing_end"),
        F.when(elapsed >= limit_seconds, "too_long"),
        F.when(stored != elapsed, "wrong_duration"),
    )
    return (
        attempts.withColumn("elapsed_seconds", seconds.cast("bigint"))
        .select("progress_id", "duration_seconds", "elapsed_seconds", F.array_compact(found).alias("problems"))
        .where(F.size("problems") > 0)
    )


# Reference SQL (DuckDB dialect) for the audits.

PROGRESS_ANCESTRY_AUDIT_SQL = """
WITH c AS (
    SELECT e.element_id, e.lesson_id AS el, l.module_id AS em, m.course_id AS ec
    FROM dim_learning_elements e LEFT JOIN dim_lessons l ON e.lesson_id = l.lesson_id
    LEFT JOIN dim_modules m ON l.module_id = m.module_id),
f AS (SELECT DISTINCT progress_id, element_id, course_id, module_id, lesson_id FROM fact_student_progress)
SELECT f.progress_id, f.element_id,
    CASE WHEN c.element_id IS NULL THEN ['element'] ELSE list_sort(list_filter([
        CASE WHEN c.ec IS NULL OR c.ec <> f.course_id THEN 'course' END,
        CASE WHEN c.el IS NULL OR c.el <> f.lesson_id THEN 'lesson' END,
        CASE WHEN c.em IS NULL OR c.em <> f.module_id THEN 'module' END], lambda x: x IS NOT NULL)) END
        AS mismatched
FROM f LEFT JOIN c ON f.element_id = c.element_id
WHERE c.element_id IS NULL OR c.ec IS NULL OR c.el IS NULL OR c.em IS NULL
   OR c.ec <> f.course_id OR c.el <> f.lesson_id OR c.em <> f.module_id
"""

UNREGISTERED_PROGRESS_AUDIT_SQL = """
SELECT f.student_id, f.course_id, count(DISTINCT progress_id) AS attempts, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM fact_student_progress f
WHERE NOT EXISTS (SELECT 1 FROM dim_course_registrations r
                  WHERE r.student_id = f.student_id AND r.course_id = f.course_id)
GROUP BY 1, 2
"""

ENROLMENT_TIMELINE_AUDIT_SQL = """
WITH p AS (
    SELECT r.registration_id, list_sort(list_filter([
        CASE WHEN r.registration_date < s.registration_date THEN 'before_signup' END,
        CASE WHEN r.registration_date < c.creation_date THEN 'before_course' END,
        CASE WHEN r.completion_date < r.registration_date THEN 'completion_before_start' END,
        CASE WHEN r.is_active AND r.completion_date IS NOT NULL THEN 'active_but_completed' END,
        CASE WHEN NOT r.is_active AND r.completion_date IS NULL THEN 'inactive_not_completed' END],
        lambda x: x IS NOT NULL)) AS problems
    FROM dim_course_registrations r LEFT JOIN dim_students s ON r.student_id = s.student_id
    LEFT JOIN dim_courses c ON r.course_id = c.course_id)
SELECT registration_id, problems FROM p WHERE len(problems) > 0
"""

EMAIL_VARIANT_DUPLICATES_SQL = """
WITH s AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email, student_id
    FROM dim_students WHERE email IS NOT NULL)
SELECT normalized_email, list_sort(list(student_id)) AS student_ids, count(*) AS n
FROM s GROUP BY normalized_email HAVING count(*) >= 2
"""
