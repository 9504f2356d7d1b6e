"""Activity summaries over attempts and enrolments.

Counts, sums and quantiles over attempts count each attempt once: the feed
re-delivers some rows as exact copies, so these either de-duplicate on
``progress_id`` or count distinct ``progress_id``.  Hot keys (one element can
hold a tenth of all attempts) are handled by aggregating on composite keys
first and only then on the hot key, so every shuffle is spread over many
tasks and the final per-key step sees one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.calendar import is_weekend, iso_weekday
from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators.attempts import distinct_attempts
from coursetrail.plans.catalogue import course_contents
from coursetrail.sources.warehouse import Warehouse


def monthly_enrolment_counts(wh: Warehouse) -> DataFrame:
    """Enrolments, distinct students and completions per course and enrolment month."""
    return (
        wh.registrations.groupBy(
            "course_id",
            F.year("registration_date").alias("reg_year"),
            F.month("registration_date").alias("reg_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("student_id").alias("students"),
            F.count("completion_date").alias("completed"),
        )
    )


def weekday_activity_profile(wh: Warehouse) -> DataFrame:
    """Attempts, distinct students and study time per ISO weekday of attempt start.

    Attempts are counted once per ``progress_id``.
    """
    facts = distinct_attempts(wh.progress.select("progress_id", "student_id", "start_time", "duration_seconds"))
    day = F.to_date("start_time")
    return (
        facts.groupBy(iso_weekday(day).cast("int").alias("day_of_week"), F.date_format(day, "EEEE").alias("day_name"), is_weekend(day).alias("is_weekend"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("student_id").alias("students"),
            F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
        )
        .orderBy("day_of_week")
    )


def element_score_stats(wh: Warehouse) -> DataFrame:
    """Score statistics per element over distinct scored attempts."""
    scored = distinct_attempts(
        wh.progress.where(F.col("score").isNotNull()).select("progress_id", "element_id", "student_id", "score")
    )
    return scored.groupBy("element_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        # exact decimal sum, then one double division: independent of the
        # order in which partial sums are combined
        (F.sum("score").cast("double") / F.count(F.lit(1))).alias("avg_score"),
        F.count_distinct("student_id").alias("students"),
    )


def enrolment_progress_summary(wh: Warehouse) -> DataFrame:
    """Per enrolled (student, course): attempts, elements attempted and completed,
    and completed required elements against the course's required total.

    Attempts are first reduced to one row per (student, course, element)
    with the attempt count and an any-completed flag; the required flag of
    the course catalogue is attached by a size-checked broadcast; then one
    aggregate per (student, course) gives every measure.
    """
    required = course_contents(wh).where(F.col("is_required")).select("course_id", "element_id").distinct()
    per_element = (
        wh.progress.groupBy("student_id", "course_id", "element_id")
        .agg(F.count_distinct("progress_id").alias("attempts"),
             F.max(F.coalesce("is_completed", F.lit(False))).alias("completed"))
        .join(sized_broadcast(required.withColumn("required", F.lit(True))), ["course_id", "element_id"], "left")
    )
    per_pair = per_element.groupBy("student_id", "course_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("elements_attempted"),
        F.count_if("completed").alias("elements_completed"),
        F.count_if(F.col("completed") & F.col("required").isNotNull()).alias("required_completed"),
    )
    required_total = required.groupBy("course_id").agg(F.count(F.lit(1)).alias("required_total"))
    pairs = wh.registrations.select("student_id", "course_id").distinct()
    measures = ["attempts", "elements_attempted", "elements_completed", "required_total", "required_completed"]
    return (
        pairs.join(per_pair, ["student_id", "course_id"], "left")
        .join(sized_broadcast(required_total), "course_id", "left")
        .select("student_id", "course_id", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    )


def student_activity_summary(wh: Warehouse) -> DataFrame:
    """Per student: first and last attempt start, attempts, courses and total study seconds."""
    facts = distinct_attempts(wh.progress.select("progress_id", "student_id", "course_id", "start_time",
                                                 "duration_seconds"))
    return facts.groupBy("student_id").agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("course_id").alias("courses"),
        F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
    )


def topic_popularity_by_year(wh: Warehouse) -> DataFrame:
    """Distinct students per topic and enrolment year, ranked within the year.

    A student counts for a topic in year Y when they attempted a lesson on
    that topic in a course they enrolled in during Y.  ``rank`` is 1 for the
    most popular topic of the year; ties share a rank.  Attempts are reduced
    to distinct (student, course, topic) before the join with enrolments.
    """
    lessons = sized_broadcast(wh.lessons.select("lesson_id", "topic_id"))
    studied = (
        wh.progress.select("student_id", "course_id", "lesson_id")
        .join(lessons, "lesson_id")
        .select("student_id", "course_id", "topic_id")
        .distinct()
    )
    years = wh.registrations.select("student_id", "course_id", F.year("registration_date").alias("reg_year"))
    counts = (
        studied.join(years, ["student_id", "course_id"])
        .groupBy("reg_year", "topic_id")
        .agg(F.count_distinct("student_id").alias("students"))
    )
    # One row per (year, topic): bounded by the topic lookup, so the
    # per-year ranking window is small.
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("reg_year").orderBy(F.desc("students")))
    )
    return ranked.select("reg_year", "topic_id", "students", F.col("rank").cast("int"))


def element_attempt_top_k(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` most attempted elements with attempts and distinct students.

    Attempts per element are summed from per-(element, student) counts, so
    the hot element is split over its students before the final per-element
    step.  Ties go to the lower element id.
    """
    per_student = wh.progress.groupBy("element_id", "student_id").agg(
        F.count_distinct("progress_id").alias("attempts")
    )
    per_element = per_student.groupBy("element_id").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("students")
    )
    top = per_element.orderBy(F.desc("attempts"), "element_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("attempts"), "element_id")).cast("int").alias("position"),
        "element_id", F.col("attempts").cast("bigint"), F.col("students").cast("bigint"),
    )


# Register size of the HLL sketches: 2^12 registers, about 1.6% relative
# standard error; small groups stay in the sketch's exact list mode.
HLL_LG_CONFIG_K = 12


def approx_students_per_topic_month(wh: Warehouse, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct students per topic and month of activity.

    One mergeable HLL sketch per group, built map-side and merged after the
    shuffle, so the shuffle carries at most one small sketch per group and
    task however many attempts a group has.  Copies and repeat attempts hash
    to the same register and do not inflate the estimate.
    """
    lessons = sized_broadcast(wh.lessons.select("lesson_id", "topic_id"))
    return (
        wh.progress.select("student_id", "lesson_id", "start_time")
        .join(lessons, "lesson_id")
        .groupBy("topic_id", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", lg_config_k)).alias("students"))
    )


# Relative rank accuracy of the duration quantiles: 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def duration_quantiles_by_lesson(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of attempt duration per lesson.

    Each returned value is an actual duration of the lesson; its rank is
    within ``n / accuracy`` of the exact rank.  The quantile summaries are
    built map-side and merged after the shuffle.
    """
    facts = distinct_attempts(
        wh.progress.where(F.col("duration_seconds").isNotNull()).select("progress_id", "lesson_id",
                                                                         "duration_seconds")
    )
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.groupBy("lesson_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("lesson_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                F.col("q")[2].cast("int").alias("p99"))
    )


MONTHLY_ENROLMENT_COUNTS_SQL = """
SELECT course_id, CAST(year(registration_date) AS INTEGER) AS reg_year,
       CAST(month(registration_date) AS INTEGER) AS reg_month,
       count(*) AS registrations, count(DISTINCT student_id) AS students, count(completion_date) AS completed
FROM dim_course_registrations GROUP BY 1, 2, 3
"""

ELEMENT_SCORE_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fact_student_progress WHERE score IS NOT NULL)
SELECT element_id, count(*) AS scored, min(score) AS min_score, max(score) AS max_score,
       CAST(sum(score) AS DOUBLE) / count(*) AS avg_score, count(DISTINCT student_id) AS students
FROM a GROUP BY element_id
"""

ENROLMENT_PROGRESS_SUMMARY_SQL = """
WITH pairs AS (SELECT DISTINCT student_id, course_id FROM dim_course_registrations),
contents AS (
    SELECT m.course_id, e.element_id, e.is_required
    FROM dim_learning_elements e JOIN dim_lessons l ON e.lesson_id = l.lesson_id
    JOIN dim_modules m ON l.module_id = m.module_id),
req AS (SELECT DISTINCT course_id, element_id FROM contents WHERE is_required),
f AS (SELECT DISTINCT * FROM fact_student_progress),
s AS (
    SELECT student_id, course_id, count(DISTINCT progress_id) AS attempts,
           count(DISTINCT element_id) AS elements_attempted,
           count(DISTINCT CASE WHEN is_completed THEN element_id END) AS elements_completed
    FROM f GROUP BY 1, 2),
rc AS (
    SELECT f.student_id, f.course_id, count(DISTINCT f.element_id) AS required_completed
    FROM f JOIN req ON f.course_id = req.course_id AND f.element_id = req.element_id
    WHERE f.is_completed GROUP BY 1, 2),
rt AS (SELECT course_id, count(*) AS required_total FROM req GROUP BY 1)
SELECT p.student_id, p.course_id, coalesce(s.attempts, 0) AS attempts,
       coalesce(s.elements_attempted, 0) AS elements_attempted,
       coalesce(s.elements_completed, 0) AS elements_completed,
       coalesce(rt.required_total, 0) AS required_total,
       coalesce(rc.required_completed, 0) AS required_completed
FROM pairs p
LEFT JOIN s ON p.student_id = s.student_id AND p.course_id = s.course_id
LEFT JOIN rc ON p.student_id = rc.student_id AND p.course_id = rc.course_id
LEFT JOIN rt ON p.course_id = rt.course_id
"""

STUDENT_ACTIVITY_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_student_progress)
SELECT student_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS attempts,
       count(DISTINCT course_id) AS courses, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
FROM f GROUP BY student_id
"""

ELEMENT_ATTEMPT_TOP_K_SQL = """
WITH e AS (
    SELECT element_id, count(DISTINCT progress_id) AS attempts, count(DISTINCT student_id) AS students
    FROM fact_student_progress GROUP BY element_id)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, element_id) AS INTEGER) AS position,
       element_id, attempts, students
FROM e ORDER BY attempts DESC, element_id LIMIT 10
"""
