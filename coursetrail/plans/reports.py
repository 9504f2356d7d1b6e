"""Headline reports over the warehouse.

* ``cohort_longest_attempt_report``: longest single attempt per enrolment
  cohort (year and month of course enrolment) and lesson, over hard elements
  of one type on topics whose name contains a term.
* ``last_year_top_topics``: the topics studied by the most distinct students
  among last calendar year's enrolments, all ties returned.
* ``hard_topic_elements_by_course`` / ``hard_topic_course_list``: hard
  elements on an exactly named topic with the course they were studied in,
  and every course whose catalogue holds such an element.
* ``last_year_signups``: students who signed up on the platform last year.
* ``progress_slice``: attempt rows filtered by any mix of dimensions.
* ``rollup_cohort_report`` / ``rollup_top_topics``: the cohort and topic
  reports where a topic also matches or counts through its ancestors.

Plan shape, shared by all of them: the attempt table is by far the largest
input and is skewed on element and lesson keys.  Dimension filters are
evaluated first on the (small, size-checked) catalogue tables and applied to
attempts as broadcast semi-joins, so the attempt scan never shuffles on a
skewed key.  Attempts are then pre-aggregated to one row per student, course
and lesson (or topic) before the only large shuffle, the join with
enrolments on (student_id, course_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.calendar import in_previous_year, previous_year_bounds
from coursetrail.functions.joins import sized_broadcast, sized_broadcasts
from coursetrail.operators.topics import topic_tree_closure
from coursetrail.sources.warehouse import Warehouse

COHORT_COLUMNS = ["reg_year", "reg_month", "lesson_id", "max_duration"]


def _ancestors(wh: Warehouse) -> DataFrame:
    """Every topic with itself and each topic above it."""
    return topic_tree_closure(wh.topics).select(F.col("descendant_id").alias("topic_id"), "ancestor_id")


def hard_elements_of_type(wh: Warehouse, type_name: str, threshold: int) -> DataFrame:
    """Element ids harder than ``threshold`` whose type has exactly ``type_name``."""
    types = wh.element_types.where(F.col("type_name") == F.lit(type_name)).select(
        F.col("type_id").alias("element_type_id")
    )
    return (
        wh.elements.where(F.col("difficulty_level") > F.lit(threshold))
        .join(F.broadcast(types), "element_type_id", "left_semi")
        .select("element_id")
    )


def lessons_on_matching_topics(wh: Warehouse, term: str, through_ancestors: bool = False) -> DataFrame:
    """Lesson ids whose topic name contains ``term`` ignoring case.

    With ``through_ancestors`` a lesson also matches when any ancestor of its
    topic matches.
    """
    matching = wh.topics.where(F.lower("topic_name").contains(term.lower())).select("topic_id")
    if through_ancestors:
        closure = _ancestors(wh)
        matching = (
            closure.join(matching.withColumnRenamed("topic_id", "ancestor_id"), "ancestor_id", "left_semi")
            .select("topic_id")
            .distinct()
        )
    return wh.lessons.join(F.broadcast(matching), "topic_id", "left_semi").select("lesson_id")


def _cohort_report(wh: Warehouse, term: str, type_name: str, threshold: int,
                   through_ancestors: bool) -> DataFrame:
    elements, lessons = sized_broadcasts(hard_elements_of_type(wh, type_name, threshold),
                                         lessons_on_matching_topics(wh, term, through_ancestors))
    # Longest attempt per student, course and lesson: max is duplicate-free,
    # so copies and retries collapse map-side before any shuffle.
    per_pair = (
        wh.progress.select("student_id", "course_id", "lesson_id", "element_id", "duration_seconds")
        .join(elements, "element_id", "left_semi")
        .join(lessons, "lesson_id", "left_semi")
        .groupBy("student_id", "course_id", "lesson_id")
        .agg(F.max("duration_seconds").alias("pair_max"))
    )
    cohorts = wh.registrations.select(
        "student_id",
        "course_id",
        F.year("registration_date").alias("reg_year"),
        F.month("registration_date").alias("reg_month"),
    )
    return (
        per_pair.join(cohorts, ["student_id", "course_id"])
        .groupBy("reg_year", "reg_month", "lesson_id")
        .agg(F.max("pair_max").alias("max_duration"))
        .select(
            F.col("reg_year").cast("int"),
            F.col("reg_month").cast("int"),
            F.col("lesson_id").cast("bigint"),
            F.col("max_duration").cast("int"),
        )
        .orderBy("reg_year", "reg_month", "lesson_id")
    )


def cohort_longest_attempt_report(wh: Warehouse, term: str = "hadoop", type_name: str = "video",
                                  threshold: int = 3) -> DataFrame:
    """Longest single attempt per enrolment year, month and lesson.

    An attempt counts when its element is harder than ``threshold`` (NULL
    difficulty fails) and of the type named exactly ``type_name``, its own
    lesson's topic name contains ``term`` ignoring case (subtopics do not
    inherit), and the student is enrolled in the attempt's course.  Each
    enrolment of the pair contributes its own cohort.  Unfinished attempts
    count; an all-NULL group reports NULL.
    """
    return _cohort_report(wh, term, type_name, threshold, through_ancestors=False)


def rollup_cohort_report(wh: Warehouse, term: str = "hadoop", type_name: str = "video",
                         threshold: int = 3) -> DataFrame:
    """The cohort report where a lesson also matches through any ancestor topic."""
    return _cohort_report(wh, term, type_name, threshold, through_ancestors=True)


def _topic_students_last_year(wh: Warehouse, as_of) -> DataFrame:
    """Distinct (topic_id, student_id) over attempts of last year's enrolments."""
    regs = wh.registrations
    if "reg_year" in regs.columns:
        # year-partitioned enrolments: read only last year's folder
        regs = regs.where(F.col("reg_year") == F.lit(previous_year_bounds(as_of)[0].year))
    enrolled = regs.where(in_previous_year("registration_date", as_of)).select("student_id", "course_id")
    lessons = sized_broadcast(wh.lessons.select("lesson_id", "topic_id"))
    studied = (
        wh.progress.select("student_id", "course_id", "lesson_id")
        .join(lessons, "lesson_id")
        .select("student_id", "course_id", "topic_id")
        .distinct()
    )
    return (
        studied.join(enrolled, ["student_id", "course_id"], "left_semi")
        .select("topic_id", "student_id")
    )


def _top_topics(counts: DataFrame, topics: DataFrame) -> DataFrame:
    # The per-topic counts have one row per topic, a lookup that does not
    # grow with activity, so the one-row maximum joins back by broadcast.
    top = counts.agg(F.max("n").alias("n"))
    return (
        counts.join(F.broadcast(top), "n")
        .join(topics.select("topic_id", "topic_name"), "topic_id")
        .select(F.col("topic_id").cast("bigint"), "topic_name")
    )


def last_year_top_topics(wh: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """Topics studied by the most distinct students of last year's enrolments.

    "Last year" is the calendar year before ``as_of`` (default today) and
    applies to the enrolment date of the attempt's course, not to when the
    attempt happened.  All ties are returned, unordered, without the count.
    """
    pairs = _topic_students_last_year(wh, as_of)
    counts = pairs.groupBy("topic_id").agg(F.count_distinct("student_id").alias("n"))
    return _top_topics(counts, wh.topics)


def rollup_top_topics(wh: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """As ``last_year_top_topics``, with subtopic students counted for every ancestor."""
    pairs = _topic_students_last_year(wh, as_of).distinct()
    closure = F.broadcast(_ancestors(wh))
    lifted = pairs.join(closure, "topic_id", "left").select(
        F.coalesce("ancestor_id", "topic_id").alias("topic_id"), "student_id"
    )
    counts = lifted.groupBy("topic_id").agg(F.count_distinct("student_id").alias("n"))
    return _top_topics(counts, wh.topics)


def hard_topic_elements(wh: Warehouse, topic_name: str = "Hadoop", threshold: int = 3) -> DataFrame:
    """Catalogue elements harder than ``threshold`` under a lesson whose topic is named exactly."""
    topics = wh.topics.where(F.col("topic_name") == F.lit(topic_name)).select("topic_id")
    lessons = wh.lessons.join(F.broadcast(topics), "topic_id", "left_semi").select("lesson_id", "module_id")
    return (
        wh.elements.where(F.col("difficulty_level") > F.lit(threshold))
        .join(F.broadcast(lessons), "lesson_id")
        .select("element_id", "lesson_id", "module_id", "difficulty_level")
    )


def hard_topic_elements_by_course(wh: Warehouse, topic_name: str = "Hadoop",
                                  threshold: int = 3) -> DataFrame:
    """Studied hard elements on an exactly named topic, each with one student's course.

    The student is the lowest student id among the element's attempts and
    the course is that of the student's latest attempt at the element
    (greatest start time, then greatest progress id).  Elements nobody
    attempted are left out.  The choice is a single ``max_by`` aggregate,
    which combines map-side, so a very popular element costs one row per
    partition in the shuffle.
    """
    elements = sized_broadcast(hard_topic_elements(wh, topic_name, threshold).select(
        "element_id", "difficulty_level"
    ))
    order = F.struct(
        (-F.col("student_id")).alias("neg_student"), F.col("start_time"), F.col("progress_id")
    )
    chosen = (
        wh.progress.select("element_id", "student_id", "start_time", "progress_id", "course_id")
        .join(elements.select("element_id"), "element_id", "left_semi")
        .groupBy("element_id")
        .agg(F.max_by("course_id", order).alias("course_id"))
    )
    return chosen.join(elements, "element_id").select(
        F.col("course_id").cast("bigint"), F.col("element_id").cast("bigint"), "difficulty_level"
    )


def hard_topic_course_list(wh: Warehouse, topic_name: str = "Hadoop", threshold: int = 3) -> DataFrame:
    """Every course whose catalogue holds a hard element on the named topic, studied or not."""
    return (
        hard_topic_elements(wh, topic_name, threshold)
        .join(wh.modules.select("module_id", "course_id"), "module_id")
        .select(F.col("course_id").cast("bigint"))
        .distinct()
    )


def last_year_signups(wh: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """Students whose platform sign-up falls in the calendar year before ``as_of``."""
    return (
        wh.students.where(in_previous_year("registration_date", as_of))
        .select(F.col("student_id").cast("bigint"))
        .distinct()
    )


def progress_slice(
    wh: Warehouse,
    start_from: dt.datetime | str | None = None,
    start_to: dt.datetime | str | None = None,
    difficulty: tuple[int, int] | None = None,
    topic_ids: list[int] | None = None,
    type_names: list[str] | None = None,
    course_ids: list[int] | None = None,
) -> DataFrame:
    """Attempt rows passing every given filter, unchanged and with their multiplicity.

    ``start_time`` must lie in ``[start_from, start_to)``; the element's
    difficulty in the inclusive ``difficulty`` range; the attempt's lesson
    topic in ``topic_ids``; the element's type name in ``type_names``; the
    course in ``course_ids``.  Only the dimensions a filter needs are read,
    and each is applied as a semi-join so no attempt row is repeated.  On a
    month-partitioned attempt table the time range also selects the month
    folders to read.
    """
    facts = wh.progress
    columns = [c for c in facts.columns if c != "start_month"]
    monthly = "start_month" in facts.columns
    if start_from is not None:
        lo = F.lit(start_from).cast("timestamp_ntz")
        facts = facts.where(F.col("start_time") >= lo)
        if monthly:
            facts = facts.where(F.col("start_month") >= F.trunc(F.to_date(lo), "month"))
    if start_to is not None:
        hi = F.lit(start_to).cast("timestamp_ntz")
        facts = facts.where(F.col("start_time") < hi)
        if monthly:
            facts = facts.where(F.col("start_month") <= F.to_date(hi))
    if course_ids is not None:
        facts = facts.where(F.col("course_id").isin(list(course_ids)))
    if difficulty is not None or type_names is not None:
        elements = wh.elements
        if difficulty is not None:
            elements = elements.where(F.col("difficulty_level").between(difficulty[0], difficulty[1]))
        if type_names is not None:
            types = wh.element_types.where(F.col("type_name").isin(list(type_names))).select(
                F.col("type_id").alias("element_type_id")
            )
            elements = elements.join(F.broadcast(types), "element_type_id", "left_semi")
        facts = facts.join(sized_broadcast(elements.select("element_id")), "element_id", "left_semi")
    if topic_ids is not None:
        lessons = wh.lessons.where(F.col("topic_id").isin(list(topic_ids))).select("lesson_id")
        facts = facts.join(sized_broadcast(lessons), "lesson_id", "left_semi")
    return facts.select(*columns)


# Reference SQL (DuckDB dialect) for the reports with default parameters,
# over views named after the warehouse tables.

HARD_TOPIC_ELEMENTS_BY_COURSE_SQL = """
WITH hard AS (
    SELECT e.element_id, e.difficulty_level
    FROM dim_learning_elements e
    JOIN dim_lessons l ON e.lesson_id = l.lesson_id
    JOIN dim_topics t ON l.topic_id = t.topic_id
    WHERE t.topic_name = 'Hadoop' AND e.difficulty_level > 3
)
SELECT arg_max(f.course_id, (-f.student_id, f.start_time, f.progress_id)) AS course_id,
       h.element_id, any_value(h.difficulty_level) AS difficulty_level
FROM hard h JOIN fact_student_progress f ON f.element_id = h.element_id
GROUP BY h.element_id
"""

HARD_TOPIC_COURSE_LIST_SQL = """
SELECT DISTINCT m.course_id
FROM dim_learning_elements e
JOIN dim_lessons l ON e.lesson_id = l.lesson_id
JOIN dim_topics t ON l.topic_id = t.topic_id
JOIN dim_modules m ON l.module_id = m.module_id
WHERE t.topic_name = 'Hadoop' AND e.difficulty_level > 3
"""

LAST_YEAR_SIGNUPS_SQL = """
SELECT DISTINCT student_id FROM dim_students
WHERE year(registration_date) = year(current_date) - 1
"""

PROGRESS_SLICE_SQL = """
SELECT * FROM fact_student_progress
"""
