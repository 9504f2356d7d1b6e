"""Course catalogue views: contents with full ancestry, and catalogue sizes.

The catalogue (courses > modules > lessons > elements) is small next to the
activity tables and bounded by the number of courses, so these are plain
joins that Spark broadcasts by its own size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.sources.warehouse import Warehouse


def course_contents(wh: Warehouse) -> DataFrame:
    """Every element with its lesson, module and course, for all courses at once.

    Elements whose lesson or module is missing are left out; courses absent
    from the course table still appear.
    """
    return (
        wh.elements.select("element_id", "lesson_id", "element_type_id", "difficulty_level", "is_required")
        .join(wh.lessons.select("lesson_id", "module_id"), "lesson_id")
        .join(wh.modules.select("module_id", "course_id"), "module_id")
        .select("course_id", "module_id", "lesson_id", "element_id", "element_type_id", "difficulty_level",
                "is_required")
    )


def course_element_counts(wh: Warehouse) -> DataFrame:
    """Per course: modules, lessons, elements and required elements (zeros when empty)."""
    modules = wh.modules.select("module_id", "course_id")
    lessons = wh.lessons.select("lesson_id", "module_id").join(modules, "module_id")
    elements = wh.elements.select("element_id", "lesson_id", "is_required").join(lessons, "lesson_id")
    n_modules = modules.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_modules"))
    n_lessons = lessons.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_lessons"))
    n_elements = elements.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count_if(F.coalesce(F.col("is_required"), F.lit(False))).alias("n_required"),
    )
    counts = ["n_modules", "n_lessons", "n_elements", "n_required"]
    return (
        wh.courses.select("course_id")
        .join(n_modules, "course_id", "left")
        .join(n_lessons, "course_id", "left")
        .join(n_elements, "course_id", "left")
        .select("course_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


COURSE_CONTENTS_SQL = """
SELECT m.course_id, l.module_id, e.lesson_id, e.element_id, e.element_type_id, e.difficulty_level, e.is_required
FROM dim_learning_elements e
JOIN dim_lessons l ON e.lesson_id = l.lesson_id
JOIN dim_modules m ON l.module_id = m.module_id
"""

COURSE_ELEMENT_COUNTS_SQL = """
SELECT c.course_id,
       (SELECT count(*) FROM dim_modules m WHERE m.course_id = c.course_id) AS n_modules,
       (SELECT count(*) FROM dim_lessons l JOIN dim_modules m USING (module_id)
         WHERE m.course_id = c.course_id) AS n_lessons,
       (SELECT count(*) FROM dim_learning_elements e JOIN dim_lessons l USING (lesson_id)
         JOIN dim_modules m USING (module_id) WHERE m.course_id = c.course_id) AS n_elements,
       (SELECT count(*) FROM dim_learning_elements e JOIN dim_lessons l USING (lesson_id)
         JOIN dim_modules m USING (module_id) WHERE m.course_id = c.course_id AND e.is_required) AS n_required
FROM dim_courses c
"""
