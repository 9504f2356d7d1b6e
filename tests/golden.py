"""A small hand-made warehouse covering the report edge cases.

All names, dates and numbers are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from coursetrail import schema as S
from coursetrail.sources.warehouse import Warehouse

AS_OF = "2025-06-15"


def ts(s):
    return dt.datetime.fromisoformat(s)


ELEMENT_TYPES = [
    (1, "text", None), (2, "image", None), (3, "animation", None), (4, "video", None),
    (5, "audio", None), (6, "test", None), (7, "open_form", None),
]

TOPICS = [
    (1, "Hadoop", None, None), (2, "HDFS", None, 1), (3, "MapReduce", None, 1), (4, "YARN", None, 1),
    (5, "HBase", None, 1), (6, "Hive", None, 1), (7, "Python", None, None), (8, "SQL", None, None),
    (9, "Machine Learning", None, None), (10, "Data Science", None, None), (11, "Big Data", None, None),
    (12, "Advanced HADOOP", None, None),
]

STUDENTS = [
    (1, "Ann", "Lee", "ann@example.com", ts("2024-01-01 00:00:00"), None),
    (2, "Bob", "Ray", "bob@example.com", ts("2024-12-31 23:59:59"), None),
    (3, "Cid", "Moe", "cid@example.com", ts("2023-12-31 23:59:59"), None),
    (4, "Dee", "Fox", "dee@example.com", ts("2025-01-01 00:00:00"), None),
]

COURSES = [
    (1, "Course one", None, ts("2020-01-01 00:00:00"), True),
    (2, "Course two", None, ts("2020-01-01 00:00:00"), True),
]

MODULES = [(1, 1, "M1", 1), (2, 2, "M2", 1)]

LESSONS = [(1, 1, "L1", 1, 1), (2, 1, "L2", 2, 2), (3, 2, "L3", 1, 12), (4, 2, "L4", 2, 1)]

ELEMENTS = [
    (1, 1, 4, 4, 1, "E1", True, None),
    (2, 1, 4, 3, 2, "E2", False, None),
    (3, 1, 6, 5, 3, "E3", True, None),
    (4, 2, 4, 5, 1, "E4", False, None),
    (5, 3, 4, 5, 1, "E5", True, None),
    (6, 1, 4, None, 4, "E6", False, None),
    (7, 4, 4, 5, 1, "E7", True, None),
]

REGISTRATIONS = [
    (1, 1, 1, ts("2024-03-12 00:00:00"), None, True),
    (2, 2, 1, ts("2024-12-31 23:59:59"), None, True),
    (3, 3, 1, ts("2023-12-31 23:59:59"), None, True),
    (4, 1, 2, ts("2025-01-01 00:00:00"), None, True),
]

# element -> (lesson, module, course)
_ANCESTRY = {1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 1, 1), 4: (2, 1, 1), 5: (3, 2, 2), 6: (1, 1, 1), 7: (4, 2, 2)}


def _fact(pid, student, element, start, duration, completed, score=None):
    lesson, module, course = _ANCESTRY[element]
    s = ts(start)
    end = None if duration is None else s + dt.timedelta(seconds=duration)
    return (pid, student, course, module, lesson, element, s, end, duration,
            None if score is None else Decimal(score), completed, False)


PROGRESS = [
    _fact(1, 1, 1, "2024-03-13 10:00:00", 1350, True),
    _fact(2, 1, 1, "2024-03-14 10:00:00", 200, False),
    _fact(3, 1, 2, "2024-03-15 10:00:00", 9000, True),
    _fact(4, 1, 3, "2024-03-16 10:00:00", 8000, True, "91.50"),
    _fact(5, 1, 4, "2024-03-17 10:00:00", 7000, True),
    _fact(6, 1, 6, "2024-03-18 10:00:00", 6000, True),
    _fact(7, 1, 5, "2025-01-02 10:00:00", 500, True),
    _fact(8, 2, 1, "2025-01-03 10:00:00", None, False),
    _fact(9, 2, 4, "2025-01-04 10:00:00", 100, True),
    _fact(10, 3, 1, "2024-01-05 10:00:00", 700, True),
    _fact(11, 4, 1, "2025-01-06 10:00:00", 9999, True),
]

ROWS = {
    "dim_element_types": ELEMENT_TYPES,
    "dim_topics": TOPICS,
    "dim_students": STUDENTS,
    "dim_courses": COURSES,
    "dim_modules": MODULES,
    "dim_lessons": LESSONS,
    "dim_learning_elements": ELEMENTS,
    "dim_course_registrations": REGISTRATIONS,
    "fact_student_progress": PROGRESS,
}


def golden_warehouse(spark, **overrides):
    frames = {}
    for name, rows in ROWS.items():
        rows = overrides.get(name, rows)
        frames[name] = spark.createDataFrame(rows, S.spec(name).schema)
    return Warehouse(spark, None, frames)
