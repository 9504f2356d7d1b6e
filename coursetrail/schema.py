"""Declarative description of the learning-platform warehouse.

One table list drives everything that depends on the warehouse layout:
reading files with their declared types, the integrity checks (keys,
uniqueness, references, not-null, text length, decimal precision, ranges),
column defaults for partial batches and the order of a cascading reset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
SCORE = T.DecimalType(5, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


ELEMENT_TYPES = TableSpec(
    "dim_element_types",
    (("type_id", LONG), ("type_name", STR), ("description", STR)),
    primary_key="type_id",
    not_null=("type_name",),
    unique=(("type_name",),),
    max_length={"type_name": 50, "description": 255},
)

TOPICS = TableSpec(
    "dim_topics",
    (("topic_id", LONG), ("topic_name", STR), ("description", STR), ("parent_topic_id", LONG)),
    primary_key="topic_id",
    not_null=("topic_name",),
    unique=(("topic_name",),),
    foreign_keys=(ForeignKey("parent_topic_id", "dim_topics", "topic_id"),),
    max_length={"topic_name": 255},
)

STUDENTS = TableSpec(
    "dim_students",
    (
        ("student_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("registration_date", TS),
        ("last_login", TS),
    ),
    primary_key="student_id",
    not_null=("first_name", "last_name", "email", "registration_date"),
    unique=(("email",),),
    max_length={"first_name": 100, "last_name": 100, "email": 255},
)

COURSES = TableSpec(
    "dim_courses",
    (
        ("course_id", LONG),
        ("course_name", STR),
        ("description", STR),
        ("creation_date", TS),
        ("is_active", BOOL),
    ),
    primary_key="course_id",
    not_null=("course_name", "creation_date"),
    max_length={"course_name": 255},
    defaults={"is_active": True},
)

MODULES = TableSpec(
    "dim_modules",
    (("module_id", LONG), ("course_id", LONG), ("module_name", STR), ("module_order", INT)),
    primary_key="module_id",
    not_null=("course_id", "module_name", "module_order"),
    foreign_keys=(ForeignKey("course_id", "dim_courses", "course_id"),),
    max_length={"module_name": 255},
)

LESSONS = TableSpec(
    "dim_lessons",
    (
        ("lesson_id", LONG),
        ("module_id", LONG),
        ("lesson_name", STR),
        ("lesson_order", INT),
        ("topic_id", LONG),
    ),
    primary_key="lesson_id",
    not_null=("module_id", "lesson_name", "lesson_order", "topic_id"),
    foreign_keys=(
        ForeignKey("module_id", "dim_modules", "module_id"),
        ForeignKey("topic_id", "dim_topics", "topic_id"),
    ),
    max_length={"lesson_name": 255},
)

ELEMENTS = TableSpec(
    "dim_learning_elements",
    (
        ("element_id", LONG),
        ("lesson_id", LONG),
        ("element_type_id", LONG),
        ("difficulty_level", INT),
        ("element_order", INT),
        ("title", STR),
        ("is_required", BOOL),
        ("content_url", STR),
    ),
    primary_key="element_id",
    not_null=("lesson_id", "element_type_id", "element_order", "title"),
    foreign_keys=(
        ForeignKey("lesson_id", "dim_lessons", "lesson_id"),
        ForeignKey("element_type_id", "dim_element_types", "type_id"),
    ),
    max_length={"title": 255},
    ranges={"difficulty_level": (1, 5)},
    defaults={"is_required": False},
)

REGISTRATIONS = TableSpec(
    "dim_course_registrations",
    (
        ("registration_id", LONG),
        ("student_id", LONG),
        ("course_id", LONG),
        ("registration_date", TS),
        ("completion_date", TS),
        ("is_active", BOOL),
    ),
    primary_key="registration_id",
    not_null=("student_id", "course_id", "registration_date"),
    unique=(("student_id", "course_id"),),
    foreign_keys=(
        ForeignKey("student_id", "dim_students", "student_id"),
        ForeignKey("course_id", "dim_courses", "course_id"),
    ),
    defaults={"is_active": True},
)

DATES = TableSpec(
    "dim_dates",
    (
        ("date_id", INT),
        ("full_date", DATE),
        ("day_of_week", INT),
        ("day_name", STR),
        ("day_of_month", INT),
        ("day_of_year", INT),
        ("week_of_year", INT),
        ("month_number", INT),
        ("month_name", STR),
        ("quarter", INT),
        ("year", INT),
        ("is_weekend", BOOL),
    ),
    primary_key="date_id",
    not_null=(
        "full_date", "day_of_week", "day_name", "day_of_month", "day_of_year",
        "week_of_year", "month_number", "month_name", "quarter", "year", "is_weekend",
    ),
    unique=(("full_date",),),
    max_length={"day_name": 10, "month_name": 10},
)

PROGRESS = TableSpec(
    "fact_student_progress",
    (
        ("progress_id", LONG),
        ("student_id", LONG),
        ("course_id", LONG),
        ("module_id", LONG),
        ("lesson_id", LONG),
        ("element_id", LONG),
        ("start_time", TS),
        ("end_time", TS),
        ("duration_seconds", INT),
        ("score", SCORE),
        ("is_completed", BOOL),
        ("is_required", BOOL),
    ),
    primary_key="progress_id",
    not_null=("student_id", "course_id", "module_id", "lesson_id", "element_id", "start_time"),
    foreign_keys=(
        ForeignKey("student_id", "dim_students", "student_id"),
        ForeignKey("course_id", "dim_courses", "course_id"),
        ForeignKey("module_id", "dim_modules", "module_id"),
        ForeignKey("lesson_id", "dim_lessons", "lesson_id"),
        ForeignKey("element_id", "dim_learning_elements", "element_id"),
    ),
    defaults={"is_completed": False, "is_required": False},
)

# The nine tables the reports and checks read, parents before children.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    ELEMENT_TYPES,
    TOPICS,
    STUDENTS,
    COURSES,
    MODULES,
    LESSONS,
    ELEMENTS,
    REGISTRATIONS,
    PROGRESS,
)

ALL_TABLES: tuple[TableSpec, ...] = WAREHOUSE_TABLES + (DATES,)

TABLES: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}


def spec(name: str) -> TableSpec:
    return TABLES[name]


def dependents(name: str, tables: tuple[TableSpec, ...] = ALL_TABLES) -> list[str]:
    """Tables that reference ``name`` directly or indirectly, deepest first.

    The returned order is safe for emptying: every table comes before the
    tables it references.  ``name`` itself is last.
    """
    children: dict[str, set[str]] = {t.name: set() for t in tables}
    for t in tables:
        for fk in t.foreign_keys:
            if fk.parent != t.name:
                children[fk.parent].add(t.name)
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for c in sorted(children[n]):
            visit(c)
        order.append(n)

    visit(name)
    return order
