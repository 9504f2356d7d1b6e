"""Loading data into the warehouse: defaults, keys, lookups and validated batches.

Parquet tables enforce no keys, uniqueness, references or defaults, so each
load checks a batch against the rules of ``coursetrail.schema`` and the rows
already held, then appends what passes and writes the rest, with reasons, to
a rejects (quarantine) table.  Every decision is a join or an aggregate on
the batch's keys; nothing is decided row by row on the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast, sized_broadcasts
from coursetrail.operators.ordering import number_rows
from coursetrail.schema import (
    COURSES, ELEMENT_TYPES, PROGRESS, REGISTRATIONS, STUDENTS, TOPICS, TableSpec, dependents, spec,
)
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse, create_empty_warehouse, read_table

# The element types the platform is seeded with, in insertion order:
# (type_name, description).
SEED_ELEMENT_TYPES = [
    ("text", "Текстовый учебный материал"),
    ("image", "Изображение"),
    ("animation", "Анимация"),
    ("video", "Видео"),
    ("audio", "Аудио"),
    ("test", "Тест с закрытыми вопросами"),
    ("open_form", "Форма для открытого ответа"),
]

# The seed topic tree, in insertion order: (topic_name, description,
# parent topic name or None for a root).
SEED_TOPICS = [
    ("Hadoop", "Все о технологии Hadoop", None),
    ("HDFS", "Hadoop Distributed File System", "Hadoop"),
    ("MapReduce", "MapReduce programming model", "Hadoop"),
    ("YARN", "Yet Another Resource Negotiator", "Hadoop"),
    ("HBase", "Distributed NoSQL database", "Hadoop"),
    ("Hive", "Data warehouse infrastructure", "Hadoop"),
    ("Python", "Python programming language", None),
    ("SQL", "Structured Query Language", None),
    ("Machine Learning", "Machine learning algorithms", None),
    ("Data Science", "Data science techniques", None),
    ("Big Data", "Big data technologies", None),
]


# ----------------------------------------------------------------- defaults

def fill_defaults(df: DataFrame, table: TableSpec | str) -> DataFrame:
    """Add declared defaults for columns the batch omits.

    A column present in the batch is left as it is, NULLs included; only an
    absent column takes its default, on every row.
    """
    t = spec(table) if isinstance(table, str) else table
    for col, value in t.defaults.items():
        if col not in df.columns:
            df = df.withColumn(col, F.lit(value).cast(t.type_of(col)))
    return df


def default_fill_report(registrations_without_flag: DataFrame, courses: DataFrame) -> DataFrame:
    """``is_active`` after filling defaults, per registration and per course."""
    regs = fill_defaults(registrations_without_flag, REGISTRATIONS).select(
        F.lit(REGISTRATIONS.name).alias("table_name"), F.col("registration_id").alias("row_id"), "is_active"
    )
    crs = fill_defaults(courses, COURSES).select(
        F.lit(COURSES.name).alias("table_name"), F.col("course_id").alias("row_id"), "is_active"
    )
    return regs.unionByName(crs)


# ------------------------------------------------------------ surrogate keys

def assign_surrogate_keys(df: DataFrame, order_cols: list[str], offset: int = 0,
                          column: str = "new_id") -> DataFrame:
    """Dense new keys offset + 1, offset + 2, ... in ``order_cols`` order.

    Independent of how the input is partitioned (see ``number_rows``).
    """
    return number_rows(df, order_cols, start=offset + 1, column=column)


def registration_surrogate_keys(registrations: DataFrame, offset: int = 0) -> DataFrame:
    keyed = assign_surrogate_keys(registrations.select("registration_id", "registration_date"),
                                  ["registration_date", "registration_id"], offset)
    return keyed.select("registration_id", "new_id")


def current_max(df: DataFrame, column: str) -> int:
    """The largest value of an id column, 0 for an empty table (one scalar)."""
    v = df.agg(F.max(column)).first()[0]
    return int(v) if v is not None else 0


# ---------------------------------------------------------- lookups by name

def get_or_create_element_types(spark: SparkSession, existing: DataFrame,
                                new_types: list[tuple[str, str | None]]) -> tuple[DataFrame, DataFrame]:
    """Add element types by exact name, creating only missing names.

    Returns ``(lookup, added)``: the whole resulting lookup and the new rows
    alone.  New ids continue after the largest existing id, in list order;
    the first occurrence of a repeated name wins.  Loading the same list
    again adds nothing.
    """
    listed = spark.createDataFrame(
        [(i, n, d) for i, (n, d) in enumerate(new_types)],
        "pos int, type_name string, description string",
    )
    first = listed.groupBy("type_name").agg(F.min_by(F.struct("pos", "description"), "pos").alias("r")).select(
        "type_name", "r.pos", "r.description"
    )
    missing = first.join(existing.select("type_name"), "type_name", "left_anti")
    base = current_max(existing, "type_id")
    # The parameter list is small and bounded by the caller, so it is
    # numbered with a plain window.
    added = missing.select(
        (F.lit(base) + F.row_number().over(Window.orderBy("pos"))).cast("bigint").alias("type_id"),
        "type_name",
        "description",
    )
    lookup = existing.select(*ELEMENT_TYPES.column_names).unionByName(added)
    return lookup, added


def get_or_create_topics(spark: SparkSession, existing: DataFrame,
                         topics: list[tuple[str, str | None, str | None]]) -> tuple[DataFrame, DataFrame]:
    """Resolve topic names to ids, inserting missing topics under their named parent.

    ``topics`` lists (name, description, parent's name).  A root exists when a
    topic of that exact name exists; a subtopic exists when a topic of that
    name already sits under the parent.  The parent may be listed too, before
    or after its children and at any depth.  New ids continue after the largest
    one in list order; of a repeated entry the first counts.  Returns
    ``(lookup, added)``; loading the same list again adds nothing.

    Raises ValueError for a parent that neither exists nor is listed, before
    anything is added.
    """
    named = sorted({n for name, _, parent in topics for n in (name, parent) if n is not None})
    # Only topics that the list names are read, so this is as small as the list.
    found = existing.where(F.col("topic_name").isin(named)).select("topic_id", "topic_name", "parent_topic_id").collect() if named else []
    ids: dict[str, int] = {}
    for r in sorted(found, key=lambda r: r["topic_id"]):
        ids.setdefault(r["topic_name"], r["topic_id"])
    under = {(r["topic_name"], r["parent_topic_id"]) for r in found}
    listed = {name for name, _, _ in topics}
    if lost := sorted({p for _, _, p in topics if p is not None and p not in ids and p not in listed}):
        raise ValueError(f"no such parent topic: {', '.join(lost)}")

    new: dict[tuple[str, str | None], str | None] = {}
    for name, description, parent in topics:
        known = name in ids if parent is None else parent in ids and (name, ids[parent]) in under
        if not known:
            new.setdefault((name, parent), description)
    base = current_max(existing, "topic_id")
    for number, (name, _) in enumerate(new, start=base + 1):
        ids.setdefault(name, number)
    rows = [(base + i, name, text, None if parent is None else ids[parent]) for i, ((name, parent), text) in enumerate(new.items(), start=1)]
    added = spark.createDataFrame(rows, "topic_id bigint, topic_name string, description string, parent_topic_id bigint").select(*TOPICS.column_names)
    return existing.select(*TOPICS.column_names).unionByName(added), added


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table."""
    df.write.mode("append").parquet(path)


# ---------------------------------------------------------- cascading reset

def cascade_reset(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Empty a table of a catalogue database and, first, every table that references it.

    Returns one row per emptied table, in the order of emptying, with its rows
    before and after.  A reset that stops halfway leaves no row whose parents
    are gone, and can be repeated.
    """
    rows = []
    for name in dependents(table):
        stored = f"`{database}`.{name}"
        before = spark.table(stored).count()
        spark.sql(f"TRUNCATE TABLE {stored}")
        rows.append((name, before, spark.table(stored).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# --------------------------------------------------------- validated batches

@dataclass
class LoadResult:
    statuses: DataFrame
    appended: int


_PROGRESS_IDS = ["student_id", "course_id", "module_id", "lesson_id", "element_id"]
_PROGRESS_PARENTS = {
    "student_id": ("dim_students", "student_id"),
    "course_id": ("dim_courses", "course_id"),
    "module_id": ("dim_modules", "module_id"),
    "lesson_id": ("dim_lessons", "lesson_id"),
    "element_id": ("dim_learning_elements", "element_id"),
}


def validate_progress_batch(wh: Warehouse, batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct batch rows with their reasons and status, one status per ``progress_id``.

    Reasons: ``null_<column>`` for a missing student, course, module,
    lesson, element or start time; ``orphan_<column>`` for an id absent
    from its dimension; ``duplicate_key`` when distinct rows share a
    ``progress_id``, or when ``existing`` (attempts already stored) holds the
    id.  Exact copies count once.  Columns: the batch columns, ``reasons``
    (sorted) and ``status``.
    """
    # One shuffle on progress_id serves the de-duplication, the per-key
    # verdict and the join of the verdict back to the rows.
    rows = fill_defaults(batch, PROGRESS).select(*PROGRESS.column_names).repartition("progress_id").distinct()
    flagged = rows
    parents = [
        wh.table(_PROGRESS_PARENTS[col][0]).select(F.col(_PROGRESS_PARENTS[col][1]).alias(col)).distinct()
        .withColumn(f"_has_{col}", F.lit(True))
        for col in _PROGRESS_IDS
    ]
    for col, side in zip(_PROGRESS_IDS, sized_broadcasts(*parents)):
        flagged = flagged.join(side, col, "left")
    checks = [(f"null_{c}", F.col(c).isNull()) for c in ["progress_id", *_PROGRESS_IDS, "start_time"]]
    checks += [(f"orphan_{c}", F.col(c).isNotNull() & F.col(f"_has_{c}").isNull()) for c in _PROGRESS_IDS]
    per_key = flagged.groupBy("progress_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in checks],
    )
    if existing is not None:
        stored = existing.select("progress_id").distinct().withColumn("_stored", F.lit(1))
        per_key = per_key.join(stored, "progress_id", "left").withColumn(
            "_n", F.when(F.col("_stored").isNotNull(), F.col("_n") + 1).otherwise(F.col("_n")))
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n, _ in checks],
                F.when(F.col("_n") > 1, F.lit("duplicate_key"))),
        lambda x: x.isNotNull(),
    ))
    status = per_key.select("progress_id", reasons.alias("reasons")).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    status = status.withColumnRenamed("progress_id", "_id")  # a missing id has a verdict too
    return rows.join(status, F.col("progress_id").eqNullSafe(F.col("_id"))).select(*PROGRESS.column_names, "reasons", "status")


def load_progress_batch(wh: Warehouse, batch: DataFrame, progress_path: str, quarantine_path: str,
                        strict: bool = False, existing: DataFrame | None = None) -> LoadResult:
    """Validate a batch of attempts, append accepted rows, quarantine the rest.

    In strict mode nothing at all is written when any row is rejected.  The
    validated rows are materialised first so the statuses returned are
    exactly those the writes acted on; the number of rows appended is
    observed while writing, without a separate counting pass.
    """
    validated = materialize(validate_progress_batch(wh, batch, existing), "validated_progress")
    rejected = validated.where(F.col("status") == "rejected")
    any_rejected = not rejected.isEmpty()
    appended = 0
    if not (strict and any_rejected):
        written = Observation("appended")
        accepted = validated.where(F.col("status") == "accepted").select(*PROGRESS.column_names)
        accepted.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(progress_path)
        appended = int(written.get["rows"])
        rejected.write.mode("append").parquet(quarantine_path)
    statuses = validated.groupBy("progress_id").agg(F.first("status").alias("status"),
                                                    F.first("reasons").alias("reasons"))
    return LoadResult(statuses.select("progress_id", "status", "reasons"), appended)


def registration_statuses(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Status per registration row: orphan_student, orphan_course, inserted or duplicate.

    Among rows naming a known student and course, the earliest enrolment
    per (student, course), then the lowest id, is inserted; later repeats
    are duplicates.  The winner is found with one aggregate per pair, so a
    pair repeated very often never gathers its rows in one task.
    """
    rows = fill_defaults(batch, REGISTRATIONS)
    students = wh.students.select("student_id").distinct().withColumn("_student", F.lit(True))
    courses = sized_broadcast(wh.courses.select("course_id").distinct().withColumn("_course", F.lit(True)))
    flagged = rows.join(students, "student_id", "left").join(courses, "course_id", "left")
    orphan = (
        F.when(F.col("_student").isNull(), F.lit("orphan_student"))
        .when(F.col("_course").isNull(), F.lit("orphan_course"))
    )
    flagged = flagged.withColumn("_orphan", orphan)
    valid = flagged.where(F.col("_orphan").isNull())
    winners = valid.groupBy("student_id", "course_id").agg(
        F.min(F.struct("registration_date", "registration_id")).getField("registration_id").alias("_winner")
    )
    return (
        flagged.join(winners, ["student_id", "course_id"], "left")
        .select(
            *REGISTRATIONS.column_names,
            F.coalesce(
                F.col("_orphan"),
                F.when(F.col("registration_id") == F.col("_winner"), F.lit("inserted")).otherwise(F.lit("duplicate")),
            ).alias("status"),
        )
    )


def load_registrations(wh: Warehouse, batch: DataFrame, registrations_path: str, rejects_path: str) -> DataFrame:
    statuses = materialize(registration_statuses(wh, batch), "registration_statuses")
    statuses.where(F.col("status") == "inserted").select(*REGISTRATIONS.column_names).write.mode(
        "append").parquet(registrations_path)
    statuses.where(F.col("status").startswith("orphan_")).write.mode("append").parquet(rejects_path)
    return statuses.select("registration_id", "status")


def student_statuses(batch: DataFrame) -> DataFrame:
    """Status per student row: too_long, inserted or duplicate_email.

    Lengths are in Unicode characters.  Emails compare exactly; per email
    the lowest student id is inserted.
    """
    limits = STUDENTS.max_length
    too_long = (
        (F.length("first_name") > limits["first_name"])
        | (F.length("last_name") > limits["last_name"])
        | (F.length("email") > limits["email"])
    )
    rows = batch.withColumn("_too_long", F.coalesce(too_long, F.lit(False)))
    winners = rows.where(~F.col("_too_long")).groupBy("email").agg(F.min("student_id").alias("_winner"))
    return rows.join(winners, "email", "left").select(
        *STUDENTS.column_names,
        F.when(F.col("_too_long"), F.lit("too_long"))
        .when(F.col("student_id") == F.col("_winner"), F.lit("inserted"))
        .otherwise(F.lit("duplicate_email"))
        .alias("status"),
    )


def load_students(batch: DataFrame, students_path: str, rejects_path: str) -> DataFrame:
    statuses = materialize(student_statuses(batch), "student_statuses")
    statuses.where(F.col("status") == "inserted").select(*STUDENTS.column_names).write.mode(
        "append").parquet(students_path)
    statuses.where(F.col("status") != "inserted").write.mode("append").parquet(rejects_path)
    return statuses.select("student_id", "status")


def table_folder(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Reference SQL (DuckDB dialect) for the loads with default inputs.

COLUMN_DEFAULT_FILL_SQL = """
SELECT 'dim_course_registrations' AS table_name, registration_id AS row_id, true AS is_active
FROM dim_course_registrations
UNION ALL
SELECT 'dim_courses', course_id, is_active FROM dim_courses
"""

SURROGATE_KEY_ASSIGN_SQL = """
SELECT registration_id, row_number() OVER (ORDER BY registration_date, registration_id) AS new_id
FROM dim_course_registrations
"""

STUDENT_BATCH_LOAD_SQL = """
WITH s AS (
    SELECT student_id, email,
           length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255 AS too_long
    FROM dim_students),
w AS (SELECT email, min(student_id) AS winner FROM s WHERE NOT coalesce(too_long, false) GROUP BY email)
SELECT s.student_id,
       CASE WHEN coalesce(s.too_long, false) THEN 'too_long'
            WHEN s.student_id = w.winner THEN 'inserted' ELSE 'duplicate_email' END AS status
FROM s LEFT JOIN w ON s.email = w.email
"""

REGISTRATION_BATCH_LOAD_SQL = """
WITH r AS (
    SELECT r.*,
           CASE WHEN r.student_id NOT IN (SELECT student_id FROM dim_students) THEN 'orphan_student'
                WHEN r.course_id NOT IN (SELECT course_id FROM dim_courses) THEN 'orphan_course' END AS orphan
    FROM dim_course_registrations r),
w AS (
    SELECT student_id, course_id, arg_min(registration_id, (registration_date, registration_id)) AS winner
    FROM r WHERE orphan IS NULL GROUP BY 1, 2)
SELECT r.registration_id,
       coalesce(r.orphan, CASE WHEN r.registration_id = w.winner THEN 'inserted' ELSE 'duplicate' END) AS status
FROM r LEFT JOIN w ON r.student_id = w.student_id AND r.course_id = w.course_id
"""

ELEMENT_TYPE_SEED_LOAD_SQL = """
WITH listed AS (
    SELECT * FROM (VALUES (0, 'text', 'Текстовый учебный материал'), (1, 'image', 'Изображение'),
        (2, 'animation', 'Анимация'), (3, 'video', 'Видео'), (4, 'audio', 'Аудио'),
        (5, 'test', 'Тест с закрытыми вопросами'), (6, 'open_form', 'Форма для открытого ответа'))
        AS t(pos, type_name, description)),
missing AS (SELECT * FROM listed WHERE type_name NOT IN (SELECT type_name FROM dim_element_types))
SELECT type_id, type_name, description FROM dim_element_types
UNION ALL
SELECT (SELECT coalesce(max(type_id), 0) FROM dim_element_types) + row_number() OVER (ORDER BY pos),
       type_name, description
FROM missing
"""

PROGRESS_BATCH_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_student_progress),
f AS (
    SELECT progress_id, count(*) AS n,
        bool_or(student_id IS NULL) AS null_student_id, bool_or(course_id IS NULL) AS null_course_id,
        bool_or(module_id IS NULL) AS null_module_id, bool_or(lesson_id IS NULL) AS null_lesson_id,
        bool_or(element_id IS NULL) AS null_element_id, bool_or(start_time IS NULL) AS null_start_time,
        bool_or(student_id NOT IN (SELECT student_id FROM dim_students)) AS orphan_student_id,
        bool_or(course_id NOT IN (SELECT course_id FROM dim_courses)) AS orphan_course_id,
        bool_or(module_id NOT IN (SELECT module_id FROM dim_modules)) AS orphan_module_id,
        bool_or(lesson_id NOT IN (SELECT lesson_id FROM dim_lessons)) AS orphan_lesson_id,
        bool_or(element_id NOT IN (SELECT element_id FROM dim_learning_elements)) AS orphan_element_id
    FROM d GROUP BY progress_id),
r AS (
    SELECT progress_id, list_sort(list_filter([
        CASE WHEN null_student_id THEN 'null_student_id' END, CASE WHEN null_course_id THEN 'null_course_id' END,
        CASE WHEN null_module_id THEN 'null_module_id' END, CASE WHEN null_lesson_id THEN 'null_lesson_id' END,
        CASE WHEN null_element_id THEN 'null_element_id' END, CASE WHEN null_start_time THEN 'null_start_time' END,
        CASE WHEN orphan_student_id THEN 'orphan_student_id' END,
        CASE WHEN orphan_course_id THEN 'orphan_course_id' END,
        CASE WHEN orphan_module_id THEN 'orphan_module_id' END,
        CASE WHEN orphan_lesson_id THEN 'orphan_lesson_id' END,
        CASE WHEN orphan_element_id THEN 'orphan_element_id' END,
        CASE WHEN n > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) AS reasons
    FROM f)
SELECT progress_id, CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END AS status, reasons FROM r
"""

# The reset of dim_courses.
CASCADE_RESET_COURSES_SQL = """
SELECT 'dim_course_registrations' AS table_name,
       (SELECT count(*) FROM dim_course_registrations) AS rows_before, CAST(0 AS BIGINT) AS rows_after
UNION ALL SELECT 'fact_student_progress', (SELECT count(*) FROM fact_student_progress), 0
UNION ALL SELECT 'dim_learning_elements', (SELECT count(*) FROM dim_learning_elements), 0
UNION ALL SELECT 'dim_lessons', (SELECT count(*) FROM dim_lessons), 0
UNION ALL SELECT 'dim_modules', (SELECT count(*) FROM dim_modules), 0
UNION ALL SELECT 'dim_courses', (SELECT count(*) FROM dim_courses), 0
"""
