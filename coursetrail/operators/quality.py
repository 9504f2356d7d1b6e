"""Integrity checks over the warehouse, driven by ``coursetrail.schema``.

Parquet enforces none of the declared rules, so each becomes a job that
returns the violating rows:

* primary keys: NULL or repeated key values;
* uniqueness: repeated type names, topic names, emails, enrolment pairs;
* references: child rows naming a parent key that does not exist;
* not-null: rows missing a value in a NOT NULL column;
* text length and decimal precision: values that do not fit;
* ranges: difficulty outside 1 to 5.

Row-level rules (not-null, length, range) are evaluated in one scan per
table.  Key rules are aggregates on the key, and reference rules are joins
against the distinct parent keys, broadcast only after a size check.
``integrity_audit`` writes the violations of all rules to one table and counts
them by rule, listing clean rules with zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcasts
from coursetrail.schema import ELEMENTS, WAREHOUSE_TABLES, TableSpec
from coursetrail.sources.warehouse import Warehouse


def _key_text(col: str) -> F.Column:
    return F.col(col).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_violations(wh: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Key values that are NULL or carried by two or more rows, per table."""
    frames = []
    for t in tables:
        pk = t.primary_key
        frames.append(
            wh.table(t.name).groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col(pk).isNull() | (F.col("n_rows") > 1))
            .select(
                F.lit(t.name).alias("table_name"),
                F.lit(f"{t.name}_pkey").alias("constraint_name"),
                _key_text(pk).alias("row_key"),
                "n_rows",
            )
        )
    return _union(frames)


def unique_constraint_name(t: TableSpec, cols: tuple[str, ...]) -> str:
    return f"{t.name}.{'+'.join(cols)}"


def unique_violations(wh: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Values of a declared unique column set held by two or more rows.

    As in SQL, rows with a NULL in the column set do not take part.
    ``row_key`` is the repeated value (columns joined by ``,``) and ``n_rows``
    the rows holding it.
    """
    frames = []
    for t in tables:
        for cols in t.unique:
            df = wh.table(t.name)
            not_null = F.lit(True)
            for c in cols:
                not_null = not_null & F.col(c).isNotNull()
            frames.append(
                df.where(not_null)
                .groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(
                    F.lit(t.name).alias("table_name"),
                    F.lit(unique_constraint_name(t, cols)).alias("constraint_name"),
                    F.concat_ws(",", *[_key_text(c) for c in cols]).alias("row_key"),
                    "n_rows",
                )
            )
    return _union(frames)


def _mark_references(wh: Warehouse, t: TableSpec, df: DataFrame) -> DataFrame:
    """Left-join each reference column to its parent's distinct keys, adding ``_ok<i>`` markers."""
    keys = [
        wh.table(fk.parent).select(F.col(fk.parent_column).alias(fk.column)).distinct()
        .withColumn(f"_ok{i}", F.lit(True))
        for i, fk in enumerate(t.foreign_keys)
    ]
    for fk, side in zip(t.foreign_keys, sized_broadcasts(*keys)):
        df = df.join(side, fk.column, "left")
    return df


def foreign_key_violations(wh: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Child rows whose non-NULL reference names no parent key.

    One scan per child table: each reference column is left-joined to the
    distinct parent keys with a marker, and the unmatched references are
    exploded into one row per (reference, child key).
    """
    frames = []
    for t in tables:
        if not t.foreign_keys:
            continue
        df = wh.table(t.name).select(t.primary_key, *{fk.column for fk in t.foreign_keys})
        marked = _mark_references(wh, t, df)
        misses = F.array(*[
            F.when(F.col(fk.column).isNotNull() & F.col(f"_ok{i}").isNull(),
                   F.struct(F.lit(f"{t.name}.{fk.column}").alias("constraint_name"),
                            F.col(fk.column).cast("bigint").alias("orphan_value")))
            for i, fk in enumerate(t.foreign_keys)
        ])
        frames.append(
            marked.select(t.primary_key, F.explode(F.filter(misses, lambda x: x.isNotNull())).alias("m"))
            .groupBy(t.primary_key, "m.constraint_name", "m.orphan_value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(t.name).alias("table_name"),
                "constraint_name",
                _key_text(t.primary_key).alias("row_key"),
                "n_rows",
                "orphan_value",
            )
        )
    return _union(frames)


def not_null_violations(wh: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Rows missing a value in a declared NOT NULL column (empty text is a value)."""
    frames = []
    for t in tables:
        if not t.not_null:
            continue
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in t.not_null]), lambda x: x.isNotNull()
        )
        frames.append(
            wh.table(t.name)
            .select(t.primary_key, F.explode(missing).alias("column_name"))
            .groupBy("column_name", t.primary_key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(t.name).alias("table_name"), "column_name", _key_text(t.primary_key).alias("row_key"),
                "n_rows",
            )
        )
    return _union(frames)


def score_does_not_fit(col: str = "score") -> F.Column:
    """A score outside decimal(5,2): absolute value 1000 or more, or more than two decimals."""
    c = F.col(col)
    return c.isNotNull() & ((F.abs(c) >= F.lit(1000)) | (c != F.round(c, 2)))


def length_precision_violations(wh: Warehouse, tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Text longer than its declared limit (in characters) and scores that do not fit."""
    frames = []
    for t in tables:
        checks = [
            F.when(F.length(c) > F.lit(n), F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
            for c, n in t.max_length.items()
        ]
        if "score" in t.column_names:
            checks.append(F.when(score_does_not_fit(), F.struct(
                F.lit("score").alias("column_name"), F.lit(None).cast("int").alias("length"))))
        if not checks:
            continue
        frames.append(
            wh.table(t.name)
            .select(t.primary_key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .groupBy("v.column_name", t.primary_key, "v.length")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(t.name).alias("table_name"), "column_name", _key_text(t.primary_key).alias("row_key"),
                F.col("length").cast("int"), "n_rows",
            )
        )
    return _union(frames)


def difficulty_range_violations(wh: Warehouse) -> DataFrame:
    """Elements whose difficulty is not between 1 and 5 (NULL passes)."""
    lo, hi = ELEMENTS.ranges["difficulty_level"]
    return wh.elements.where(~F.col("difficulty_level").between(lo, hi)).select("element_id", "difficulty_level")


def declared_rules(tables: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> list[tuple[str, str]]:
    """Every declared rule as (kind, constraint_name)."""
    rules = []
    for t in tables:
        rules.append(("pk", f"{t.name}_pkey"))
        rules += [("unique", unique_constraint_name(t, cols)) for cols in t.unique]
        rules += [("fk", f"{t.name}.{fk.column}") for fk in t.foreign_keys]
        rules += [("not_null", f"{t.name}.{c}") for c in t.not_null]
        rules += [("length", f"{t.name}.{c}") for c in t.max_length]
        if "score" in t.column_names:
            rules.append(("length", f"{t.name}.score"))
        rules += [("range", f"{t.name}.{c}") for c in t.ranges]
    return rules


def integrity_violations(wh: Warehouse) -> DataFrame:
    """The rows of all checks: kind, constraint_name, row_key, n_rows and value.

    ``value`` is the orphaned reference, the text's length or the difficulty
    that breaks the rule, and NULL for the other kinds.
    """
    no_value = F.lit(None).cast("string")
    by_column = F.concat_ws(".", "table_name", "column_name")
    parts = [
        ("pk", primary_key_violations(wh), F.col("constraint_name"), no_value),
        ("unique", unique_violations(wh), F.col("constraint_name"), no_value),
        ("fk", foreign_key_violations(wh), F.col("constraint_name"), _key_text("orphan_value")),
        ("not_null", not_null_violations(wh), by_column, no_value),
        ("length", length_precision_violations(wh), by_column, _key_text("length")),
        ("range", difficulty_range_violations(wh).select(_key_text("element_id").alias("row_key"), F.lit(1).cast("bigint").alias("n_rows"), "difficulty_level"),
         F.lit(f"{ELEMENTS.name}.difficulty_level"), _key_text("difficulty_level")),
    ]
    return _union([
        df.select(F.lit(kind).alias("kind"), name.alias("constraint_name"), "row_key", "n_rows", value.alias("value"))
        for kind, df, name, value in parts
    ])


def integrity_audit(wh: Warehouse, audit_path: str) -> DataFrame:
    """Write every violation to a new table at ``audit_path`` and count them by rule.

    One row per declared rule (kind, constraint_name, violations), clean rules
    with 0.  The counts come from the written table, so they agree with it and
    the checks run once.
    """
    details = integrity_violations(wh)
    details.write.mode("errorifexists").parquet(audit_path)
    counts = wh.spark.read.schema(details.schema).parquet(audit_path).groupBy("kind", "constraint_name").agg(F.count("*").alias("violations"))
    rules = wh.spark.createDataFrame(declared_rules(), "kind string, constraint_name string")
    return rules.join(counts, ["kind", "constraint_name"], "left").select(
        "kind", "constraint_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


# Reference SQL (DuckDB dialect) for the checks, over views named after the
# warehouse tables.

PRIMARY_KEY_CHECK_SQL = """
SELECT 'dim_element_types' AS table_name, 'dim_element_types_pkey' AS constraint_name,
       CAST(type_id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM dim_element_types GROUP BY type_id HAVING type_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_topics', 'dim_topics_pkey', CAST(topic_id AS VARCHAR), count(*)
FROM dim_topics GROUP BY topic_id HAVING topic_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_students', 'dim_students_pkey', CAST(student_id AS VARCHAR), count(*)
FROM dim_students GROUP BY student_id HAVING student_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_courses', 'dim_courses_pkey', CAST(course_id AS VARCHAR), count(*)
FROM dim_courses GROUP BY course_id HAVING course_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_modules', 'dim_modules_pkey', CAST(module_id AS VARCHAR), count(*)
FROM dim_modules GROUP BY module_id HAVING module_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_lessons', 'dim_lessons_pkey', CAST(lesson_id AS VARCHAR), count(*)
FROM dim_lessons GROUP BY lesson_id HAVING lesson_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_learning_elements', 'dim_learning_elements_pkey', CAST(element_id AS VARCHAR), count(*)
FROM dim_learning_elements GROUP BY element_id HAVING element_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_course_registrations', 'dim_course_registrations_pkey', CAST(registration_id AS VARCHAR), count(*)
FROM dim_course_registrations GROUP BY registration_id HAVING registration_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_student_progress', 'fact_student_progress_pkey', CAST(progress_id AS VARCHAR), count(*)
FROM fact_student_progress GROUP BY progress_id HAVING progress_id IS NULL OR count(*) > 1
"""

FOREIGN_KEY_CHECK_SQL = """
WITH refs AS (
    SELECT 'dim_topics' AS table_name, 'dim_topics.parent_topic_id' AS constraint_name,
           topic_id AS row_key, parent_topic_id AS ref,
           parent_topic_id IN (SELECT topic_id FROM dim_topics) AS ok FROM dim_topics
    UNION ALL SELECT 'dim_modules', 'dim_modules.course_id', module_id, course_id,
           course_id IN (SELECT course_id FROM dim_courses) FROM dim_modules
    UNION ALL SELECT 'dim_lessons', 'dim_lessons.module_id', lesson_id, module_id,
           module_id IN (SELECT module_id FROM dim_modules) FROM dim_lessons
    UNION ALL SELECT 'dim_lessons', 'dim_lessons.topic_id', lesson_id, topic_id,
           topic_id IN (SELECT topic_id FROM dim_topics) FROM dim_lessons
    UNION ALL SELECT 'dim_learning_elements', 'dim_learning_elements.lesson_id', element_id, lesson_id,
           lesson_id IN (SELECT lesson_id FROM dim_lessons) FROM dim_learning_elements
    UNION ALL SELECT 'dim_learning_elements', 'dim_learning_elements.element_type_id', element_id,
           element_type_id, element_type_id IN (SELECT type_id FROM dim_element_types) FROM dim_learning_elements
    UNION ALL SELECT 'dim_course_registrations', 'dim_course_registrations.student_id', registration_id,
           student_id, student_id IN (SELECT student_id FROM dim_students) FROM dim_course_registrations
    UNION ALL SELECT 'dim_course_registrations', 'dim_course_registrations.course_id', registration_id,
           course_id, course_id IN (SELECT course_id FROM dim_courses) FROM dim_course_registrations
    UNION ALL SELECT 'fact_student_progress', 'fact_student_progress.student_id', progress_id, student_id,
           student_id IN (SELECT student_id FROM dim_students) FROM fact_student_progress
    UNION ALL SELECT 'fact_student_progress', 'fact_student_progress.course_id', progress_id, course_id,
           course_id IN (SELECT course_id FROM dim_courses) FROM fact_student_progress
    UNION ALL SELECT 'fact_student_progress', 'fact_student_progress.module_id', progress_id, module_id,
           module_id IN (SELECT module_id FROM dim_modules) FROM fact_student_progress
    UNION ALL SELECT 'fact_student_progress', 'fact_student_progress.lesson_id', progress_id, lesson_id,
           lesson_id IN (SELECT lesson_id FROM dim_lessons) FROM fact_student_progress
    UNION ALL SELECT 'fact_student_progress', 'fact_student_progress.element_id', progress_id, element_id,
           element_id IN (SELECT element_id FROM dim_learning_elements) FROM fact_student_progress
)
SELECT table_name, constraint_name, CAST(row_key AS VARCHAR) AS row_key, count(*) AS n_rows,
       ref AS orphan_value
FROM refs WHERE ref IS NOT NULL AND NOT ok
GROUP BY table_name, constraint_name, row_key, ref
"""

NOT_NULL_CHECK_SQL = """
WITH v AS (
    SELECT 'dim_element_types' AS table_name, 'type_name' AS column_name, type_id AS k
    FROM dim_element_types WHERE type_name IS NULL
    UNION ALL SELECT 'dim_topics', 'topic_name', topic_id FROM dim_topics WHERE topic_name IS NULL
    UNION ALL SELECT 'dim_students', 'first_name', student_id FROM dim_students WHERE first_name IS NULL
    UNION ALL SELECT 'dim_students', 'last_name', student_id FROM dim_students WHERE last_name IS NULL
    UNION ALL SELECT 'dim_students', 'email', student_id FROM dim_students WHERE email IS NULL
    UNION ALL SELECT 'dim_students', 'registration_date', student_id FROM dim_students
        WHERE registration_date IS NULL
    UNION ALL SELECT 'dim_courses', 'course_name', course_id FROM dim_courses WHERE course_name IS NULL
    UNION ALL SELECT 'dim_courses', 'creation_date', course_id FROM dim_courses WHERE creation_date IS NULL
    UNION ALL SELECT 'dim_modules', 'course_id', module_id FROM dim_modules WHERE course_id IS NULL
    UNION ALL SELECT 'dim_modules', 'module_name', module_id FROM dim_modules WHERE module_name IS NULL
    UNION ALL SELECT 'dim_modules', 'module_order', module_id FROM dim_modules WHERE module_order IS NULL
    UNION ALL SELECT 'dim_lessons', 'module_id', lesson_id FROM dim_lessons WHERE module_id IS NULL
    UNION ALL SELECT 'dim_lessons', 'lesson_name', lesson_id FROM dim_lessons WHERE lesson_name IS NULL
    UNION ALL SELECT 'dim_lessons', 'lesson_order', lesson_id FROM dim_lessons WHERE lesson_order IS NULL
    UNION ALL SELECT 'dim_lessons', 'topic_id', lesson_id FROM dim_lessons WHERE topic_id IS NULL
    UNION ALL SELECT 'dim_learning_elements', 'lesson_id', element_id FROM dim_learning_elements
        WHERE lesson_id IS NULL
    UNION ALL SELECT 'dim_learning_elements', 'element_type_id', element_id FROM dim_learning_elements
        WHERE element_type_id IS NULL
    UNION ALL SELECT 'dim_learning_elements', 'element_order', element_id FROM dim_learning_elements
        WHERE element_order IS NULL
    UNION ALL SELECT 'dim_learning_elements', 'title', element_id FROM dim_learning_elements WHERE title IS NULL
    UNION ALL SELECT 'dim_course_registrations', 'student_id', registration_id FROM dim_course_registrations
        WHERE student_id IS NULL
    UNION ALL SELECT 'dim_course_registrations', 'course_id', registration_id FROM dim_course_registrations
        WHERE course_id IS NULL
    UNION ALL SELECT 'dim_course_registrations', 'registration_date', registration_id
        FROM dim_course_registrations WHERE registration_date IS NULL
    UNION ALL SELECT 'fact_student_progress', 'student_id', progress_id FROM fact_student_progress
        WHERE student_id IS NULL
    UNION ALL SELECT 'fact_student_progress', 'course_id', progress_id FROM fact_student_progress
        WHERE course_id IS NULL
    UNION ALL SELECT 'fact_student_progress', 'module_id', progress_id FROM fact_student_progress
        WHERE module_id IS NULL
    UNION ALL SELECT 'fact_student_progress', 'lesson_id', progress_id FROM fact_student_progress
        WHERE lesson_id IS NULL
    UNION ALL SELECT 'fact_student_progress', 'element_id', progress_id FROM fact_student_progress
        WHERE element_id IS NULL
    UNION ALL SELECT 'fact_student_progress', 'start_time', progress_id FROM fact_student_progress
        WHERE start_time IS NULL
)
SELECT table_name, column_name, CAST(k AS VARCHAR) AS row_key, count(*) AS n_rows
FROM v GROUP BY table_name, column_name, k
"""

LENGTH_PRECISION_CHECK_SQL = """
WITH v AS (
    SELECT 'dim_element_types' AS table_name, 'type_name' AS column_name, type_id AS k,
           length(type_name) AS len FROM dim_element_types WHERE length(type_name) > 50
    UNION ALL SELECT 'dim_element_types', 'description', type_id, length(description) FROM dim_element_types
        WHERE length(description) > 255
    UNION ALL SELECT 'dim_topics', 'topic_name', topic_id, length(topic_name) FROM dim_topics
        WHERE length(topic_name) > 255
    UNION ALL SELECT 'dim_students', 'first_name', student_id, length(first_name) FROM dim_students
        WHERE length(first_name) > 100
    UNION ALL SELECT 'dim_students', 'last_name', student_id, length(last_name) FROM dim_students
        WHERE length(last_name) > 100
    UNION ALL SELECT 'dim_students', 'email', student_id, length(email) FROM dim_students WHERE length(email) > 255
    UNION ALL SELECT 'dim_courses', 'course_name', course_id, length(course_name) FROM dim_courses
        WHERE length(course_name) > 255
    UNION ALL SELECT 'dim_modules', 'module_name', module_id, length(module_name) FROM dim_modules
        WHERE length(module_name) > 255
    UNION ALL SELECT 'dim_lessons', 'lesson_name', lesson_id, length(lesson_name) FROM dim_lessons
        WHERE length(lesson_name) > 255
    UNION ALL SELECT 'dim_learning_elements', 'title', element_id, length(title) FROM dim_learning_elements
        WHERE length(title) > 255
    UNION ALL SELECT 'fact_student_progress', 'score', progress_id, CAST(NULL AS BIGINT) FROM fact_student_progress
        WHERE abs(score) >= 1000 OR score <> round(score, 2)
)
SELECT table_name, column_name, CAST(k AS VARCHAR) AS row_key, CAST(len AS INTEGER) AS length, count(*) AS n_rows
FROM v GROUP BY table_name, column_name, k, len
"""

DIFFICULTY_RANGE_CHECK_SQL = """
SELECT element_id, difficulty_level FROM dim_learning_elements
WHERE difficulty_level NOT BETWEEN 1 AND 5
"""
