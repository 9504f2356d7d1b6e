"""Keyed serving views and the flat key-value snapshot.

Views answered by key without joins at read time:

* progress state per (student, element): the latest attempt's course,
  module, lesson, topic, duration, score and completion;
* the set of elements each student has ever completed;
* the inverted index element -> students, kept as pairs because a popular
  element has an unbounded number of students;
* each student's sign-up date as ``YYYY-MM-DD`` text;
* per-element metadata: lesson, type name, topic name, difficulty.

``snapshot_rows`` flattens all of them into ``(key, kind, field, value)``
text rows (key families ``progress:``, ``completed:``,
``students_by_element:``, ``student_reg_date:``, ``element_type:``,
``element_topic:``, ``element_difficulty:``).  The snapshot is written
partitioned by key family, so scanning one family reads only its folder, and
it can be parsed back into the typed views.

``merge_progress_state`` keeps a stored progress-state table current from a
batch of new attempts, rewriting only the hash buckets the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions.calendar import resolve_as_of
from coursetrail.functions.joins import sized_broadcast
from coursetrail.functions.partitions import partitions_for
from coursetrail.operators.attempts import latest_per_key
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse

STATE_COLUMNS = [
    "student_id", "element_id", "course_id", "module_id", "lesson_id", "topic_id",
    "duration_seconds", "score", "completed",
]
_STATE_VALUES = ["course_id", "module_id", "lesson_id", "duration_seconds", "score", "is_completed"]

# Fields of a progress hash, in the order they are written.
HASH_FIELDS = ["course_id", "module_id", "lesson_id", "topic_id", "duration_seconds", "score", "completed"]
_FIELD_TYPES = {
    "course_id": "bigint", "module_id": "bigint", "lesson_id": "bigint", "topic_id": "bigint",
    "duration_seconds": "int", "score": "decimal(5,2)", "completed": "boolean",
}

# Key prefixes of the snapshot's key families.
PROGRESS_PREFIX = "progress:"
COMPLETED_PREFIX = "completed:"
STUDENTS_BY_ELEMENT_PREFIX = "students_by_element:"
REG_DATE_PREFIX = "student_reg_date:"
ELEMENT_TYPE_PREFIX = "element_type:"
ELEMENT_TOPIC_PREFIX = "element_topic:"
ELEMENT_DIFFICULTY_PREFIX = "element_difficulty:"


def _with_topic(latest: DataFrame, lessons: DataFrame) -> DataFrame:
    # One topic per lesson even if a lesson id were repeated: the result
    # keeps one row per (student, element) whatever the catalogue holds.
    topics = sized_broadcast(lessons.groupBy("lesson_id").agg(F.min("topic_id").alias("topic_id")))
    return latest.join(topics, "lesson_id", "left")


def progress_state_rows(progress: DataFrame, lessons: DataFrame) -> DataFrame:
    """Latest attempt per (student, element), keeping its ordering fields."""
    latest = latest_per_key(progress, ["student_id", "element_id"], _STATE_VALUES)
    return _with_topic(latest, lessons).select(
        "student_id", "element_id", "course_id", "module_id", "lesson_id", "topic_id",
        "duration_seconds", "score", F.col("is_completed").alias("completed"),
        "start_time", "progress_id",
    )


def progress_state_view(wh: Warehouse) -> DataFrame:
    """Current progress per student and element, from the latest attempt."""
    return progress_state_rows(wh.progress, wh.lessons).select(*STATE_COLUMNS)


def completed_elements_by_student(wh: Warehouse) -> DataFrame:
    """Per student, the ascending set of elements ever completed."""
    pairs = wh.progress.where(F.col("is_completed")).select("student_id", "element_id").distinct()
    return pairs.groupBy("student_id").agg(
        F.array_sort(F.collect_list("element_id")).alias("element_ids")
    )


def students_by_element_index(wh: Warehouse, completed_only: bool = False) -> DataFrame:
    """Distinct (element_id, student_id) pairs of attempts (or completions)."""
    facts = wh.progress
    if completed_only:
        facts = facts.where(F.col("is_completed"))
    return facts.select("element_id", "student_id").distinct()


def signup_date_keys(wh: Warehouse) -> DataFrame:
    """Each student's platform sign-up date as ``YYYY-MM-DD`` text."""
    return wh.students.select(
        "student_id", F.date_format("registration_date", "yyyy-MM-dd").alias("reg_date")
    )


def element_metadata_view(wh: Warehouse) -> DataFrame:
    """Per element: lesson, type name, topic name and difficulty, as stored."""
    types = wh.element_types.select(F.col("type_id").alias("element_type_id"), "type_name")
    lesson_topics = wh.lessons.select("lesson_id", "topic_id").join(
        wh.topics.select("topic_id", "topic_name"), "topic_id", "left"
    )
    return (
        wh.elements.select("element_id", "lesson_id", "element_type_id", "difficulty_level")
        .join(F.broadcast(types), "element_type_id", "left")
        .join(sized_broadcast(lesson_topics.select("lesson_id", "topic_name")), "lesson_id", "left")
        .select("element_id", "lesson_id", "type_name", "topic_name", "difficulty_level")
    )


# ---------------------------------------------------------------- snapshot

def _text(col) -> F.Column:
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def snapshot_rows(wh: Warehouse) -> DataFrame:
    """All keyed views as flat ``(key, kind, field, value)`` text rows.

    Every attempt can become nine rows, which a task sorts by family as it
    writes them, so the attempts are dealt out by their number.  So are students
    and elements, which may all come from one file.
    """
    wh = wh.with_table("progress", wh.progress.repartition(partitions_for(wh.progress), "student_id", "element_id"))
    state = progress_state_view(wh)
    hash_fields = F.array(*[
        F.struct(F.lit(f).alias("field"), _text(f).alias("value")) for f in HASH_FIELDS
    ])
    hashes = (
        state.select(
            F.concat(F.lit(PROGRESS_PREFIX), _text("student_id"), F.lit(":"), _text("element_id")).alias("key"),
            F.explode(hash_fields).alias("kv"),
        )
        .where(F.col("kv.value").isNotNull())
        .select("key", F.lit("hash").alias("kind"), "kv.field", "kv.value")
    )
    completed = (
        wh.progress.where(F.col("is_completed")).select("student_id", "element_id").distinct()
        .select(
            F.concat(F.lit(COMPLETED_PREFIX), _text("student_id")).alias("key"),
            F.lit("set").alias("kind"), F.lit(None).cast("string").alias("field"),
            _text("element_id").alias("value"),
        )
    )
    by_element = students_by_element_index(wh).select(
        F.concat(F.lit(STUDENTS_BY_ELEMENT_PREFIX), _text("element_id")).alias("key"),
        F.lit("set").alias("kind"), F.lit(None).cast("string").alias("field"),
        _text("student_id").alias("value"),
    )
    reg_dates = signup_date_keys(wh).repartition(partitions_for(wh.students)).select(
        F.concat(F.lit(REG_DATE_PREFIX), _text("student_id")).alias("key"),
        F.col("reg_date").alias("value"),
    )
    meta = element_metadata_view(wh).repartition(partitions_for(wh.elements))
    meta_strings = meta.select(
        F.explode(F.array(
            F.struct(F.concat(F.lit(ELEMENT_TYPE_PREFIX), _text("element_id")).alias("key"),
                     F.col("type_name").alias("value")),
            F.struct(F.concat(F.lit(ELEMENT_TOPIC_PREFIX), _text("element_id")).alias("key"),
                     F.col("topic_name").alias("value")),
            F.struct(F.concat(F.lit(ELEMENT_DIFFICULTY_PREFIX), _text("element_id")).alias("key"),
                     _text("difficulty_level").alias("value")),
        )).alias("kv")
    ).select("kv.key", "kv.value")
    strings = reg_dates.unionByName(meta_strings).where(F.col("value").isNotNull()).select(
        "key", F.lit("string").alias("kind"), F.lit(None).cast("string").alias("field"), "value"
    )
    return hashes.unionByName(completed).unionByName(by_element).unionByName(strings)


def key_family(key_col: str = "key") -> F.Column:
    return F.split_part(F.col(key_col), F.lit(":"), F.lit(1))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot as Parquet partitioned by key family."""
    (
        snapshot.withColumn("family", key_family())
        .write.mode("errorifexists")
        .partitionBy("family")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, family: str | None = None) -> DataFrame:
    """Read a written snapshot, optionally only one key family (a partition scan)."""
    df = spark.read.parquet(path)
    if family is not None:
        df = df.where(F.col("family") == F.lit(family))
    return df.select("key", "kind", "field", "value")


def scan_prefix(snapshot: DataFrame, prefix: str) -> DataFrame:
    """Keys of one family, the equivalent of a ``prefix*`` key scan.

    A stored snapshot's partition column ``family``, where present, limits the scan to that family's files.
    """
    rows = snapshot.where(F.col("key").startswith(prefix))
    return rows.where(F.col("family") == prefix.removesuffix(":")) if "family" in snapshot.columns else rows


def key_part(n: int, key_col: str = "key") -> F.Column:
    """The ``n``-th ``:``-separated part of a key (1-based)."""
    return F.split_part(F.col(key_col), F.lit(":"), F.lit(n))


def state_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Typed progress state rebuilt from the ``progress:`` hashes.

    One row per key; a field missing from the hash gives NULL and text that
    does not parse gives NULL rather than an error.  The fixed field list
    is pivoted with one conditional aggregate per field, so no pass is
    needed to discover pivot values.  Values are typed before that: numbers
    are aggregated by hash, where text would be sorted and spilled.
    """
    student_id, element_id = key_part(2).try_cast("bigint"), key_part(3).try_cast("bigint")
    plain_key = F.concat(F.lit(PROGRESS_PREFIX), _text(student_id), F.lit(":"), _text(element_id))
    rows = scan_prefix(snapshot, PROGRESS_PREFIX).where(F.col("kind") == "hash").select(
        student_id.alias("student_id"), element_id.alias("element_id"),
        # Keys that are more than their two numbers stay apart by their text.
        F.when(~plain_key.eqNullSafe(F.col("key")), F.col("key")).alias("_other_key"), "field", "value")
    fields = [F.max(F.when(F.col("field") == F.lit(f), F.col("value").try_cast(_FIELD_TYPES[f]))).alias(f) for f in HASH_FIELDS]
    return rows.groupBy("student_id", "element_id", "_other_key").agg(*fields).drop("_other_key")


def completed_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Completed-element sets rebuilt from the ``completed:`` set members."""
    members = scan_prefix(snapshot, COMPLETED_PREFIX).where(F.col("kind") == "set").select(
        key_part(2).try_cast("bigint").alias("student_id"), F.col("value").try_cast("bigint").alias("element_id"))
    return members.groupBy("student_id").agg(F.array_sort(F.collect_list("element_id")).alias("element_ids"))


def element_index_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The element -> student pairs rebuilt from the ``students_by_element:`` sets."""
    return scan_prefix(snapshot, STUDENTS_BY_ELEMENT_PREFIX).where(F.col("kind") == "set").select(
        key_part(2).try_cast("bigint").alias("element_id"), F.col("value").try_cast("bigint").alias("student_id"))


def signup_dates_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Sign-up date text per student from the ``student_reg_date:`` keys."""
    return scan_prefix(snapshot, REG_DATE_PREFIX).select(
        key_part(2).try_cast("bigint").alias("student_id"), F.col("value").alias("reg_date"))


def element_metadata_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Type name, topic name and difficulty per element from the three element key families.

    An element appears when at least one of its values was stored; a value
    that was not stored (NULL in the view) comes back as NULL.
    """
    family = key_family()
    rows = snapshot.where(family.isin("element_type", "element_topic", "element_difficulty")).select(
        key_part(2).try_cast("bigint").alias("element_id"), family.alias("family"), "value")
    wide = rows.groupBy("element_id").agg(*[
        F.max(F.when(F.col("family") == F.lit(f), F.col("value"))).alias(f)
        for f in ["element_type", "element_topic", "element_difficulty"]
    ])
    return wide.select(
        "element_id", F.col("element_type").alias("type_name"), F.col("element_topic").alias("topic_name"),
        F.col("element_difficulty").try_cast("int").alias("difficulty_level"),
    )


def hard_topic_elements_from_snapshot(snapshot: DataFrame, topic_name: str = "Hadoop",
                                      threshold: int = 3) -> DataFrame:
    """Hard elements on an exactly named topic with a course, answered from the snapshot.

    Elements whose topic text equals ``topic_name`` and whose difficulty
    text, read as an integer, exceeds ``threshold``; the smallest member of
    the element's student set (as a number) names the progress hash whose
    ``course_id`` field is the course.
    """
    element_id = key_part(2).try_cast("bigint").alias("element_id")
    on_topic = scan_prefix(snapshot, ELEMENT_TOPIC_PREFIX).where(F.col("value") == F.lit(topic_name)).select(
        element_id
    )
    hard = (
        scan_prefix(snapshot, ELEMENT_DIFFICULTY_PREFIX)
        .select(element_id, F.col("value").try_cast("int").alias("difficulty_level"))
        .where(F.col("difficulty_level") > F.lit(threshold))
    )
    candidates = hard.join(on_topic, "element_id", "left_semi")
    candidate_ids = sized_broadcast(candidates.select("element_id"))
    first_student = (
        scan_prefix(snapshot, STUDENTS_BY_ELEMENT_PREFIX)
        .select(element_id, F.col("value").try_cast("bigint").alias("student_id"))
        .join(candidate_ids, "element_id", "left_semi")
        .groupBy("element_id")
        .agg(F.min("student_id").alias("student_id"))
        .where(F.col("student_id").isNotNull())
    )
    courses = (
        scan_prefix(snapshot, PROGRESS_PREFIX)
        .where(F.col("field") == F.lit("course_id"))
        .select("key", key_part(3).try_cast("bigint").alias("element_id"), F.col("value").try_cast("bigint").alias("course_id"))
        .join(candidate_ids, "element_id", "left_semi")
        .select("key", "course_id")
    )
    return (
        candidates.join(first_student, "element_id")
        .withColumn("key", F.concat(F.lit(PROGRESS_PREFIX), _text("student_id"), F.lit(":"), _text("element_id")))
        .join(courses, "key", "left")
        .select("course_id", "element_id", "difficulty_level")
    )


def last_year_signups_from_snapshot(snapshot: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Students whose sign-up date text starts with last year's four digits."""
    year = f"{resolve_as_of(as_of).year - 1:04d}"
    return (
        scan_prefix(snapshot, REG_DATE_PREFIX)
        .where(F.col("value").startswith(year))
        .select(key_part(2).try_cast("bigint").alias("student_id"))
        .distinct()
    )


# ------------------------------------------------------------ state merge

# Stored progress state: the view's columns and the start and id of the attempt that set them.
STATE_STORE_SCHEMA = (
    "student_id bigint, element_id bigint, course_id bigint, module_id bigint, lesson_id bigint, "
    "topic_id bigint, duration_seconds int, score decimal(5,2), completed boolean, "
    "start_time timestamp_ntz, progress_id bigint"
)


def write_progress_state(state_rows: DataFrame, path: str) -> None:
    """Write a new progress-state table."""
    state_rows.write.mode("errorifexists").parquet(path)


def read_progress_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state: per student and element the version set by the latest attempt."""
    return latest_state(spark.read.schema(STATE_STORE_SCHEMA).parquet(path)).select(*STATE_COLUMNS)


def latest_state(versions: DataFrame) -> DataFrame:
    """Of all stored versions of a key, the one with the latest start time, then progress id."""
    values = [c for c in STATE_COLUMNS if c not in ("student_id", "element_id")]
    latest = versions.groupBy("student_id", "element_id").agg(F.max(F.struct("start_time", "progress_id", *values)).alias("_s"))
    return latest.select("student_id", "element_id", *[F.col(f"_s.{v}").alias(v) for v in values], "_s.start_time", "_s.progress_id")


def merge_progress_state(state_path: str, batch: DataFrame, lessons: DataFrame) -> None:
    """Upsert a batch of attempts into the stored progress state.

    The batch's latest attempt per key is appended as a version and readers
    take the latest version, so a merge costs as much as its batch.  An older
    attempt that arrives late changes nothing, and merging a batch again, say
    after a crash halfway, gives the same state.
    """
    progress_state_rows(batch, lessons).write.mode("append").parquet(state_path)


def compact_progress_state(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the current state alone as a new table, for readers to move to after many merges."""
    write_progress_state(latest_state(spark.read.schema(STATE_STORE_SCHEMA).parquet(state_path)), new_path)


# Reference SQL (DuckDB dialect) for the keyed views, over views named after
# the warehouse tables.

PROGRESS_STATE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_student_progress),
latest AS (
    SELECT student_id, element_id,
           arg_max(struct_pack(course_id, module_id, lesson_id, duration_seconds, score, is_completed),
                   (start_time, progress_id)) AS s
    FROM f GROUP BY 1, 2)
SELECT student_id, element_id, s.course_id, s.module_id, s.lesson_id, l.topic_id, s.duration_seconds, s.score,
       s.is_completed AS completed
FROM latest LEFT JOIN dim_lessons l ON s.lesson_id = l.lesson_id
"""

COMPLETED_ELEMENTS_SQL = """
SELECT student_id, list_sort(list(DISTINCT element_id)) AS element_ids
FROM fact_student_progress WHERE is_completed GROUP BY student_id
"""

STUDENTS_BY_ELEMENT_SQL = """
SELECT DISTINCT element_id, student_id FROM fact_student_progress
"""

SIGNUP_DATE_KEYS_SQL = """
SELECT student_id, strftime(registration_date, '%Y-%m-%d') AS reg_date FROM dim_students
"""

ELEMENT_METADATA_SQL = """
SELECT e.element_id, e.lesson_id, t.type_name, tp.topic_name, e.difficulty_level
FROM dim_learning_elements e
LEFT JOIN dim_element_types t ON e.element_type_id = t.type_id
LEFT JOIN dim_lessons l ON e.lesson_id = l.lesson_id
LEFT JOIN dim_topics tp ON l.topic_id = tp.topic_id
"""

KEYSPACE_SNAPSHOT_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_student_progress),
latest AS (
    SELECT student_id, element_id,
           arg_max(struct_pack(course_id, module_id, lesson_id, duration_seconds, score, is_completed),
                   (start_time, progress_id)) AS s
    FROM f GROUP BY 1, 2),
state AS (
    SELECT student_id, element_id, s.course_id, s.module_id, s.lesson_id, l.topic_id, s.duration_seconds,
           s.score, s.is_completed AS completed
    FROM latest LEFT JOIN dim_lessons l ON s.lesson_id = l.lesson_id),
fields AS (
    SELECT student_id, element_id, 'course_id' AS field, CAST(course_id AS VARCHAR) AS value FROM state
    UNION ALL SELECT student_id, element_id, 'module_id', CAST(module_id AS VARCHAR) FROM state
    UNION ALL SELECT student_id, element_id, 'lesson_id', CAST(lesson_id AS VARCHAR) FROM state
    UNION ALL SELECT student_id, element_id, 'topic_id', CAST(topic_id AS VARCHAR) FROM state
    UNION ALL SELECT student_id, element_id, 'duration_seconds', CAST(duration_seconds AS VARCHAR) FROM state
    UNION ALL SELECT student_id, element_id, 'score', CAST(score AS VARCHAR) FROM state
    UNION ALL SELECT student_id, element_id, 'completed', CAST(completed AS VARCHAR) FROM state),
meta AS (
    SELECT e.element_id, t.type_name, tp.topic_name, e.difficulty_level
    FROM dim_learning_elements e
    LEFT JOIN dim_element_types t ON e.element_type_id = t.type_id
    LEFT JOIN dim_lessons l ON e.lesson_id = l.lesson_id
    LEFT JOIN dim_topics tp ON l.topic_id = tp.topic_id),
strings AS (
    SELECT 'student_reg_date:' || student_id AS key, strftime(registration_date, '%Y-%m-%d') AS value
    FROM dim_students
    UNION ALL SELECT 'element_type:' || element_id, type_name FROM meta
    UNION ALL SELECT 'element_topic:' || element_id, topic_name FROM meta
    UNION ALL SELECT 'element_difficulty:' || element_id, CAST(difficulty_level AS VARCHAR) FROM meta)
SELECT 'progress:' || student_id || ':' || element_id AS key, 'hash' AS kind, field, value
FROM fields WHERE value IS NOT NULL
UNION ALL
SELECT * FROM (SELECT DISTINCT 'completed:' || student_id, 'set', CAST(NULL AS VARCHAR), CAST(element_id AS VARCHAR)
               FROM fact_student_progress WHERE is_completed)
UNION ALL
SELECT * FROM (SELECT DISTINCT 'students_by_element:' || element_id, 'set', CAST(NULL AS VARCHAR),
                      CAST(student_id AS VARCHAR) FROM fact_student_progress)
UNION ALL
SELECT key, 'string', CAST(NULL AS VARCHAR), value FROM strings WHERE value IS NOT NULL
"""
