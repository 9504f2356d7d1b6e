"""Streaming maintenance of the attempt table and the keyed views.

The attempt feed is read with Structured Streaming (``readStream`` with the
declared schema).  Every job keeps a checkpoint, so a stopped or failed job
resumes from the last committed offsets, and every sink is exactly-once:
either Spark's own file sink, or a ``foreachBatch`` writer whose effect is
idempotent, so a micro-batch replayed after a failure leaves the same
result:

* ingest: streaming de-duplication on ``progress_id`` (copies may arrive in
  different micro-batches) into the append-only file sink;
* progress state: each micro-batch is merged into the keyed state table
  with the latest-attempt-wins rule (``merge_progress_state``), which is
  idempotent and order-free, so late rows are never dropped;
* completed sets: each micro-batch unites its elements with the stored sets of
  the students it touches;
* the element index: new (element, student) pairs are de-duplicated in
  streaming state and appended to a pair table;
* daily course activity: streaming de-duplication of attempts and of
  (course, day, student) triples turns each micro-batch into exact count
  increments, stored under the batch id and re-summed for the months the
  batch touches, so rows arriving weeks late still count and replays change
  nothing;
* cohort report: each micro-batch's longest attempts are folded into the
  stored report with ``max``, which is idempotent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.functions.joins import sized_broadcast
from coursetrail.operators import serving as S
from coursetrail.plans.reports import hard_elements_of_type, lessons_on_matching_topics
from coursetrail.schema import PROGRESS
from coursetrail.session import materialize
from coursetrail.sources.warehouse import Warehouse


def progress_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The attempt feed as a stream, read with the declared schema.

    ``location`` is a folder of Parquet files, or a single Parquet file, in
    which case its folder is watched for that file name only.
    """
    reader = spark.readStream.schema(PROGRESS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(location):
        return reader.option("pathGlobFilter", os.path.basename(location)).parquet(os.path.dirname(location))
    return reader.parquet(location)


def dedupe(stream: DataFrame, keys: list[str], within: str | None = None) -> DataFrame:
    """Drop repeated keys across micro-batches with streaming state.

    Without ``within`` every key ever seen is remembered (exact, state grows
    with the number of keys, kept in the state store).  With a delay such as
    ``"60 days"`` the state is bounded by a watermark on ``start_time``:
    keys are forgotten once the watermark passes them, and rows that arrive
    later than the delay are dropped, so the delay must exceed the feed's
    promised lateness.
    """
    if within is None:
        return stream.dropDuplicates(keys)
    # Watermarks need a zoned timestamp; the zone-less start time is read in
    # the session time zone, which preserves its order.
    return (
        stream.withColumn("_event_time", F.col("start_time").cast("timestamp"))
        .withWatermark("_event_time", within)
        .dropDuplicatesWithinWatermark(keys)
        .drop("_event_time")
    )


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------------ ingest

def ingest_progress(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    dedup_within: str | None = None):
    """Append each distinct attempt once to the progress table.

    Copies are dropped by ``progress_id`` across micro-batches using
    streaming state (see ``dedupe``); the file sink commits each batch
    exactly once.
    """
    deduped = dedupe(stream, ["progress_id"], dedup_within)
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    return _run(writer, available_now)


# ---------------------------------------------------------- progress state

def ensure_state_table(spark: SparkSession, state_path: str) -> None:
    """Create the progress-state table if there is none yet.

    Appending an empty frame creates the folder when it is missing and
    changes nothing when it exists.
    """
    spark.createDataFrame([], S.STATE_STORE_SCHEMA).write.mode("append").parquet(state_path)


def maintain_progress_state(stream: DataFrame, lessons: DataFrame, state_path: str, checkpoint: str,
                            available_now: bool = True):
    """Upsert every micro-batch into the keyed progress-state table."""
    spark = stream.sparkSession
    ensure_state_table(spark, state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        S.merge_progress_state(state_path, batch, lessons)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ----------------------------------------------------- sets and the index

def maintain_pairs(stream: DataFrame, key: str, member: str, table_path: str, checkpoint: str,
                   completed_only: bool = False, available_now: bool = True, dedup_within: str | None = None):
    """Append each new (key, member) pair once, e.g. (element, student)."""
    rows = stream.where(F.col("is_completed")) if completed_only else stream
    if dedup_within is None:
        pairs = rows.select(key, member).dropDuplicates([key, member])
    else:
        pairs = dedupe(rows.select(key, member, "start_time"), [key, member], dedup_within).select(key, member)
    writer = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    return _run(writer, available_now)


SETS_SCHEMA = "student_id bigint, element_ids array<bigint>, batch_id bigint, bucket int"
#: Buckets of students in the stored sets.
SET_BUCKETS = 16


def maintain_completed_sets(stream: DataFrame, sets_path: str, checkpoint: str, available_now: bool = True, buckets: int = SET_BUCKETS):
    """Keep every student's set of completed elements up to date (see ``update_completed_sets``)."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: update_completed_sets(batch, batch_id, sets_path, buckets))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def update_completed_sets(batch: DataFrame, batch_id: int, sets_path: str, buckets: int = SET_BUCKETS) -> None:
    """Unite a micro-batch's completed elements with the stored sets of its students.

    Only the buckets that these students are in are read, and the sets that
    grew are written under the batch's id.  A replay reads only earlier batches
    and writes the same sets again, so nothing needs to be remembered between
    batches.  ``buckets`` must stay the same for a table.
    """
    spark = batch.sparkSession
    new = materialize(
        batch.where("is_completed").select("student_id", "element_id").distinct()
        .withColumn("bucket", F.pmod(F.xxhash64("student_id"), F.lit(buckets)).cast("int")), "completed-pairs")
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most the number of buckets
    gained = new.groupBy("student_id", "bucket").agg(F.collect_set("element_id").alias("_new"))
    if batch_id:
        stored = spark.read.schema(SETS_SCHEMA).parquet(sets_path).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        gained = gained.join(_latest_sets(stored), "student_id", "left")
    else:
        gained = gained.withColumn("element_ids", F.lit(None).cast("array<bigint>"))
    old = F.coalesce("element_ids", F.array().cast("array<bigint>"))
    grown = gained.withColumn("_all", F.array_sort(F.array_union("_new", old))).where(F.size("_all") > F.size(old))
    folder = os.path.join(sets_path, f"batch_id={batch_id}")
    grown.select("student_id", F.col("_all").alias("element_ids"), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)


def _latest_sets(stored: DataFrame) -> DataFrame:
    return stored.groupBy("student_id").agg(F.max_by("element_ids", "batch_id").alias("element_ids"))


def read_completed_sets(spark: SparkSession, sets_path: str) -> DataFrame:
    """student_id and element_ids (ascending) as of the last micro-batch."""
    return _latest_sets(spark.read.schema(SETS_SCHEMA).parquet(sets_path))


# ------------------------------------------------------ daily activity

DAILY_SCHEMA = ("course_id bigint, activity_date date, attempts bigint, students bigint, completed bigint, "
                "activity_month date")
_DELTA_SCHEMA = ("course_id bigint, activity_date date, attempts bigint, students bigint, completed bigint, "
                 "batch_id bigint, activity_month date")


def maintain_daily_course_activity(stream: DataFrame, deltas_path: str, daily_path: str, checkpoint: str,
                                   available_now: bool = True, dedup_within: str | None = None):
    """Daily attempts, students and completions per course, late rows included.

    Each attempt is turned into two keyed records, the attempt itself
    (``progress_id``) and its (course, day, student) triple, and one
    streaming de-duplication on (kind, key) keeps the first sighting of
    each.  New attempts and new triples are therefore exact increments of the
    attempt, completion and student counts.  Per micro-batch the increments
    are summed per (course, day) and written under the batch id (a replay
    rewrites the same folder); then every month the batch touched is
    re-summed from the increment table, which holds one small row per
    (course, day, batch), and replaces that month of the daily table.  No
    attempt is re-read, so the work per batch does not grow with history.
    """
    day = F.to_date("start_time")
    keyed = stream.select(
        "course_id", day.alias("activity_date"), "is_completed", "start_time",
        F.explode(F.array(
            F.struct(F.lit("attempt").alias("kind"), F.col("progress_id").cast("string").alias("key")),
            F.struct(F.lit("student").alias("kind"),
                     F.concat_ws("|", F.col("course_id").cast("string"), day.cast("string"),
                                 F.col("student_id").cast("string")).alias("key")),
        )).alias("r"),
    ).select("course_id", "activity_date", "is_completed", "start_time", "r.kind", "r.key")
    keyed = dedupe(keyed, ["kind", "key"], dedup_within).drop("start_time")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_attempt = F.col("kind") == F.lit("attempt")
        deltas = batch.groupBy("course_id", "activity_date").agg(
            F.count_if(is_attempt).alias("attempts"),
            F.count_if(F.col("kind") == F.lit("student")).alias("students"),
            F.count_if(is_attempt & F.coalesce(F.col("is_completed"), F.lit(False))).alias("completed"),
        ).withColumn("activity_month", F.trunc("activity_date", "month"))
        deltas = materialize(deltas, "daily_deltas")
        deltas.write.mode("overwrite").partitionBy("activity_month").parquet(
            os.path.join(deltas_path, f"batch_id={batch_id}"))
        # Months of one micro-batch: bounded by the feed's lateness window.
        months = [r[0] for r in deltas.select("activity_month").distinct().collect()]
        if not months:
            return
        summed = (
            spark.read.schema(_DELTA_SCHEMA).parquet(deltas_path)
            .where((F.col("batch_id") <= F.lit(batch_id)) & F.col("activity_month").isin(months))
            .groupBy("course_id", "activity_date", "activity_month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["attempts", "students", "completed"]])
        )
        (
            summed.repartition("activity_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("activity_month")
            .parquet(daily_path)
        )

    writer = keyed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_daily_course_activity(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_path).select(
        "course_id", "activity_date", "attempts", "students", "completed"
    )


# ------------------------------------------------------ cohort report

REPORT_SCHEMA = "reg_year int, reg_month int, lesson_id bigint, max_duration int"


def maintain_cohort_report(stream: DataFrame, wh: Warehouse, report_root: str, checkpoint: str,
                           term: str = "hadoop", type_name: str = "video", threshold: int = 3,
                           available_now: bool = True):
    """Keep the enrolment-cohort longest-attempt report current.

    Dimension and enrolment tables are static.  Each micro-batch is reduced
    to its longest attempt per (student, course, lesson), joined to
    enrolments, and folded into the stored report with ``max``.  The report
    is small (cohorts by lessons); each micro-batch writes a new version as
    partition ``batch_id=<id>`` of the report folder, so a replayed batch
    rewrites only its own version and readers take the newest one.
    """
    spark = stream.sparkSession
    elements = sized_broadcast(hard_elements_of_type(wh, type_name, threshold))
    lessons = sized_broadcast(lessons_on_matching_topics(wh, term))
    cohorts = wh.registrations.select(
        "student_id", "course_id",
        F.year("registration_date").alias("reg_year"), F.month("registration_date").alias("reg_month"),
    )
    relevant = (
        stream.select("student_id", "course_id", "lesson_id", "element_id", "duration_seconds")
        .join(elements, "element_id", "left_semi")
        .join(lessons, "lesson_id", "left_semi")
    )
    spark.createDataFrame([], _VERSIONED_REPORT_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(
        report_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_pair = batch.groupBy("student_id", "course_id", "lesson_id").agg(
            F.max("duration_seconds").alias("pair_max"))
        update = (
            per_pair.join(cohorts, ["student_id", "course_id"])
            .groupBy("reg_year", "reg_month", "lesson_id")
            .agg(F.max("pair_max").alias("max_duration"))
            .select(F.col("reg_year").cast("int"), F.col("reg_month").cast("int"),
                    F.col("lesson_id").cast("bigint"), F.col("max_duration").cast("int"))
        )
        current = read_cohort_report(spark, report_root, before_batch=batch_id)
        merged = current.unionByName(update).groupBy("reg_year", "reg_month", "lesson_id").agg(
            F.max("max_duration").alias("max_duration"))
        (
            merged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(report_root)
        )

    writer = relevant.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


_VERSIONED_REPORT_SCHEMA = REPORT_SCHEMA + ", batch_id bigint"


def read_cohort_report(spark: SparkSession, report_root: str, before_batch: int | None = None) -> DataFrame:
    """The newest version of the stored report (older than ``before_batch`` if given)."""
    versions = spark.read.schema(_VERSIONED_REPORT_SCHEMA).parquet(report_root)
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < F.lit(before_batch))
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    return (
        versions.join(F.broadcast(newest), "batch_id", "left_semi")
        .select("reg_year", "reg_month", "lesson_id", "max_duration")
        .orderBy("reg_year", "reg_month", "lesson_id")
    )
