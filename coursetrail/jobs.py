"""Runnable jobs: each takes a session and the warehouse folder.

Every job reads the warehouse tables under ``root`` (one Parquet file or
folder per table, see ``coursetrail.sources.warehouse``) and returns its
result as a DataFrame.  Jobs whose purpose is to write (state tables,
snapshots, loads, streams) write into a new folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they
wrote, read back.  Parameters take their documented defaults; call the
library functions directly to choose others.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coursetrail.operators import attempts as AT
from coursetrail.operators import audits as AU
from coursetrail.operators import loading as L
from coursetrail.operators import quality as Q
from coursetrail.operators import serving as S
from coursetrail.operators.accounts import merge_student_accounts
from coursetrail.operators.deliveries import DeliveredWarehouse, yearly_deliveries
from coursetrail.operators.full_load import load_warehouse
from coursetrail.operators.lookup import enrolment_requests, look_up, write_lookup_snapshot
from coursetrail.operators.topics import topic_tree_closure as _closure
from coursetrail.plans import activity as P
from coursetrail.plans import audience as A
from coursetrail.plans import catalogue as C
from coursetrail.plans import courses as CO
from coursetrail.plans import difficulty as D
from coursetrail.plans import engagement as E
from coursetrail.plans import reports as R
from coursetrail.plans import risk as RK
from coursetrail.plans import sampling as SM
from coursetrail.schema import PROGRESS, REGISTRATIONS, STUDENTS, dependents
from coursetrail.session import materialize, work_dir
from coursetrail.sources import sql as SQ
from coursetrail.sources.tables import new_database, replace_table
from coursetrail.sources.warehouse import (
    Warehouse,
    read_table,
    require_conformance,
    schema_conformance,
    table_conformance,
    table_path,
)
from coursetrail.streaming import progress as ST

_log = logging.getLogger(__name__)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# ------------------------------------------------------------------ reports

def cohort_longest_attempt_report(spark, root):
    return R.cohort_longest_attempt_report(_wh(spark, root))


def last_year_top_topics(spark, root):
    return R.last_year_top_topics(_wh(spark, root))


def hard_topic_elements_by_course(spark, root):
    return R.hard_topic_elements_by_course(_wh(spark, root))


def hard_topic_course_list(spark, root):
    return R.hard_topic_course_list(_wh(spark, root))


def last_year_signups(spark, root):
    return R.last_year_signups(_wh(spark, root))


def progress_slice(spark, root):
    return R.progress_slice(_wh(spark, root))


def rollup_cohort_report(spark, root):
    return R.rollup_cohort_report(_wh(spark, root))


def rollup_top_topics(spark, root):
    return R.rollup_top_topics(_wh(spark, root))


def topic_tree_closure(spark, root):
    return _closure(_wh(spark, root).topics)


# ----------------------------------------------------------------- catalogue

def course_contents(spark, root):
    return C.course_contents(_wh(spark, root))


def course_element_counts(spark, root):
    return C.course_element_counts(_wh(spark, root))


# ------------------------------------------------------------------ activity

def monthly_enrolment_counts(spark, root):
    return P.monthly_enrolment_counts(_wh(spark, root))


def weekday_activity_profile(spark, root):
    return P.weekday_activity_profile(_wh(spark, root))


def element_score_stats(spark, root):
    return P.element_score_stats(_wh(spark, root))


def enrolment_progress_summary(spark, root):
    return P.enrolment_progress_summary(_wh(spark, root))


def student_activity_summary(spark, root):
    return P.student_activity_summary(_wh(spark, root))


def topic_popularity_by_year(spark, root):
    return P.topic_popularity_by_year(_wh(spark, root))


def element_attempt_top_k(spark, root):
    return P.element_attempt_top_k(_wh(spark, root))


def approx_students_per_topic_month(spark, root):
    return P.approx_students_per_topic_month(_wh(spark, root))


def duration_quantiles_by_lesson(spark, root):
    return P.duration_quantiles_by_lesson(_wh(spark, root))


def completion_risk_model(spark, root):
    return RK.completion_risk(_wh(spark, root))


def study_sessions(spark, root):
    return E.study_sessions(_wh(spark, root))


def active_students_calendar(spark, root):
    """Active students for every day; the calendar is written as table ``dim_dates``."""
    return E.active_students_calendar(_wh(spark, root), table_path(work_dir(spark, "active_students_calendar"), "dim_dates"))


def course_dropoff_funnel(spark, root):
    return E.course_dropoff_funnel(_wh(spark, root))


def signup_cohort_retention(spark, root):
    return E.signup_cohort_retention(_wh(spark, root))


def learning_paths(spark, root):
    return E.learning_paths(_wh(spark, root))


def peak_concurrent_students(spark, root):
    return E.peak_concurrent_students(_wh(spark, root))


def course_completion_curve(spark, root):
    return CO.course_completion_curve(_wh(spark, root))


def course_recommendations(spark, root):
    return CO.course_recommendations(_wh(spark, root))


# ------------------------------------------------------------------- quality

def primary_key_check(spark, root):
    return Q.primary_key_violations(_wh(spark, root))


def unique_constraint_check(spark, root):
    return Q.unique_violations(_wh(spark, root))


def foreign_key_check(spark, root):
    return Q.foreign_key_violations(_wh(spark, root))


def not_null_check(spark, root):
    return Q.not_null_violations(_wh(spark, root))


def length_precision_check(spark, root):
    return Q.length_precision_violations(_wh(spark, root))


def difficulty_range_check(spark, root):
    return Q.difficulty_range_violations(_wh(spark, root))


def warehouse_integrity_audit(spark, root):
    """Violations by rule; the violating rows are written to a table of their own."""
    return Q.integrity_audit(_wh(spark, root), os.path.join(work_dir(spark, "warehouse_integrity_audit"), "violations"))


def progress_ancestry_audit(spark, root):
    return AU.progress_ancestry_audit(_wh(spark, root))


def unregistered_progress_audit(spark, root):
    return AU.unregistered_progress_audit(_wh(spark, root))


def enrolment_timeline_audit(spark, root):
    return AU.enrolment_timeline_audit(_wh(spark, root))


def attempt_duration_audit(spark, root):
    return AU.attempt_duration_audit(_wh(spark, root))


def email_variant_duplicates(spark, root):
    return AU.email_variant_duplicates(_wh(spark, root))


def warehouse_schema_conformance(spark, root):
    """Missing, extra and mistyped columns per table; fails when a table does not conform."""
    return require_conformance(table_conformance(schema_conformance(spark, root)))


# ------------------------------------------------------------------- loading

def element_type_seed_load(spark, root):
    """Seed the element-type lookup: copy it to a new table, append only the missing types."""
    out = os.path.join(work_dir(spark, "element_type_seed_load"), "dim_element_types")
    existing = read_table(spark, root, "dim_element_types")
    existing.write.mode("errorifexists").parquet(out)
    _, added = L.get_or_create_element_types(spark, spark.read.parquet(out), L.SEED_ELEMENT_TYPES)
    L.append_rows(materialize(added, "new_element_types"), out)
    return spark.read.parquet(out)


def topic_get_or_create(spark, root):
    """Resolve the seed topic tree against the topics, creating missing topics and subtopics."""
    out = os.path.join(work_dir(spark, "topic_get_or_create"), "dim_topics")
    read_table(spark, root, "dim_topics").write.mode("errorifexists").parquet(out)
    _, added = L.get_or_create_topics(spark, spark.read.parquet(out), L.SEED_TOPICS)
    L.append_rows(materialize(added, "new_topics"), out)
    return spark.read.parquet(out)


def warehouse_cascade_reset(spark, root):
    """Reset the course table: empty it and, first, every table depending on it, in a new copy of the warehouse."""
    wh, database = _wh(spark, root), new_database(spark, "warehouse_cascade_reset")
    for name in dependents("dim_courses"):
        replace_table(wh.table(name), f"{database}.{name}")
    return L.cascade_reset(spark, database, "dim_courses")


def progress_batch_load(spark, root):
    """Load the attempt table as a batch into an empty warehouse fact table."""
    base = work_dir(spark, "progress_batch_load")
    wh = _wh(spark, root)
    result = L.load_progress_batch(wh, read_table(spark, root, PROGRESS.name),
                                   os.path.join(base, PROGRESS.name), os.path.join(base, "quarantine"))
    _log.info("progress_batch_load: %d rows appended", result.appended)
    return result.statuses


def registration_batch_load(spark, root):
    base = work_dir(spark, "registration_batch_load")
    wh = _wh(spark, root)
    return L.load_registrations(wh, read_table(spark, root, REGISTRATIONS.name),
                                os.path.join(base, REGISTRATIONS.name), os.path.join(base, "rejects"))


def student_batch_load(spark, root):
    base = work_dir(spark, "student_batch_load")
    return L.load_students(read_table(spark, root, STUDENTS.name), os.path.join(base, STUDENTS.name),
                           os.path.join(base, "rejects"))


def student_account_merge(spark, root):
    """Accounts merged away; the merged tables are written to a new folder."""
    return merge_student_accounts(_wh(spark, root), work_dir(spark, "student_account_merge"))


def surrogate_key_assign(spark, root):
    return L.registration_surrogate_keys(_wh(spark, root).registrations, offset=0)


def column_default_fill(spark, root):
    wh = _wh(spark, root)
    return L.default_fill_report(wh.registrations.drop("is_active"), wh.courses)


def progress_exact_dedup(spark, root):
    out = os.path.join(work_dir(spark, "progress_exact_dedup"), PROGRESS.name)
    AT.write_deduplicated(_wh(spark, root).progress, out)
    return spark.read.schema(PROGRESS.schema).parquet(out)


def progress_month_partitioned_write(spark, root):
    table = f"{new_database(spark, 'progress_month_partitioned_write')}.{PROGRESS.name}"
    AT.replace_month_table(_wh(spark, root).progress, table)
    return AT.select_months(spark.table(table))


def warehouse_full_load(spark, root):
    """Load all tables into a new warehouse and return the rejected rows."""
    base = work_dir(spark, "warehouse_full_load")
    _, rejected = load_warehouse(_wh(spark, root), os.path.join(base, "warehouse"), os.path.join(base, "quarantine"))
    return rejected.select("table_name", "row_id", "status")


def warehouse_incremental_load(spark, root):
    """Load all tables in yearly deliveries; return how many rows each one stored, rejected, recovered and withdrew."""
    warehouse = DeliveredWarehouse.create(spark, work_dir(spark, "warehouse_incremental_load"))
    for year, batch in yearly_deliveries(_wh(spark, root)):
        warehouse.deliver(year, batch)
    return warehouse.log().where("delivery is not null").select(F.col("delivery").alias("delivery_year"), "table_name", "stored", "rejected", "recovered", "withdrawn")


# ------------------------------------------------------------------- serving

def progress_state_view(spark, root):
    """Build and write the keyed progress-state table, then return its view."""
    wh = _wh(spark, root)
    out = os.path.join(work_dir(spark, "progress_state_view"), "progress_state")
    S.write_progress_state(S.progress_state_rows(wh.progress, wh.lessons), out)
    return S.read_progress_state(spark, out)


def completed_elements_by_student(spark, root):
    return S.completed_elements_by_student(_wh(spark, root))


def students_by_element_index(spark, root):
    return S.students_by_element_index(_wh(spark, root))


def signup_date_keys(spark, root):
    return S.signup_date_keys(_wh(spark, root))


def element_metadata_view(spark, root):
    return S.element_metadata_view(_wh(spark, root))


def _written_snapshot(spark, root, name):
    out = os.path.join(work_dir(spark, name), "snapshot")
    S.write_snapshot(S.snapshot_rows(_wh(spark, root)), out)
    return out


def keyspace_snapshot_export(spark, root):
    return S.read_snapshot(spark, _written_snapshot(spark, root, "keyspace_snapshot_export"))


def keyspace_snapshot_readback(spark, root):
    path = _written_snapshot(spark, root, "keyspace_snapshot_readback")
    return S.state_from_snapshot(S.read_snapshot(spark, path, "progress"))


def keyspace_hard_topic_elements(spark, root):
    path = _written_snapshot(spark, root, "keyspace_hard_topic_elements")
    return S.hard_topic_elements_from_snapshot(spark.read.parquet(path))


def keyspace_last_year_signups(spark, root):
    out = os.path.join(work_dir(spark, "keyspace_last_year_signups"), "snapshot")
    wh = _wh(spark, root)
    keys = S.signup_date_keys(wh).select(
        F.concat(F.lit(S.REG_DATE_PREFIX), F.col("student_id").cast("string")).alias("key"),
        F.lit("string").alias("kind"), F.lit(None).cast("string").alias("field"),
        F.col("reg_date").alias("value"),
    )
    S.write_snapshot(keys, out)
    return S.last_year_signups_from_snapshot(S.read_snapshot(spark, out, "student_reg_date"))


def keyspace_lookup(spark, root):
    """Store the snapshot and answer from it what every enrolment asks for."""
    wh = _wh(spark, root)
    out = os.path.join(work_dir(spark, "keyspace_lookup"), "snapshot")
    write_lookup_snapshot(S.snapshot_rows(wh), out)
    return look_up(spark, out, enrolment_requests(wh))


def progress_state_merge(spark, root):
    """Build the state from attempts up to the median id, then merge the rest."""
    wh = _wh(spark, root)
    base = work_dir(spark, "progress_state_merge")
    split = wh.progress.agg(F.percentile_approx("progress_id", 0.5)).first()[0] or 0
    state_path = os.path.join(base, "progress_state")
    S.write_progress_state(
        S.progress_state_rows(wh.progress.where(F.col("progress_id") <= split), wh.lessons), state_path)
    S.merge_progress_state(state_path, wh.progress.where(F.col("progress_id") > split), wh.lessons)
    return S.read_progress_state(spark, state_path)


# ------------------------------------------------------ difficulty, audience

def element_difficulty_estimate(spark, root):
    return D.element_difficulty_estimate(_wh(spark, root))


def attempt_review_sample(spark, root):
    return SM.attempt_review_sample(_wh(spark, root))


def topic_audience_by_period(spark, root):
    """Store the summary by topic and month and count the students of all periods from it."""
    wh = _wh(spark, root)
    out = os.path.join(work_dir(spark, "topic_audience_by_period"), "summary")
    A.write_summary(A.topic_month_students(wh), out)
    return A.topic_audience_by_period(spark.read.parquet(out), wh.topics)


# --------------------------------------------------------------- sql, export

def sql_report_runner(spark, root):
    return SQ.run_sql(_wh(spark, root), SQ.COURSE_STUDY_SQL, SQ.COURSE_STUDY_ARGS)


def report_tsv_export(spark, root):
    lines = SQ.report_lines(R.cohort_longest_attempt_report(_wh(spark, root)), R.COHORT_COLUMNS[:3])
    out = os.path.join(work_dir(spark, "report_tsv_export"), "report.tsv")
    SQ.write_tsv(lines, out)
    return lines


# ----------------------------------------------------------------- streaming

def _stream(spark, root):
    return ST.progress_stream(spark, table_path(root, PROGRESS.name))


def streaming_progress_ingest(spark, root):
    base = work_dir(spark, "streaming_progress_ingest")
    out = os.path.join(base, "progress")
    ST.ingest_progress(_stream(spark, root), out, os.path.join(base, "checkpoint"))
    return spark.read.schema(PROGRESS.schema).parquet(out)


def streaming_progress_state(spark, root):
    base = work_dir(spark, "streaming_progress_state")
    state = os.path.join(base, "progress_state")
    wh = _wh(spark, root)
    ST.maintain_progress_state(_stream(spark, root), wh.lessons, state,
                               os.path.join(base, "checkpoint"))
    return S.read_progress_state(spark, state)


def streaming_completed_sets(spark, root):
    base = work_dir(spark, "streaming_completed_sets")
    out = os.path.join(base, "completed_sets")
    ST.maintain_completed_sets(_stream(spark, root), out, os.path.join(base, "checkpoint"))
    return ST.read_completed_sets(spark, out)


def streaming_element_index(spark, root):
    base = work_dir(spark, "streaming_element_index")
    out = os.path.join(base, "element_index")
    ST.maintain_pairs(_stream(spark, root), "element_id", "student_id", out, os.path.join(base, "checkpoint"))
    return spark.read.schema("element_id bigint, student_id bigint").parquet(out)


def streaming_daily_course_activity(spark, root):
    base = work_dir(spark, "streaming_daily_course_activity")
    daily = os.path.join(base, "daily")
    ST.maintain_daily_course_activity(_stream(spark, root), os.path.join(base, "increments"), daily,
                                      os.path.join(base, "checkpoint"))
    return ST.read_daily_course_activity(spark, daily)


def streaming_cohort_report(spark, root):
    base = work_dir(spark, "streaming_cohort_report")
    report = os.path.join(base, "report")
    ST.maintain_cohort_report(_stream(spark, root), _wh(spark, root), report, os.path.join(base, "checkpoint"))
    return ST.read_cohort_report(spark, report)
