"""Streaming jobs: results equal the batch views, across a stop and restart.

The attempt table is split into files in stored order; the first run sees
only the first files, the second run (same checkpoint) sees all of them, so
the restart must resume without loss or repeats.  Copies of some rows are
placed in later files to cross micro-batch boundaries.
"""

import os

import pytest
from golden import golden_warehouse
from table_rows import spark_rows

from coursetrail.operators import serving as S
from coursetrail.plans import reports as R
from coursetrail.schema import PROGRESS
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import Warehouse
from coursetrail.streaming import progress as ST

N_FILES = 6


@pytest.fixture(scope="module")
def feed(spark, sf001):
    """Attempt files in arrival order, with extra copies of some rows in the last file."""
    from pyspark.sql import functions as F

    root = work_dir(spark, "feed")
    facts = spark.read.schema(PROGRESS.schema).parquet(os.path.join(sf001, f"{PROGRESS.name}.parquet"))
    ordered = facts.coalesce(1).withColumn("_idx", F.monotonically_increasing_id()).checkpoint()
    n = ordered.count()
    paths = []
    for i in range(N_FILES):
        lo, hi = i * n // N_FILES, (i + 1) * n // N_FILES
        chunk = ordered.where((F.col("_idx") >= lo) & (F.col("_idx") < hi))
        if i == N_FILES - 1:
            chunk = chunk.unionByName(ordered.where(F.col("_idx") % 97 == 0))
        p = os.path.join(root, f"part-{i:03d}.parquet")
        chunk.drop("_idx").coalesce(1).write.parquet(p)
        paths.append(p)
    return root, paths


def _stage(feed, stage_dir, n_files):
    root, paths = feed
    os.makedirs(stage_dir, exist_ok=True)
    for p in paths[:n_files]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(stage_dir, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def _run_twice(spark, feed, name, run):
    base = work_dir(spark, name)
    src = os.path.join(base, "source")
    _stage(feed, src, 2)
    run(ST.progress_stream(spark, src, max_files_per_trigger=1), base)
    _stage(feed, src, N_FILES)
    run(ST.progress_stream(spark, src, max_files_per_trigger=1), base)
    return base


def test_ingest_drops_copies_across_restart(spark, feed, wh):
    base = _run_twice(spark, feed, "ingest", lambda s, b: ST.ingest_progress(
        s, os.path.join(b, "out"), os.path.join(b, "cp")))
    out = spark.read.schema(PROGRESS.schema).parquet(os.path.join(base, "out"))
    assert spark_rows(out) == spark_rows(wh.progress.distinct())


def test_state_sets_index_across_restart(spark, feed, wh):
    def run(stream, b):
        ST.maintain_progress_state(stream, wh.lessons, os.path.join(b, "state"), os.path.join(b, "cp_state"))

    base = _run_twice(spark, feed, "state", run)
    assert spark_rows(S.read_progress_state(spark, os.path.join(base, "state"))) == spark_rows(
        S.progress_state_view(wh))

    def run_pairs(stream, b):
        ST.maintain_pairs(stream, "element_id", "student_id", os.path.join(b, "index"), os.path.join(b, "cp_i"))

    base = _run_twice(spark, feed, "index", run_pairs)
    index = spark.read.schema("element_id bigint, student_id bigint").parquet(os.path.join(base, "index"))
    assert index.count() == index.distinct().count()
    assert spark_rows(index) == spark_rows(S.students_by_element_index(wh))

    def run_sets(stream, b):
        ST.maintain_completed_sets(stream, os.path.join(b, "sets"), os.path.join(b, "cp_s"))

    base = _run_twice(spark, feed, "sets", run_sets)
    assert spark_rows(ST.read_completed_sets(spark, os.path.join(base, "sets"))) == spark_rows(S.completed_elements_by_student(wh))


def test_completed_sets_after_every_batch_and_a_replay(spark):
    g, path, seen = golden_warehouse(spark), os.path.join(work_dir(spark, "sets"), "sets"), None
    for i, rows in enumerate(["progress_id <= 4", "progress_id > 7", "progress_id in (2, 5, 6, 7, 9)"]):
        batch = g.progress.where(rows)
        seen = batch if seen is None else seen.union(batch)
        for _ in range(2):  # the second time is a replay
            ST.update_completed_sets(batch, i, path)
            assert spark_rows(ST.read_completed_sets(spark, path)) == spark_rows(S.completed_elements_by_student(g.with_table("progress", seen)))


def test_daily_activity_and_cohort_report_across_restart(spark, feed, wh, duck_sf001):
    def run(stream, b):
        ST.maintain_daily_course_activity(stream, os.path.join(b, "log"), os.path.join(b, "daily"),
                                          os.path.join(b, "cp"))

    base = _run_twice(spark, feed, "daily", run)
    got = spark_rows(ST.read_daily_course_activity(spark, os.path.join(base, "daily")))
    from coursetrail.operators.attempts import DAILY_COURSE_ACTIVITY_SQL
    want = duck_sf001.execute(DAILY_COURSE_ACTIVITY_SQL).fetchall()
    from table_rows import normalize
    assert got == normalize(want)

    def run_report(stream, b):
        ST.maintain_cohort_report(stream, wh, os.path.join(b, "report"), os.path.join(b, "cp"))

    base = _run_twice(spark, feed, "cohort", run_report)
    got = [tuple(r) for r in ST.read_cohort_report(spark, os.path.join(base, "report")).collect()]
    assert got == [tuple(r) for r in R.cohort_longest_attempt_report(wh).collect()]
    assert len(got) > 0


def test_single_file_table_as_stream(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    base = work_dir(spark, "single-file")
    stream = ST.progress_stream(spark, os.path.join(sf0001, f"{PROGRESS.name}.parquet"))
    ST.ingest_progress(stream, os.path.join(base, "out"), os.path.join(base, "cp"))
    out = spark.read.schema(PROGRESS.schema).parquet(os.path.join(base, "out"))
    assert spark_rows(out) == spark_rows(wh.progress.distinct())


def test_bounded_dedup_state_keeps_rows_within_the_delay(spark, feed, wh):
    base = _run_twice(spark, feed, "ingest-bounded", lambda s, b: ST.ingest_progress(
        s, os.path.join(b, "out"), os.path.join(b, "cp"), dedup_within="400 days"))
    out = spark.read.schema(PROGRESS.schema).parquet(os.path.join(base, "out"))
    assert spark_rows(out) == spark_rows(wh.progress.distinct())
