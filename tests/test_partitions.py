"""Steps that hold their rows in memory deal them out by number, however small the shuffle is."""

import contextlib
import io
import re
from glob import glob

import pytest
from golden import golden_warehouse, ts

from coursetrail.functions import partitions
from coursetrail.operators import attempts as AT
from coursetrail.operators import serving as S
from coursetrail.operators.accounts import merge_student_accounts
from coursetrail.plans import engagement as E
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import table_path

PARTITIONS = 20


@pytest.fixture
def busy(spark, monkeypatch):
    """A warehouse with 400 attempts by 100 students, and partitions of 20 rows."""
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 400 // PARTITIONS)
    rows = [(i, i % 100, 1, 1, 1, 1 + i // 200, ts("2025-01-01 10:00:00"), ts("2025-01-01 11:00:00"), None, None, True, False) for i in range(400)]
    return golden_warehouse(spark, fact_student_progress=rows)


def dealt_by(df) -> list[tuple[str, int]]:
    """First key and number of partitions of every requested repartitioning in the plan."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return [(k, int(n)) for k, n in re.findall(r"hashpartitioning\((\w+)#[^)]*, (\d+)\), REPARTITION_BY_NUM", text.getvalue())]


def test_learning_paths_deal_attempts_out_by_number(busy):
    assert dealt_by(E.learning_paths(busy)) == [("student_id", PARTITIONS)]


def test_concurrent_students_deal_attempts_out_by_number(busy):
    assert dealt_by(E.peak_concurrent_students(busy)) == [("hour", PARTITIONS), ("hour", PARTITIONS), ("student_id", PARTITIONS)]


def test_active_students_are_grouped_in_partitions_of_their_number(busy, monkeypatch):
    written = []
    monkeypatch.setattr(E, "materialize", lambda df, name: written.append(df) or df)
    E.active_students_calendar(busy, work_dir(busy.spark, "dates"))
    assert dealt_by(written[0]) == [("student_id", PARTITIONS)]


def test_deduplicated_attempts_are_written_by_many_tasks(spark, busy):
    out = work_dir(spark, "deduplicated")
    AT.write_deduplicated(busy.progress.union(busy.progress), out)
    assert len(glob(f"{out}/part-*")) > PARTITIONS and spark.read.parquet(out).count() == 400


def test_attempts_by_month_are_deduplicated_by_many_tasks(busy):
    assert dealt_by(AT.by_month(busy.progress)) == [("progress_id", PARTITIONS)]


def test_attempts_by_month_are_sorted_by_many_tasks(spark, busy):
    out = work_dir(spark, "months")
    AT.by_month(busy.progress).write.parquet(out)
    assert len(glob(f"{out}/part-*")) > PARTITIONS // 2


def test_merged_attempts_are_written_by_many_tasks(spark, busy):
    out = work_dir(spark, "merged")
    merge_student_accounts(busy, out)
    assert len(glob(f"{table_path(out, 'fact_student_progress')}/part-*")) > PARTITIONS // 2


def test_attempts_of_merged_accounts_are_counted_by_many_tasks(spark, busy):
    assert dealt_by(merge_student_accounts(busy, work_dir(spark, "merged"))) == [("student_id", PARTITIONS)]


def test_snapshot_deals_attempts_out_by_number(busy):
    assert dealt_by(S.snapshot_rows(busy)) == [("student_id", PARTITIONS)] * 3


def test_snapshot_files_are_written_by_many_tasks(spark, busy):
    out = work_dir(spark, "snapshot")
    S.write_snapshot(S.snapshot_rows(busy), out)
    assert len(glob(f"{out}/family=progress/part-*")) > PARTITIONS // 2


def test_snapshot_files_of_elements_are_written_by_many_tasks(spark, busy):
    elements = spark.createDataFrame([(i, 1, 1, 3, i, "title", True, None) for i in range(400)], busy.elements.schema).coalesce(1)
    out = work_dir(spark, "snapshot")
    S.write_snapshot(S.snapshot_rows(busy.with_table("elements", elements)), out)
    assert len(glob(f"{out}/family=element_difficulty/part-*")) == PARTITIONS


def test_progress_hashes_are_read_back_without_sorting_text(spark):
    # Keys and values made up for the test, some of them not as the snapshot writes them.
    rows = [
        ("progress:1:2", "hash", "course_id", "7"), ("progress:1:2", "hash", "score", "9.50"), ("progress:1:2", "hash", "completed", "true"),
        ("progress:01:2", "hash", "course_id", "8"), ("progress:x:2", "hash", "course_id", "9"), ("progress:y:2", "hash", "course_id", "none"),
    ]
    state = S.state_from_snapshot(spark.createDataFrame(rows, "key string, kind string, field string, value string"))
    assert "SortAggregate" not in state._jdf.queryExecution().toString()
    got = state.select("student_id", "element_id", "course_id", state.score.cast("string"), "completed").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 7, "9.50", True), (1, 2, 8, None, None), (None, 2, 9, None, None), (None, 2, None, None, None)]
