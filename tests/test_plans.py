"""Physical-plan properties of the reports: pruning, pushdown, no pairs, no Python."""

import contextlib
import io

import pytest

from coursetrail.operators import audits as A
from coursetrail.operators import quality as Q
from coursetrail.operators import serving as S
from coursetrail.plans import activity as P
from coursetrail.plans import reports as R


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BUILDERS = {
    "cohort": lambda wh: R.cohort_longest_attempt_report(wh),
    "top_topics": lambda wh: R.last_year_top_topics(wh, "2025-03-01"),
    "hard_elements": lambda wh: R.hard_topic_elements_by_course(wh),
    "signups": lambda wh: R.last_year_signups(wh, "2025-03-01"),
    "slice": lambda wh: R.progress_slice(wh, "2024-01-01", "2024-02-01", (4, 5), [1], ["video"], [1]),
    "state": lambda wh: S.progress_state_view(wh),
    "summary": lambda wh: P.enrolment_progress_summary(wh),
    "top_k": lambda wh: P.element_attempt_top_k(wh),
    "approx": lambda wh: P.approx_students_per_topic_month(wh),
    "fk": lambda wh: Q.foreign_key_violations(wh),
    "ancestry": lambda wh: A.progress_ancestry_audit(wh),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_pairs_and_no_python(wh, name):
    text = plan_text(BUILDERS[name](wh))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in text


def test_cohort_report_prunes_and_pushes_down(wh):
    text = plan_text(R.cohort_longest_attempt_report(wh))
    fact_scan = [b for b in text.split("\n\n") if "fact_student_progress" in b and "Scan parquet" in b][0]
    assert "ReadSchema: struct<student_id:bigint,course_id:bigint,lesson_id:bigint,element_id:bigint," \
           "duration_seconds:int>" in fact_scan
    element_scan = [b for b in text.split("\n\n") if "dim_learning_elements" in b and "Scan parquet" in b][0]
    assert "GreaterThan(difficulty_level,3)" in element_scan
    # attempts meet the catalogue filters by broadcast; only enrolments need a key shuffle
    assert "BroadcastHashJoin LeftSemi" in text


def test_year_filters_reach_the_scan(wh):
    text = plan_text(R.last_year_signups(wh, "2025-03-01"))
    assert "GreaterThanOrEqual(registration_date,2024-01-01T00:00)" in text
    assert "LessThan(registration_date,2025-01-01T00:00)" in text
    text = plan_text(R.last_year_top_topics(wh, "2025-03-01"))
    assert "GreaterThanOrEqual(registration_date,2024-01-01T00:00)" in text


def test_attempts_are_reduced_before_the_enrolment_join(wh):
    text = plan_text(R.cohort_longest_attempt_report(wh))
    # partial aggregation of attempts per (student, course, lesson) before any exchange
    assert "partial_max(duration_seconds" in text


def test_size_checks_broadcast_small_sides_only(spark, wh):
    from coursetrail.functions.joins import sized_broadcast, sized_broadcasts

    small = wh.lessons.select("lesson_id")
    big = wh.progress.select("progress_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a, b = sized_broadcasts(small, big, max_rows=10_000)
        assert "BroadcastHashJoin" in plan_text(big.join(a, big.progress_id == a.lesson_id))
        assert "BroadcastHashJoin" not in plan_text(small.join(b, small.lesson_id == b.progress_id))
        one = sized_broadcast(small, max_rows=10_000)
        assert "BroadcastHashJoin" in plan_text(big.join(one, big.progress_id == one.lesson_id))
        none = sized_broadcast(big, max_rows=10_000)
        assert "BroadcastHashJoin" not in plan_text(small.join(none, small.lesson_id == none.progress_id))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sized_broadcasts() == []
