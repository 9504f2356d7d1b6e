import datetime as dt
import math
import os

import pandas as pd
from golden import golden_warehouse
from table_rows import duck_rows, spark_rows

from coursetrail.functions.calendar import calendar_dimension
from coursetrail.operators import audits as AU
from coursetrail.operators.topics import topic_tree_closure
from coursetrail.plans import activity as P
from coursetrail.plans import catalogue as C
from coursetrail.plans import risk as RK
from coursetrail.session import work_dir
from coursetrail.sources import sql as SQ
from coursetrail.plans import reports as R


def test_catalogue_and_summaries_match_sql(wh, duck_sf001):
    pairs = [
        (C.course_contents(wh), C.COURSE_CONTENTS_SQL),
        (C.course_element_counts(wh), C.COURSE_ELEMENT_COUNTS_SQL),
        (P.monthly_enrolment_counts(wh), P.MONTHLY_ENROLMENT_COUNTS_SQL),
        (P.element_score_stats(wh), P.ELEMENT_SCORE_STATS_SQL),
        (P.enrolment_progress_summary(wh), P.ENROLMENT_PROGRESS_SUMMARY_SQL),
        (P.student_activity_summary(wh), P.STUDENT_ACTIVITY_SUMMARY_SQL),
        (P.element_attempt_top_k(wh), P.ELEMENT_ATTEMPT_TOP_K_SQL),
    ]
    for df, sql in pairs:
        got = spark_rows(df)
        assert got == duck_rows(duck_sf001, sql) and len(got) > 0


def test_calendar_dimension(spark):
    cal = calendar_dimension(spark, "2020-01-01", "2023-12-31").toPandas()
    assert len(cal) == 1461 and int(cal.is_weekend.sum()) == 418
    assert cal.date_id.tolist() == list(range(1, 1462))
    days = pd.to_datetime(cal.full_date)
    assert (cal.day_of_week == days.dt.weekday + 1).all()
    assert (cal.day_name == days.dt.day_name()).all() and (cal.month_name == days.dt.month_name()).all()
    assert (cal.week_of_year == days.dt.isocalendar().week.astype(int)).all()
    assert (cal.quarter == (days.dt.month - 1) // 3 + 1).all()
    row = cal[cal.full_date.astype(str) == "2021-01-03"].iloc[0]
    assert (row.week_of_year, row.year, row.day_name) == (53, 2021, "Sunday")
    assert calendar_dimension(spark, "2020-01-02", "2020-01-01").count() == 0


def test_weekday_profile_matches_brute_force(wh, duck_sf001):
    got = spark_rows(P.weekday_activity_profile(wh))
    sql = """
    WITH f AS (SELECT DISTINCT * FROM fact_student_progress)
    SELECT isodow(start_time) AS d, dayname(start_time), isodow(start_time) >= 6, count(*),
           count(DISTINCT student_id), sum(duration_seconds)
    FROM f GROUP BY 1, 2, 3
    """
    assert got == duck_rows(duck_sf001, sql) and len(got) == 7


def test_approx_students_within_bounds(wh, duck_sf001):
    got = {(r.topic_id, r.year, r.month): r.students for r in P.approx_students_per_topic_month(wh).collect()}
    sql = """SELECT l.topic_id, year(f.start_time), month(f.start_time), count(DISTINCT f.student_id)
             FROM fact_student_progress f JOIN dim_lessons l ON f.lesson_id = l.lesson_id GROUP BY 1, 2, 3"""
    exact = {(t, y, m): n for t, y, m, n in duck_sf001.execute(sql).fetchall()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert all(got[k] == n for k, n in exact.items() if n <= 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_rank_bounds(wh, duck_sf001):
    got = {r.lesson_id: r for r in P.duration_quantiles_by_lesson(wh).collect()}
    sql = """SELECT lesson_id, list_sort(list(duration_seconds)) FROM
             (SELECT DISTINCT * FROM fact_student_progress) WHERE duration_seconds IS NOT NULL GROUP BY 1"""
    lessons = duck_sf001.execute(sql).fetchall()
    assert set(got) == {lid for lid, _ in lessons}
    for lesson_id, values in lessons:
        n = len(values)
        r = got[lesson_id]
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_topic_closure(spark, wh):
    g = golden_warehouse(spark)
    closure = lambda topics: sorted(tuple(r) for r in topic_tree_closure(topics).collect())
    assert [p for p in closure(g.topics) if p[2]] == [(1, 2, 1), (1, 3, 1), (1, 4, 1), (1, 5, 1), (1, 6, 1)]
    # grandchildren reach the root at depth 2; a parent that is no topic ends the chain
    rows = {(r.ancestor_id, r.descendant_id): r.depth for r in topic_tree_closure(wh.topics).collect()}
    assert rows[(16, 18)] == 2 and rows[(17, 18)] == 1 and rows[(1, 6)] == 2 and rows[(1, 1)] == 0
    assert not any(a == 999 for a, _ in rows)
    circle = spark.createDataFrame([(1, "a", None, 2), (2, "b", None, 1)], g.topics.schema)
    assert closure(circle) == [(1, 1, 0), (1, 2, 1), (2, 1, 1), (2, 2, 0)]
    chain = spark.createDataFrame([(i, str(i), None, i - 1 if i else None) for i in range(150)], g.topics.schema)
    assert closure(chain) == [(a, b, b - a) for a in range(150) for b in range(a, 150)]


def test_sql_runner_and_tsv_export(spark, wh):
    rows = SQ.run_sql(wh, SQ.COURSE_STUDY_SQL, SQ.COURSE_STUDY_ARGS).collect()
    assert rows and [r.study_hours for r in rows] == sorted((r.study_hours for r in rows), reverse=True)
    assert not SQ.run_sql(wh, SQ.COURSE_STUDY_SQL, {"since": "2100-01-01"}).collect()
    report = R.cohort_longest_attempt_report(wh)
    g = golden_warehouse(spark)
    lines = SQ.report_lines(R.cohort_longest_attempt_report(g), ["reg_year", "reg_month", "lesson_id"])
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        (1, "reg_year\treg_month\tlesson_id\tmax_duration"), (2, "2023\t12\t1\t700"), (3, "2024\t3\t1\t1350"),
        (4, "2024\t12\t1\tNone"), (5, "2025\t1\t3\t500")]
    out = os.path.join(work_dir(spark, "tsv"), "report.tsv")
    SQ.write_tsv(SQ.report_lines(report, ["reg_year", "reg_month", "lesson_id"]), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    body = text.splitlines()
    assert body[0] == "reg_year\treg_month\tlesson_id\tmax_duration"
    want = ["\t".join("None" if v is None else str(v) for v in r) for r in report.collect()]
    assert body[1:] == want


def _risk_warehouse(spark, n_students=400):
    """Made-up enrolments where early activity decides completion, plus noise."""
    import datetime as dt
    import random

    from coursetrail import schema as S
    from golden import ROWS

    rnd = random.Random(3)
    regs, facts, pid = [], [], 1
    start = dt.datetime(2024, 1, 1)
    for s_id in range(1, n_students + 1):
        reg_date = start + dt.timedelta(days=rnd.randrange(300))
        engaged = rnd.random() < 0.5
        n_attempts = rnd.randrange(6, 12) if engaged else rnd.randrange(0, 3)
        completes = engaged if rnd.random() < 0.9 else not engaged
        old = reg_date < dt.datetime(2024, 6, 1)
        done = reg_date + dt.timedelta(days=60) if (completes and old) else None
        regs.append((s_id, s_id, 1, reg_date, done, done is None))
        for k in range(n_attempts):
            element = [1, 2, 3, 6][k % 4]
            t = reg_date + dt.timedelta(days=rnd.randrange(10), hours=k)
            facts.append((pid, s_id, 1, 1, 1, element, t, t + dt.timedelta(seconds=300), 300, None, True, True))
            pid += 1
    frames = {name: spark.createDataFrame(rows, S.spec(name).schema) for name, rows in ROWS.items()}
    frames["dim_course_registrations"] = spark.createDataFrame(regs, S.REGISTRATIONS.schema)
    frames["fact_student_progress"] = spark.createDataFrame(facts, S.PROGRESS.schema)
    from coursetrail.sources.warehouse import Warehouse
    return Warehouse(spark, None, frames)


def test_completion_risk_model_learns_held_out(spark):
    wh = _risk_warehouse(spark)
    features = RK.enrolment_features(wh).cache()
    labelled, still_open = RK.label_enrolments(features, "2025-01-01", horizon_days=180)
    model = RK.build_pipeline().fit(labelled.where("registration_id % 4 > 0"))
    held_out = labelled.where("registration_id % 4 = 0")
    risks = RK.score_open_enrolments(model, held_out).join(held_out.select("registration_id", "label"), "registration_id").collect()
    done, failed = ([r.risk for r in risks if r.label == label] for label in (1, 0))
    assert sum(a < b for a in done for b in failed) > 0.8 * len(done) * len(failed) > 0
    scored = {r.registration_id: r.risk for r in RK.score_open_enrolments(model, still_open).collect()}
    assert len(scored) == still_open.count() > 0
    feats = {r.registration_id: r.attempts for r in still_open.collect()}
    busy = [scored[k] for k, a in feats.items() if a >= 6]
    idle = [scored[k] for k, a in feats.items() if a <= 2]
    assert busy and idle and max(busy) < min(idle)


def test_completion_risk_on_warehouse(spark, wh):
    rows = RK.completion_risk(wh).collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    assert len({r.registration_id for r in rows}) == len(rows)


def test_approx_and_quantiles_on_odd_tables(spark):
    """Error and rank bounds also hold with nulls, repeated rows and keys."""
    import os

    from table_rows import duck_views

    from coursetrail.sources.warehouse import Warehouse

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    test_approx_students_within_bounds(Warehouse(spark, root), duck_views(root))
    test_duration_quantiles_rank_bounds(Warehouse(spark, root), duck_views(root))


def test_attempt_duration_audit(spark):
    start = dt.datetime(2024, 3, 1, 10)
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    cases = [(1, after(60.9), 60), (2, after(-0.5), 0), (3, after(90), None), (4, None, 30), (5, None, None), (6, after(3 * 86_400), 3 * 86_400), (7, after(60), 61), (7, after(60), 61)]
    g = golden_warehouse(spark)
    rows = [(i, 1, 1, 1, 1, 1, start, end, seconds, None, True, True) for i, end, seconds in cases]
    wh = g.with_table("fact_student_progress", spark.createDataFrame(rows, g.progress.schema))
    assert sorted(tuple(r) for r in AU.attempt_duration_audit(wh).collect()) == [
        (2, 0, 0, ["ends_before_start"]), (3, None, 90, ["missing_duration"]), (4, 30, None, ["missing_end"]),
        (6, 259_200, 259_200, ["too_long"]), (7, 61, 60, ["wrong_duration"])]
