import datetime as dt
from collections import defaultdict

from table_rows import duck_rows, spark_rows
from golden import AS_OF, golden_warehouse

from coursetrail.plans import reports as R


def test_cohort_report_golden(spark):
    wh = golden_warehouse(spark)
    got = [tuple(r) for r in R.cohort_longest_attempt_report(wh).collect()]
    assert got == [(2023, 12, 1, 700), (2024, 3, 1, 1350), (2024, 12, 1, None), (2025, 1, 3, 500)]


def test_cohort_report_no_matching_type(spark):
    wh = golden_warehouse(spark)
    assert R.cohort_longest_attempt_report(wh, type_name="Video").count() == 0


def test_cohort_report_columns_and_order(wh):
    df = R.cohort_longest_attempt_report(wh)
    assert df.dtypes == [("reg_year", "int"), ("reg_month", "int"), ("lesson_id", "bigint"),
                         ("max_duration", "int")]
    got = [tuple(r)[:3] for r in df.collect()]
    assert got and got == sorted(set(got))


def test_top_topics_golden(spark):
    wh = golden_warehouse(spark)
    got = sorted(tuple(r) for r in R.last_year_top_topics(wh, AS_OF).collect())
    assert got == [(1, "Hadoop"), (2, "HDFS")]
    assert R.last_year_top_topics(wh, "2030-01-01").count() == 0


def most_studied(wh, year, above=None):
    """Topics with the most students enrolled in ``year``, counted with Python sets; ``above`` lists every topic's ancestors."""
    enrolled = {(r.student_id, r.course_id) for r in wh.registrations.collect() if r.registration_date.year == year}
    lessons = defaultdict(set)
    for r in wh.lessons.collect():
        lessons[r.lesson_id].add(r.topic_id)
    students = defaultdict(set)
    for r in wh.progress.select("student_id", "course_id", "lesson_id").distinct().collect():
        if (r.student_id, r.course_id) in enrolled:
            for topic in lessons[r.lesson_id]:
                for counted in above.get(topic, [topic]) if above else [topic]:
                    students[counted].add(r.student_id)
    most = max(map(len, students.values()), default=0)
    return sorted((r.topic_id, r.topic_name) for r in wh.topics.distinct().collect() if most and len(students[r.topic_id]) == most)


def test_top_topics_equal_a_plain_count(spark, wh):
    from coursetrail.operators.topics import topic_tree_closure

    above = defaultdict(list)
    for r in topic_tree_closure(wh.topics).collect():
        above[r.descendant_id].append(r.ancestor_id)
    for year in (2022, 2025):
        got = sorted(tuple(r) for r in R.last_year_top_topics(wh, f"{year + 1}-03-01").collect())
        assert got and got == most_studied(wh, year)
        assert sorted(tuple(r) for r in R.rollup_top_topics(wh, f"{year + 1}-03-01").collect()) == most_studied(wh, year, above)


def test_hard_topic_elements_golden(spark):
    wh = golden_warehouse(spark)
    assert sorted(tuple(r) for r in R.hard_topic_elements_by_course(wh).collect()) == [(1, 1, 4), (1, 3, 5)]
    assert sorted(tuple(r) for r in R.hard_topic_course_list(wh).collect()) == [(1,), (2,)]


def test_hard_topic_elements_matches_sql(wh, duck_sf001):
    got = spark_rows(R.hard_topic_elements_by_course(wh))
    assert got == duck_rows(duck_sf001, R.HARD_TOPIC_ELEMENTS_BY_COURSE_SQL)
    assert len(got) > 0
    assert spark_rows(R.hard_topic_course_list(wh)) == duck_rows(duck_sf001, R.HARD_TOPIC_COURSE_LIST_SQL)


def test_last_year_signups(spark, wh, duck_sf001):
    g = golden_warehouse(spark)
    assert sorted(r[0] for r in R.last_year_signups(g, AS_OF).collect()) == [1, 2]
    sql = R.LAST_YEAR_SIGNUPS_SQL.replace("year(current_date)", "2024")
    got = spark_rows(R.last_year_signups(wh, dt.date(2024, 2, 1)))
    assert got == duck_rows(duck_sf001, sql) and len(got) > 0


def test_progress_slice(spark, wh, duck_sf001):
    g = golden_warehouse(spark)
    assert g.progress.count() == R.progress_slice(g).count()
    ids = sorted(r.progress_id for r in R.progress_slice(
        g, difficulty=(4, 5), type_names=["video"], topic_ids=[1]).collect())
    assert ids == [1, 2, 8, 10, 11]
    ids = sorted(r.progress_id for r in R.progress_slice(
        g, start_from="2025-01-01", start_to="2025-01-04", course_ids=[1, 2]).collect())
    assert ids == [7, 8]
    sql = """
        SELECT f.* FROM fact_student_progress f
        JOIN dim_learning_elements e USING (element_id)
        JOIN dim_element_types t ON t.type_id = e.element_type_id
        JOIN dim_lessons l ON l.lesson_id = f.lesson_id
        WHERE f.start_time >= TIMESTAMP '2023-01-01' AND f.start_time < TIMESTAMP '2024-07-01'
          AND e.difficulty_level BETWEEN 2 AND 4 AND t.type_name IN ('video', 'test')
          AND l.topic_id IN (1, 2, 3, 7) AND f.course_id IN (1, 2, 3)
    """
    got = spark_rows(R.progress_slice(wh, "2023-01-01", "2024-07-01", (2, 4), [1, 2, 3, 7],
                                      ["video", "test"], [1, 2, 3]))
    assert got == duck_rows(duck_sf001, sql) and len(got) > 0


def test_rollups(spark, wh):
    g = golden_warehouse(spark)
    base = set(tuple(r) for r in R.cohort_longest_attempt_report(g).collect())
    rolled = set(tuple(r) for r in R.rollup_cohort_report(g).collect())
    assert base <= rolled
    # lesson 2 is on HDFS, a subtopic of Hadoop: its video element 4 (difficulty 5) now counts
    assert (2024, 3, 2, 7000) in rolled and (2024, 12, 2, 100) in rolled
    assert sorted(tuple(r) for r in R.rollup_top_topics(g, AS_OF).collect()) == [(1, "Hadoop"), (2, "HDFS")]
    # student 3, enrolled in 2024, studies only HDFS: HDFS alone leads, but
    # with the roll-up Hadoop collects that student too and ties again
    from golden import PROGRESS, REGISTRATIONS, _fact, ts
    progress = [r for r in PROGRESS if r[0] != 10] + [_fact(10, 3, 4, "2024-06-05 10:00:00", 700, True)]
    regs = [r for r in REGISTRATIONS if r[0] != 3] + [(3, 3, 1, ts("2024-06-01 00:00:00"), None, True)]
    g2 = golden_warehouse(spark, fact_student_progress=progress, dim_course_registrations=regs)
    assert [tuple(r) for r in R.last_year_top_topics(g2, AS_OF).collect()] == [(2, "HDFS")]
    assert sorted(tuple(r) for r in R.rollup_top_topics(g2, AS_OF).collect()) == [(1, "Hadoop"), (2, "HDFS")]
    base_big = set(tuple(r) for r in R.cohort_longest_attempt_report(wh).collect())
    rolled_big = set(tuple(r) for r in R.rollup_cohort_report(wh).collect())
    assert base_big <= rolled_big and len(rolled_big) > len(base_big)


def test_reports_match_sql_on_odd_tables(spark):
    """Nulls, repeated rows and repeated keys: the same answers as the SQL."""
    import os

    from table_rows import duck_views

    from coursetrail.operators import serving as S
    from coursetrail.plans import activity as P
    from coursetrail.sources.warehouse import Warehouse

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    wh = Warehouse(spark, root)
    con = duck_views(root)
    pairs = [
        (R.hard_topic_elements_by_course(wh), R.HARD_TOPIC_ELEMENTS_BY_COURSE_SQL),
        (R.hard_topic_course_list(wh), R.HARD_TOPIC_COURSE_LIST_SQL),
        (S.progress_state_view(wh), S.PROGRESS_STATE_SQL),
        (P.enrolment_progress_summary(wh), P.ENROLMENT_PROGRESS_SUMMARY_SQL),
        (P.element_score_stats(wh), P.ELEMENT_SCORE_STATS_SQL),
        (P.student_activity_summary(wh), P.STUDENT_ACTIVITY_SUMMARY_SQL),
    ]
    for df, sql in pairs:
        assert spark_rows(df) == duck_rows(con, sql)
    assert sorted(tuple(r) for r in R.last_year_top_topics(wh, "2025-03-01").collect()) == most_studied(wh, 2024)
