import datetime as dt
import os
from decimal import Decimal

import pytest
from table_rows import duck_rows, duck_views, spark_rows
from golden import ELEMENT_TYPES, ELEMENTS, PROGRESS, REGISTRATIONS, STUDENTS, TOPICS, golden_warehouse

from coursetrail.operators import audits as A
from coursetrail.operators import quality as Q
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import Warehouse, create_empty_warehouse, require_conformance, schema_conformance, table_conformance


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_checks_match_sql(spark, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    wh = Warehouse(spark, path)
    con = duck_views(path)
    pairs = [
        (Q.primary_key_violations(wh), Q.PRIMARY_KEY_CHECK_SQL),
        (Q.foreign_key_violations(wh), Q.FOREIGN_KEY_CHECK_SQL),
        (Q.not_null_violations(wh), Q.NOT_NULL_CHECK_SQL),
        (Q.length_precision_violations(wh), Q.LENGTH_PRECISION_CHECK_SQL),
        (Q.difficulty_range_violations(wh), Q.DIFFICULTY_RANGE_CHECK_SQL),
    ]
    for df, sql in pairs:
        assert spark_rows(df) == duck_rows(con, sql)


def test_dirty_golden_cases(spark):
    clean = golden_warehouse(spark)
    assert Q.primary_key_violations(clean).count() == 0
    assert Q.foreign_key_violations(clean).count() == 0
    assert Q.not_null_violations(clean).count() == 0
    assert Q.length_precision_violations(clean).count() == 0
    assert Q.unique_violations(clean).count() == 0

    g = golden_warehouse(spark, fact_student_progress=PROGRESS + [PROGRESS[0]])
    assert [tuple(r) for r in Q.primary_key_violations(g).collect()] == [
        ("fact_student_progress", "fact_student_progress_pkey", "1", 2)]

    students = [STUDENTS[0], STUDENTS[1][:3] + ("ann@example.com",) + STUDENTS[1][4:]] + STUDENTS[2:]
    g = golden_warehouse(spark, dim_students=students)
    assert [tuple(r) for r in Q.unique_violations(g).collect()] == [
        ("dim_students", "dim_students.email", "ann@example.com", 2)]

    regs = REGISTRATIONS + [(5, 1, 1, dt.datetime(2024, 3, 13), None, True)]
    g = golden_warehouse(spark, dim_course_registrations=regs)
    assert [r.row_key for r in Q.unique_violations(g).collect()] == ["1,1"]

    orphan_fact = PROGRESS[0][:5] + (99,) + PROGRESS[0][6:]
    orphan_fact = (12,) + orphan_fact[1:]
    topics = TOPICS + [(13, "Orphan", None, 99)]
    g = golden_warehouse(spark, fact_student_progress=PROGRESS + [orphan_fact], dim_topics=topics)
    got = sorted(tuple(r) for r in Q.foreign_key_violations(g).collect())
    assert got == [("dim_topics", "dim_topics.parent_topic_id", "13", 1, 99),
                   ("fact_student_progress", "fact_student_progress.element_id", "12", 1, 99)]

    null_start = PROGRESS[0][:6] + (None,) + PROGRESS[0][7:]
    g = golden_warehouse(spark, fact_student_progress=[null_start] + PROGRESS[1:])
    assert [tuple(r) for r in Q.not_null_violations(g).collect()] == [
        ("fact_student_progress", "start_time", "1", 1)]

    types = ELEMENT_TYPES + [(8, "x" * 51, None), (9, "y" * 50, None)]
    g = golden_warehouse(spark, dim_element_types=types)
    assert [tuple(r) for r in Q.length_precision_violations(g).collect()] == [
        ("dim_element_types", "type_name", "8", 51, 1)]

    elements = ELEMENTS + [(8, 1, 4, 0, 5, "E8", False, None), (9, 1, 4, 6, 6, "E9", False, None),
                           (10, 1, 4, 1, 7, "E10", False, None), (11, 1, 4, 5, 8, "E11", False, None)]
    g = golden_warehouse(spark, dim_learning_elements=elements)
    assert sorted(tuple(r) for r in Q.difficulty_range_violations(g).collect()) == [(8, 0), (9, 6)]


def test_score_precision(spark):
    df = spark.createDataFrame([(1, 999.99), (2, 1000.0), (3, 12.345), (4, None), (5, -1000.5)],
                               "progress_id long, score double")
    bad = sorted(r.progress_id for r in df.where(Q.score_does_not_fit()).collect())
    assert bad == [2, 3, 5]
    dec = spark.createDataFrame([(1, Decimal("999.99"))], "progress_id long, score decimal(5,2)")
    assert dec.where(Q.score_does_not_fit()).count() == 0


def test_integrity_audit_lists_every_rule(spark, wh):
    path = os.path.join(work_dir(spark, "audit"), "violations")
    audit = Q.integrity_audit(wh, path)
    assert audit.columns == ["kind", "constraint_name", "violations"]
    got = {(r.kind, r.constraint_name): r.violations for r in audit.collect()}
    assert sorted(got) == sorted(Q.declared_rules())
    kinds = [kind for kind, _ in got]
    assert [kinds.count(k) for k in ("pk", "unique", "fk", "range")] == [9, 4, 13, 1]
    checks = {"pk": Q.primary_key_violations, "unique": Q.unique_violations, "fk": Q.foreign_key_violations,
              "not_null": Q.not_null_violations, "length": Q.length_precision_violations, "range": Q.difficulty_range_violations}
    for kind, check in checks.items():
        assert sum(n for (k, _), n in got.items() if k == kind) == check(wh).count()
    assert got["fk", "dim_topics.parent_topic_id"] >= 1
    assert spark.read.parquet(path).count() == sum(got.values())


def test_integrity_audit_counts_rows_of_the_checks(spark):
    row = PROGRESS[0]
    orphan = (30,) + row[1:5] + (99,) + row[6:]
    g = golden_warehouse(spark, fact_student_progress=PROGRESS + [orphan, orphan])
    found = Q.integrity_audit(g, os.path.join(work_dir(spark, "audit"), "violations")).where("violations > 0").collect()
    assert sorted(tuple(r) for r in found) == [("fk", "fact_student_progress.element_id", 1), ("pk", "fact_student_progress_pkey", 1)]


def test_schema_conformance(spark, sf001):
    conf = schema_conformance(spark, sf001)
    assert conf.where("status <> 'ok'").count() == 0
    assert all(not (r.missing or r.extra or r.mistyped) for r in require_conformance(table_conformance(conf)).collect())


def test_ancestry_audit(spark, wh, duck_sf001):
    base = PROGRESS[0]
    wrong_course = (20,) + base[1:2] + (2,) + base[3:]
    unknown_element = (21,) + base[1:5] + (77,) + base[6:]
    g = golden_warehouse(spark, fact_student_progress=PROGRESS + [wrong_course, unknown_element, wrong_course])
    got = sorted((r.progress_id, r.mismatched) for r in A.progress_ancestry_audit(g).collect())
    assert got == [(20, ["course"]), (21, ["element"])]
    sql = """
    WITH c AS (
        SELECT e.element_id, e.lesson_id AS el, l.module_id AS em, m.course_id AS ec
        FROM dim_learning_elements e LEFT JOIN dim_lessons l ON e.lesson_id = l.lesson_id
        LEFT JOIN dim_modules m ON l.module_id = m.module_id),
    f AS (SELECT DISTINCT progress_id, element_id, course_id, module_id, lesson_id FROM fact_student_progress)
    SELECT f.progress_id, f.element_id,
        CASE WHEN c.element_id IS NULL THEN ['element'] ELSE list_sort(list_filter([
            CASE WHEN c.ec IS NULL OR c.ec <> f.course_id THEN 'course' END,
            CASE WHEN c.el IS NULL OR c.el <> f.lesson_id THEN 'lesson' END,
            CASE WHEN c.em IS NULL OR c.em <> f.module_id THEN 'module' END], lambda x: x IS NOT NULL)) END AS m
    FROM f LEFT JOIN c ON f.element_id = c.element_id
    WHERE c.element_id IS NULL OR c.ec IS NULL OR c.el IS NULL OR c.em IS NULL
       OR c.ec <> f.course_id OR c.el <> f.lesson_id OR c.em <> f.module_id
    """
    assert spark_rows(A.progress_ancestry_audit(wh)) == duck_rows(duck_sf001, sql)


def test_timeline_audit(spark, wh, duck_sf001):
    regs = [
        (1, 1, 1, dt.datetime(2023, 1, 1), None, True),           # before sign-up (2024-01-01)
        (2, 2, 1, dt.datetime(2025, 1, 1), dt.datetime(2024, 1, 1), True),
        (3, 3, 1, dt.datetime(2024, 1, 1), None, False),
        (4, 99, 1, dt.datetime(2000, 1, 1), None, None),         # unknown student, NULL flag
        (5, 1, 2, dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1), False),
    ]
    g = golden_warehouse(spark, dim_course_registrations=regs)
    got = sorted((r.registration_id, r.problems) for r in A.enrolment_timeline_audit(g).collect())
    assert got == [
        (1, ["before_signup"]),
        (2, ["active_but_completed", "completion_before_start"]),
        (3, ["inactive_not_completed"]),
        (4, ["before_course"]),
    ]
    sql = """
    SELECT r.registration_id, list_sort(list_filter([
        CASE WHEN r.registration_date < s.registration_date THEN 'before_signup' END,
        CASE WHEN r.registration_date < c.creation_date THEN 'before_course' END,
        CASE WHEN r.completion_date < r.registration_date THEN 'completion_before_start' END,
        CASE WHEN r.is_active AND r.completion_date IS NOT NULL THEN 'active_but_completed' END,
        CASE WHEN NOT r.is_active AND r.completion_date IS NULL THEN 'inactive_not_completed' END],
        lambda x: x IS NOT NULL)) AS p
    FROM dim_course_registrations r LEFT JOIN dim_students s ON r.student_id = s.student_id
    LEFT JOIN dim_courses c ON r.course_id = c.course_id
    """
    want = [r for r in duck_rows(duck_sf001, sql) if len(r[1]) > 0]
    assert spark_rows(A.enrolment_timeline_audit(wh)) == want and len(want) > 0


def test_unregistered_and_email_variants(spark, wh, duck_sf001):
    g = golden_warehouse(spark)
    assert [(r.student_id, r.course_id, r.attempts) for r in A.unregistered_progress_audit(g).collect()] == [
        (4, 1, 1)]
    sql = """
    SELECT f.student_id, f.course_id, count(DISTINCT progress_id), min(start_time), max(start_time)
    FROM fact_student_progress f
    WHERE NOT EXISTS (SELECT 1 FROM dim_course_registrations r
                      WHERE r.student_id = f.student_id AND r.course_id = f.course_id)
    GROUP BY 1, 2
    """
    assert spark_rows(A.unregistered_progress_audit(wh)) == duck_rows(duck_sf001, sql)

    # made-up addresses for the test
    students = [(1, "A", "B", "ann@example.com", dt.datetime(2024, 1, 1), None),
                (2, "A", "B", "  ANN@Example.com ", dt.datetime(2024, 1, 1), None),
                (3, "A", "B", "ann@example.com", dt.datetime(2024, 1, 1), None),
                (4, "A", "B", "an n@example.com", dt.datetime(2024, 1, 1), None),
                (5, "A", "B", "bob@example.com", dt.datetime(2024, 1, 1), None)]
    g = golden_warehouse(spark, dim_students=students)
    got = [(r.normalized_email, r.student_ids, r.n) for r in A.email_variant_duplicates(g).collect()]
    assert got == [("ann@example.com", [1, 2, 3], 3)]
    sql = """
    SELECT lower(trim(email)) AS e, list_sort(list(DISTINCT student_id)), count(DISTINCT student_id)
    FROM dim_students GROUP BY 1 HAVING count(DISTINCT student_id) > 1
    """
    assert spark_rows(A.email_variant_duplicates(wh)) == duck_rows(duck_sf001, sql)


def test_empty_warehouse_conforms(spark):
    root = work_dir(spark, "empty-warehouse")
    create_empty_warehouse(spark, root)
    conf = schema_conformance(spark, root)
    assert conf.where("status <> 'ok'").count() == 0
    wh = Warehouse(spark, root)
    assert wh.progress.count() == 0
    assert all(r.violations == 0 for r in Q.integrity_audit(wh, os.path.join(root, "violations")).collect())


def test_conformance_reports_wrong_files(spark):
    from coursetrail.sources.warehouse import table_path

    root = work_dir(spark, "nonconforming")
    create_empty_warehouse(spark, root, tables=tuple(t for t in Q.WAREHOUSE_TABLES if t.name != "dim_topics"))
    spark.createDataFrame([("1", "x", 5)], "topic_id string, topic_name string, extra int").write.parquet(
        table_path(root, "dim_topics"))
    status = {(r.table_name, r.column_name): r.status for r in schema_conformance(spark, root).collect()}
    assert status[("dim_topics", "topic_id")] == "type_mismatch"
    assert status[("dim_topics", "parent_topic_id")] == "missing"
    assert status[("dim_topics", "extra")] == "unexpected"
    assert status[("dim_lessons", "topic_id")] == "ok"
    tables = table_conformance(schema_conformance(spark, root))
    wrong = next(r for r in tables.collect() if r.table_name == "dim_topics")
    assert (wrong.missing, wrong.extra, wrong.mistyped) == (["description", "parent_topic_id"], ["extra"], ["topic_id"])
    with pytest.raises(ValueError, match="dim_topics"):
        require_conformance(tables)
