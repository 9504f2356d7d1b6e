import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from table_rows import duck_rows, spark_rows
from golden import ELEMENT_TYPES, PROGRESS, REGISTRATIONS, ROWS, TOPICS, golden_warehouse

from coursetrail.operators import attempts as AT
from coursetrail.operators import loading as L
from coursetrail.schema import PROGRESS as PROGRESS_SPEC
from coursetrail.schema import dependents
from coursetrail.session import work_dir
from coursetrail.sources.tables import new_database, replace_table


def test_defaults_only_for_absent_columns(spark, wh, duck_sf001):
    df = spark.createDataFrame([(1, None), (2, True)], "course_id long, is_active boolean")
    assert [r.is_active for r in L.fill_defaults(df, "dim_courses").orderBy("course_id").collect()] == [None, True]
    df = spark.createDataFrame([(1,)], "course_id long")
    assert L.fill_defaults(df, "dim_courses").first().is_active is True
    facts = spark.createDataFrame([(1,)], "progress_id long")
    row = L.fill_defaults(facts, "fact_student_progress").first()
    assert (row.is_completed, row.is_required) == (False, False)
    got = spark_rows(L.default_fill_report(wh.registrations.drop("is_active"), wh.courses))
    assert got == duck_rows(duck_sf001, L.COLUMN_DEFAULT_FILL_SQL)


def test_surrogate_keys_dense_and_partition_independent(spark, wh, duck_sf001):
    want = duck_rows(duck_sf001, L.SURROGATE_KEY_ASSIGN_SQL)
    for parts in [1, 3, 16]:
        regs = wh.registrations.repartition(parts)
        got = spark_rows(L.registration_surrogate_keys(regs))
        assert got == want
    shifted = L.registration_surrogate_keys(wh.registrations, offset=1000).agg({"new_id": "min"}).first()[0]
    assert shifted == 1001


def test_element_type_seed_load_is_idempotent(spark, wh, duck_sf001):
    lookup, added = L.get_or_create_element_types(spark, wh.element_types, L.SEED_ELEMENT_TYPES)
    assert spark_rows(lookup) == duck_rows(duck_sf001, L.ELEMENT_TYPE_SEED_LOAD_SQL)
    again, added_again = L.get_or_create_element_types(spark, lookup.checkpoint(), L.SEED_ELEMENT_TYPES)
    assert added_again.count() == 0 and spark_rows(again) == spark_rows(lookup)
    # a repeated name in the list: the first occurrence wins
    g = golden_warehouse(spark)
    _, added = L.get_or_create_element_types(spark, g.element_types, [("quiz", "a"), ("text", "b"), ("quiz", "c")])
    assert [tuple(r) for r in added.collect()] == [(8, "quiz", "a")]
    _, added = L.get_or_create_element_types(spark, g.element_types, L.SEED_ELEMENT_TYPES)
    assert added.count() == 0 and len(ELEMENT_TYPES) == 7


def test_topic_get_or_create(spark):
    g = golden_warehouse(spark)
    lookup, added = L.get_or_create_topics(spark, g.topics, L.SEED_TOPICS)
    assert added.count() == 0 and lookup.count() == len(TOPICS)
    listed = L.SEED_TOPICS + [("Pig", "scripting", "Hadoop"), ("Spark", "engine", None), ("RDD", "api", "Spark")]
    lookup, added = L.get_or_create_topics(spark, g.topics, listed)
    got = sorted(tuple(r) for r in added.select("topic_id", "topic_name", "parent_topic_id").collect())
    assert got == [(13, "Pig", 1), (14, "Spark", None), (15, "RDD", 14)]
    again, added_again = L.get_or_create_topics(spark, lookup.checkpoint(), listed)
    assert added_again.count() == 0 and again.count() == lookup.count()


def test_topics_three_levels_in_one_load(spark):
    g = golden_warehouse(spark)
    listed = [("New kid", None, "New root"), ("New root", None, None), ("New grandkid", None, "New kid"), ("Under old", None, "Hadoop"), ("New root", "again", None)]
    lookup, added = L.get_or_create_topics(spark, g.topics, listed)
    base = L.current_max(g.topics, "topic_id")
    assert sorted((r.topic_id - base, r.topic_name, r.parent_topic_id) for r in added.collect()) == [
        (1, "New kid", base + 2), (2, "New root", None), (3, "New grandkid", base + 1), (4, "Under old", 1)]
    assert L.get_or_create_topics(spark, lookup, listed)[1].count() == 0
    with pytest.raises(ValueError, match="Nowhere"):
        L.get_or_create_topics(spark, g.topics, [("Lost", None, "Nowhere")])


def test_cascade_reset_order(spark):
    order = dependents("dim_courses")
    assert order[-1] == "dim_courses"
    assert order.index("fact_student_progress") < order.index("dim_learning_elements") < order.index("dim_lessons")
    assert order.index("dim_lessons") < order.index("dim_modules")
    assert "dim_students" not in order and "dim_topics" not in order
    g, database = golden_warehouse(spark), new_database(spark, "reset_test")
    for name in ROWS:
        replace_table(g.table(name), f"{database}.{name}")
    report = L.cascade_reset(spark, database, "dim_modules").collect()
    assert [tuple(r) for r in report] == [
        ("fact_student_progress", 11, 0), ("dim_learning_elements", 7, 0), ("dim_lessons", 4, 0), ("dim_modules", 2, 0)]
    left = {name: spark.table(f"{database}.{name}") for name in ROWS}
    assert {name for name, t in left.items() if t.isEmpty()} == {r.table_name for r in report}
    assert left["dim_courses"].count() == 2 and left["dim_lessons"].columns == g.lessons.columns


def test_progress_batch_load(spark, scratch_dir):
    g = golden_warehouse(spark)
    base = PROGRESS[0]
    orphan = (30,) + base[1:5] + (99,) + base[6:]
    nulls = (31, None) + base[2:6] + (None,) + base[7:]
    dup_a = (32,) + base[1:]
    dup_b = (32,) + base[1:8] + (17,) + base[9:]
    batch = spark.createDataFrame(PROGRESS + [PROGRESS[3], orphan, nulls, dup_a, dup_b], g.progress.schema)
    statuses = {r.progress_id: (r.status, r.reasons) for r in L.validate_progress_batch(g, batch).collect()}
    assert statuses[4] == ("accepted", [])
    assert statuses[30] == ("rejected", ["orphan_element_id"])
    assert statuses[31] == ("rejected", ["null_start_time", "null_student_id"])
    assert statuses[32] == ("rejected", ["duplicate_key"])
    root = work_dir(spark, "batch-load")
    res = L.load_progress_batch(g, batch, os.path.join(root, "progress"), os.path.join(root, "quarantine"))
    assert res.appended == 11
    assert spark.read.parquet(os.path.join(root, "progress")).count() == 11
    assert spark.read.parquet(os.path.join(root, "quarantine")).select("progress_id").distinct().count() == 3
    strict = L.load_progress_batch(g, batch, os.path.join(root, "p2"), os.path.join(root, "q2"), strict=True)
    assert strict.appended == 0 and not os.path.exists(os.path.join(root, "p2"))
    assert not os.path.exists(os.path.join(root, "q2"))
    assert spark_rows(strict.statuses) == spark_rows(res.statuses)
    # omitted flags take their defaults, explicit NULLs stay
    slim = batch.drop("is_completed")
    row = L.validate_progress_batch(g, slim).where("progress_id = 1").first()
    assert row.is_completed is False


def test_registration_and_student_loads(spark, wh, duck_sf001):
    got = spark_rows(L.registration_statuses(wh, wh.registrations).select("registration_id", "status"))
    assert got == duck_rows(duck_sf001, L.REGISTRATION_BATCH_LOAD_SQL)
    got = spark_rows(L.student_statuses(wh.students).select("student_id", "status"))
    assert got == duck_rows(duck_sf001, L.STUDENT_BATCH_LOAD_SQL)
    g = golden_warehouse(spark)
    regs = REGISTRATIONS + [(5, 1, 1, dt.datetime(2024, 3, 10), None, True),   # earlier repeat wins
                            (6, 9, 1, dt.datetime(2024, 3, 10), None, True),
                            (7, 1, 9, dt.datetime(2024, 3, 10), None, True)]
    st = {r.registration_id: r.status for r in
          L.registration_statuses(g, spark.createDataFrame(regs, g.registrations.schema)).collect()}
    assert st == {1: "duplicate", 2: "inserted", 3: "inserted", 4: "inserted", 5: "inserted",
                  6: "orphan_student", 7: "orphan_course"}
    # made-up student rows for the test
    students = [(1, "A", "B", "a@x", dt.datetime(2024, 1, 1), None),
                (2, "A", "B", " A@x ", dt.datetime(2024, 1, 1), None),
                (3, "A" * 101, "B", "c@x", dt.datetime(2024, 1, 1), None),
                (4, "A", "B", "a@x", dt.datetime(2024, 1, 1), None)]
    st = {r.student_id: r.status for r in L.student_statuses(spark.createDataFrame(students, g.students.schema)).collect()}
    assert st == {1: "inserted", 2: "inserted", 3: "too_long", 4: "duplicate_email"}


def test_dedup_and_month_partitions(spark, wh, duck_sf001):
    root = work_dir(spark, "dedup")
    AT.write_deduplicated(wh.progress, os.path.join(root, "dedup"))
    got = spark.read.schema(PROGRESS_SPEC.schema).parquet(os.path.join(root, "dedup"))
    assert spark_rows(got) == duck_rows(duck_sf001, AT.PROGRESS_EXACT_DEDUP_SQL)
    out = os.path.join(root, "by_month")
    AT.write_month_partitioned(wh.progress, out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        AT.write_month_partitioned(wh.progress, out)
    back = AT.read_month_partitioned(spark, out)
    assert back.count() == got.count()
    assert back.where("start_month <> trunc(to_date(start_time), 'month')").count() == 0
    months = ["2023-03-01", "2024-11-01"]
    some = AT.read_month_partitioned(spark, out, months)
    sql = """SELECT DISTINCT * FROM fact_student_progress
             WHERE date_trunc('month', start_time) IN (TIMESTAMP '2023-03-01', TIMESTAMP '2024-11-01')"""
    assert spark_rows(some.drop("start_month")) == duck_rows(duck_sf001, sql)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_rewriting_by_month_leaves_only_the_new_rows(spark):
    g, table = golden_warehouse(spark), new_database(spark, "month_test") + ".attempts"
    AT.replace_month_table(g.progress, table)
    assert spark_rows(spark.table(table).drop("start_month")) == spark_rows(g.progress)
    later = g.progress.where("start_time >= '2025-01-01'")
    for _ in range(2):
        AT.replace_month_table(later.union(later), table)
        assert spark_rows(spark.table(table).drop("start_month")) == spark_rows(later)
    assert AT.select_months(spark.table(table), ["2024-03-01"]).isEmpty()


def test_batch_against_stored_attempts(spark):
    g = golden_warehouse(spark)
    batch = spark.createDataFrame(PROGRESS[:3], g.progress.schema)
    stored = spark.createDataFrame(PROGRESS[2:5], g.progress.schema)
    st = {r.progress_id: (r.status, r.reasons) for r in L.validate_progress_batch(g, batch, stored).collect()}
    assert st == {1: ("accepted", []), 2: ("accepted", []), 3: ("rejected", ["duplicate_key"])}
