import os

from table_rows import duck_rows, spark_rows
from golden import AS_OF, PROGRESS, _fact, golden_warehouse

from coursetrail.operators import serving as S
from coursetrail.plans import reports as R
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import Warehouse

STATE_SQL = """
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


def test_state_view_golden(spark):
    g = golden_warehouse(spark)
    state = {(r.student_id, r.element_id): r for r in S.progress_state_view(g).collect()}
    assert (state[(1, 1)].duration_seconds, state[(1, 1)].completed) == (200, False)
    assert state[(1, 1)].topic_id == 1
    assert len(state) == 10
    sets = {r.student_id: r.element_ids for r in S.completed_elements_by_student(g).collect()}
    assert sets[1] == [1, 2, 3, 4, 5, 6]
    assert 2 in sets and sets[2] == [4]
    idx = sorted(r.student_id for r in S.students_by_element_index(g).where("element_id = 1").collect())
    assert idx == [1, 2, 3, 4]
    done = sorted(r.student_id for r in S.students_by_element_index(g, True).where("element_id = 1").collect())
    assert done == [1, 3, 4]


def test_views_match_sql(wh, duck_sf001):
    assert spark_rows(S.progress_state_view(wh)) == duck_rows(duck_sf001, STATE_SQL)
    sql = """SELECT student_id, list_sort(list(DISTINCT element_id)) FROM fact_student_progress
             WHERE is_completed GROUP BY 1"""
    assert spark_rows(S.completed_elements_by_student(wh)) == duck_rows(duck_sf001, sql)
    sql = "SELECT DISTINCT element_id, student_id FROM fact_student_progress"
    assert spark_rows(S.students_by_element_index(wh)) == duck_rows(duck_sf001, sql)
    sql = "SELECT student_id, strftime(registration_date, '%Y-%m-%d') FROM dim_students"
    assert spark_rows(S.signup_date_keys(wh)) == duck_rows(duck_sf001, sql)
    sql = """SELECT e.element_id, e.lesson_id, t.type_name, tp.topic_name, e.difficulty_level
             FROM dim_learning_elements e LEFT JOIN dim_element_types t ON e.element_type_id = t.type_id
             LEFT JOIN dim_lessons l ON e.lesson_id = l.lesson_id
             LEFT JOIN dim_topics tp ON l.topic_id = tp.topic_id"""
    assert spark_rows(S.element_metadata_view(wh)) == duck_rows(duck_sf001, sql)


def test_snapshot_round_trip(spark, wh):
    path = work_dir(spark, "snapshot-test")
    S.write_snapshot(S.snapshot_rows(wh), path)
    snap = S.read_snapshot(spark, path)
    kinds = {r.kind for r in snap.select("kind").distinct().collect()}
    assert kinds == {"hash", "set", "string"}
    # the round-trip law: typed state rebuilt from the hashes equals the view
    back = S.state_from_snapshot(S.read_snapshot(spark, path, "progress"))
    assert spark_rows(back) == spark_rows(S.progress_state_view(wh))
    # keyed answers equal the warehouse answers
    got = spark_rows(S.hard_topic_elements_from_snapshot(snap))
    assert got == spark_rows(R.hard_topic_elements_by_course(wh)) and len(got) > 0
    got = spark_rows(S.last_year_signups_from_snapshot(snap, "2024-05-01"))
    assert got == spark_rows(R.last_year_signups(wh, "2024-05-01")) and len(got) > 0
    # every set member of completed:{s} is also in students_by_element:{e}
    completed = snap.where("key LIKE 'completed:%'").selectExpr(
        "cast(split_part(key, ':', 2) as bigint) s", "cast(value as bigint) e")
    index = snap.where("key LIKE 'students_by_element:%'").selectExpr(
        "cast(split_part(key, ':', 2) as bigint) e", "cast(value as bigint) s")
    assert completed.join(index, ["s", "e"], "left_anti").count() == 0


def test_snapshot_golden_values(spark):
    g = golden_warehouse(spark)
    rows = {(r.key, r.field): r.value for r in S.snapshot_rows(g).where("kind <> 'set'").collect()}
    assert rows[("progress:1:1", "duration_seconds")] == "200"
    assert rows[("progress:1:1", "completed")] == "false"
    assert rows[("progress:1:3", "score")] == "91.50"
    assert ("progress:2:1", "duration_seconds") not in rows
    assert rows[("student_reg_date:1", None)] == "2024-01-01"
    assert rows[("element_type:1", None)] == "video"
    assert rows[("element_topic:5", None)] == "Advanced HADOOP"
    assert ("element_difficulty:6", None) not in rows
    snap = S.snapshot_rows(g)
    assert sorted(tuple(r) for r in S.hard_topic_elements_from_snapshot(snap).collect()) == [(1, 1, 4), (1, 3, 5)]
    assert sorted(r[0] for r in S.last_year_signups_from_snapshot(snap, AS_OF).collect()) == [1, 2]


def test_readback_tolerates_bad_text(spark):
    # made-up snapshot rows, one with an unparsable value and a missing field
    rows = [("progress:7:9", "hash", "course_id", "3"), ("progress:7:9", "hash", "score", "abc"),
            ("progress:7:9", "hash", "completed", "true")]
    snap = spark.createDataFrame(rows, "key string, kind string, field string, value string")
    r = S.state_from_snapshot(snap).collect()[0]
    assert (r.student_id, r.element_id, r.course_id, r.score, r.completed, r.lesson_id) == (7, 9, 3, None, True, None)


def test_state_merge_equals_full_view(spark, wh):
    full = spark_rows(S.progress_state_view(wh))
    facts = wh.progress
    for split in [0, 5_000_000, 10**12]:
        root = work_dir(spark, f"merge-{split}")
        state_path = os.path.join(root, "state")
        S.write_progress_state(S.progress_state_rows(facts.where(f"progress_id <= {split}"), wh.lessons), state_path)
        S.merge_progress_state(state_path, facts.where(f"progress_id > {split}"), wh.lessons)
        assert spark_rows(S.read_progress_state(spark, state_path)) == full
    # merging the same batch twice changes nothing, and an older late attempt loses
    g = golden_warehouse(spark)
    root = work_dir(spark, "merge-golden")
    state_path = os.path.join(root, "state")
    S.write_progress_state(S.progress_state_rows(g.progress, g.lessons), state_path)
    late = spark.createDataFrame([_fact(50, 1, 1, "2024-03-01 10:00:00", 5, True)], g.progress.schema)
    for _ in range(2):
        S.merge_progress_state(state_path, late, g.lessons)
    state = {(r.student_id, r.element_id): r for r in S.read_progress_state(spark, state_path).collect()}
    assert state[(1, 1)].duration_seconds == 200 and len(state) == len(set((p[1], p[5]) for p in PROGRESS))


def test_snapshot_round_trips_every_view(spark, wh):
    snap = S.snapshot_rows(wh)
    assert spark_rows(S.completed_from_snapshot(snap)) == spark_rows(S.completed_elements_by_student(wh))
    assert spark_rows(S.element_index_from_snapshot(snap)) == spark_rows(S.students_by_element_index(wh))
    assert spark_rows(S.signup_dates_from_snapshot(snap)) == spark_rows(S.signup_date_keys(wh))
    meta = S.element_metadata_view(wh).drop("lesson_id").where(
        "type_name IS NOT NULL OR topic_name IS NOT NULL OR difficulty_level IS NOT NULL")
    assert spark_rows(S.element_metadata_from_snapshot(snap)) == spark_rows(meta)


def test_compacted_state_has_one_version_per_key(spark, wh):
    root = work_dir(spark, "compact")
    path, compact = os.path.join(root, "state"), os.path.join(root, "compact")
    S.write_progress_state(S.progress_state_rows(wh.progress, wh.lessons), path)
    S.merge_progress_state(path, wh.progress.where("progress_id % 3 = 0"), wh.lessons)
    S.compact_progress_state(spark, path, compact)
    state = S.read_progress_state(spark, path)
    assert spark.read.parquet(path).count() > spark.read.parquet(compact).count() == state.count()
    assert spark_rows(S.read_progress_state(spark, compact)) == spark_rows(state)


def test_snapshot_answers_read_only_their_key_families(spark, sf0001):
    path = os.path.join(work_dir(spark, "families"), "snapshot")
    wh = Warehouse(spark, sf0001)
    S.write_snapshot(S.snapshot_rows(wh), path)
    found = S.hard_topic_elements_from_snapshot(spark.read.parquet(path))
    assert spark_rows(found) == spark_rows(S.hard_topic_elements_from_snapshot(S.read_snapshot(spark, path)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(family#") >= 4
