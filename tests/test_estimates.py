"""Estimates, samples, stored summaries and lookups against plain versions."""

import random
from collections import defaultdict

import numpy as np
from golden import golden_warehouse
from test_plans import plan_text

from coursetrail.operators import lookup as K
from coursetrail.operators import serving as V
from coursetrail.operators.topics import topic_tree_closure
from coursetrail.plans import audience as A
from coursetrail.plans import difficulty as D
from coursetrail.plans import sampling as SM
from coursetrail.session import work_dir


def facts(rows):
    """Made-up attempts from (progress_id, student_id, element_id, is_completed)."""
    import datetime as dt

    start = dt.datetime(2024, 1, 1)
    return [(p, s, e % 7, 1, 1, e, start, None, None, None, done, None) for p, s, e, done in rows]


def dense_solution(rows):
    """The same minimum by Newton steps on all numbers at once."""
    students, elements = (sorted({r[i] for r in rows}) for i in (1, 2))
    x = np.zeros((len(rows), 1 + len(students) + len(elements)))
    x[:, 0] = 1
    for i, (_, s, e, _) in enumerate(rows):
        x[i, 1 + students.index(s)], x[i, 1 + len(students) + elements.index(e)] = 1, -1
    y, z = np.array([r[3] for r in rows], float), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ z)))
        z -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(z)), x.T @ (p - y) + z)
    return {e: 1 / (1 + np.exp(-(z[0] - z[1 + len(students) + i]))) for i, e in enumerate(elements)}


def test_difficulty_equals_a_dense_solver(spark):
    draw = random.Random(3)
    skill, hard = [draw.gauss(0, 1) for _ in range(90)], [draw.gauss(0, 2) for _ in range(40)]
    rows = []
    for s in range(90):
        group = s % 3 * 13  # students of a course attempt its elements, and all attempt element 39
        for e in [39] * draw.randrange(30) + [group + draw.randrange(13) for _ in range(20)]:
            rows.append((len(rows), s, e, bool(draw.random() < 1 / (1 + np.exp(hard[e] - skill[s])))))
    table = facts(rows)
    table += table[:50] + facts([(10_000, 1, 1, None), (10_001, 1, 77, None)])
    found = {r["element_id"]: r for r in D.element_difficulty_estimate(golden_warehouse(spark, fact_student_progress=table)).collect()}
    expected = dense_solution(rows)
    assert set(found) == set(expected)
    for e, rate in expected.items():
        mine = [r[3] for r in rows if r[2] == e]
        assert abs(found[e]["expected_rate"] / rate - 1) < 0.01
        assert found[e]["attempts"] == len(mine) and abs(found[e]["completion_rate"] - np.mean(mine)) < 1e-9
    assert found[1]["difficulty_level"] == 4 and found[39]["difficulty_level"] is None
    assert D.element_difficulty_estimate(golden_warehouse(spark, fact_student_progress=[])).count() == 0


def test_samples_have_the_exact_size_and_do_not_depend_on_order(spark):
    rows = facts([(i, i % 11, 7 * (i % 3) if i % 100 else 1, True) for i in range(900)])
    draws = []
    for table, seed in ((rows, 1), (rows[::-1] + rows[:300], 1), (rows, 2)):
        wh = golden_warehouse(spark, fact_student_progress=table)
        wh = wh.with_table("progress", wh.progress.repartition(3 + seed))
        found = SM.attempt_review_sample(wh, 20, seed)
        assert "WindowGroupLimit" in plan_text(found)
        draws.append(sorted(tuple(r) for r in found.collect()))
    assert draws[0] == draws[1] != draws[2]
    sizes = {course: [r[5] for r in draws[0] if r[1] == course] for course in (0, 1)}
    assert sizes == {0: [891] * 20, 1: [9] * 9} and len({r[0] for r in draws[0]}) == 29


def test_every_row_is_equally_likely_to_be_drawn(spark):
    rows = spark.range(40).withColumnRenamed("id", "key").selectExpr("key", "key % 2 as part")
    times = defaultdict(int)
    for seed in range(60):
        for r in SM.sample_per_group(rows, "part", "key", 5, seed).collect():
            times[r["key"]] += 1
    assert sum(times.values()) == 600 and all(3 <= times[k] <= 30 for k in range(40))  # 15 on average


def test_audience_counts_equal_distinct_counts(spark, wh):
    path = work_dir(spark, "audience") + "/summary"
    A.write_summary(A.topic_month_students(wh), path)
    summary = spark.read.parquet(path)
    lessons = {r["lesson_id"]: r["topic_id"] for r in wh.lessons.collect()}
    topics = {r["topic_id"] for r in wh.topics.collect()}
    students = defaultdict(set)
    for r in wh.progress.select("lesson_id", "student_id", "start_time").distinct().collect():
        if lessons.get(r["lesson_id"]) in topics:
            students[lessons[r["lesson_id"]], r["start_time"].date().replace(day=1)].add(r["student_id"])
    draw, cells, expected = random.Random(1), [], {}
    for name in range(8):
        chosen = draw.sample(sorted(students), draw.choice([1, 10, 200]))
        cells += [(name, *cell) for cell in chosen]
        expected[name] = len(set().union(*(students[c] for c in chosen)))
    found = A.count_students(summary, spark.createDataFrame(cells, "name int, topic_id long, month date")).collect()
    assert {r["name"]: r["students"] for r in found} == expected

    below = [(r["ancestor_id"], r["descendant_id"]) for r in topic_tree_closure(wh.topics).collect()]
    plain = defaultdict(set)
    for (topic, month), who in students.items():
        for above in (a for a, d in below if d == topic):
            for period, start in (("month", month), ("quarter", month.replace(month=(month.month - 1) // 3 * 3 + 1)), ("year", month.replace(month=1))):
                plain[above, period, start] |= who
    rows = A.topic_audience_by_period(summary, wh.topics).collect()
    assert {(r["topic_id"], r["period"], r["period_start"]): r["students"] for r in rows} == {k: len(v) for k, v in plain.items()}


def test_lookups_read_only_their_parts(spark, wh):
    path = work_dir(spark, "lookup") + "/snapshot"
    K.write_lookup_snapshot(V.snapshot_rows(wh), path)
    stored = defaultdict(list)
    for r in V.snapshot_rows(wh).collect():
        stored[r["key"]].append((r["field"], r["value"]))
    keys = sorted(stored)
    # Some of the keys and fields are made up and don't exist.
    asked = [(k, None) for k in random.Random(2).sample(keys, 300)] + [(k, "completed") for k in keys if k.startswith("progress:1:")][:20]
    asked += [("students_by_element:1", None), ("completed:1", "completed"), ("progress:-1:-1", None), ("Progress:1:1", None), ("nonsense", "x"), (" ", None), (None, None)]
    requests = spark.createDataFrame(asked + asked[:5], "key string, field string")
    found = {(r["key"], r["field"]): r["entries"] for r in K.look_up(spark, path, requests).collect()}
    assert set(found) == set(asked)
    for (key, field), entries in found.items():
        plain = sorted((e for e in stored.get(key, []) if field is None or e[0] == field), key=lambda e: (e[0] or "", e[1]))
        assert (None if entries is None else [tuple(e) for e in entries]) == (plain or None)
    few = spark.createDataFrame([(keys[-1], None)], "key string, field string")
    assert 0 < K.requested_rows(spark, path, few).count() < V.scan_prefix(V.snapshot_rows(wh), keys[-1].split(":")[0] + ":").count() / 4
    every = {tuple(r) for r in K.enrolment_requests(wh).collect()}
    assert all((k, None) in every for k in ("completed:1", "student_reg_date:1")) and any(f == "completed" for _, f in every)


