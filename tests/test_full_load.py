"""Loading all tables together: rejection spreads from parents to children."""

import pytest
from golden import ROWS, golden_warehouse, ts

from coursetrail.operators import full_load as L
from coursetrail.operators import quality as Q
from coursetrail.session import work_dir


def load(spark, batch):
    root = work_dir(spark, "full-load")
    stored, rejected = L.load_warehouse(batch, f"{root}/warehouse", f"{root}/quarantine")
    return stored, sorted((r["table_name"], r["row_id"], r["status"]) for r in rejected.collect())


def test_hand_made_rejections(spark):
    # Made-up faults: each row below breaks one rule, or depends on a row that does.
    topics = [
        *ROWS["dim_topics"], (20, None, None, None), (21, "below an unnamed topic", None, 20), (22, "further below", None, 21), (23, "missing parent", None, 99),
        (24, "SQL", None, None), (25, "below a duplicate", None, 24), (26, "circle a", None, 27), (27, "circle b", None, 26), (28, "below a circle", None, 26), (29, "x" * 256, None, None),
    ]
    students = [*ROWS["dim_students"], (5, "Eve", "Kay", "ann@example.com", ts("2024-01-01 00:00:00"), None), (6, "F" * 101, "Lim", "f@example.com", ts("2024-01-01 00:00:00"), None)]
    lessons = [*ROWS["dim_lessons"], (5, 1, "below a lost topic", 3, 22), (6, 1, "on a circle", 4, 28)]
    elements = [*ROWS["dim_learning_elements"], (8, 5, 4, 1, 1, "lost with its lesson", True, None), (9, 6, 4, 6, 1, "too hard", True, None), (10, 6, 4, None, 1, "fine", True, None)]
    registrations = [
        *ROWS["dim_course_registrations"], (5, 1, 1, ts("2024-03-11 00:00:00"), None, True), (6, 1, 1, ts("2024-03-11 00:00:00"), None, True),
        (7, 5, 1, ts("2020-01-01 00:00:00"), None, True), (8, 2, 9, ts("2020-01-01 00:00:00"), None, True),
    ]
    facts = ROWS["fact_student_progress"]
    changed = lambda i, **values: tuple(values.get(name, value) for name, value in zip(("progress_id", "student_id", "course_id", "module_id", "lesson_id", "element_id"), facts[0], strict=False)) + facts[0][6:]
    facts = [*facts, facts[0], facts[1], changed(0, progress_id=20, student_id=5), changed(0, progress_id=21, element_id=8), changed(0, progress_id=22, element_id=None), changed(0, progress_id=23, element_id=10)]
    batch = golden_warehouse(
        spark, dim_topics=topics, dim_students=students, dim_lessons=lessons, dim_learning_elements=elements, dim_course_registrations=registrations, fact_student_progress=facts)
    stored, rejected = load(spark, batch)
    assert rejected == sorted([
        ("dim_topics", 20, "invalid"), ("dim_topics", 21, "orphan"), ("dim_topics", 22, "orphan"), ("dim_topics", 23, "orphan"), ("dim_topics", 24, "duplicate"),
        ("dim_topics", 25, "orphan"), ("dim_topics", 29, "invalid"), ("dim_students", 5, "duplicate"), ("dim_students", 6, "invalid"), ("dim_lessons", 5, "orphan"),
        ("dim_learning_elements", 8, "orphan"), ("dim_learning_elements", 9, "invalid"), ("dim_course_registrations", 1, "duplicate"), ("dim_course_registrations", 6, "duplicate"),
        ("dim_course_registrations", 7, "orphan"), ("dim_course_registrations", 8, "orphan"),
        ("fact_student_progress", 20, "orphan"), ("fact_student_progress", 21, "orphan"), ("fact_student_progress", 22, "invalid")])
    assert Q.integrity_violations(stored).isEmpty()
    assert stored.progress.count() == len(ROWS["fact_student_progress"]) + 1


def test_stored_tables_pass_all_checks(spark, wh):
    stored, rejected = load(spark, wh)
    assert Q.integrity_violations(stored).isEmpty()
    counts = {t: n for t, n in ((t, sum(r[0] == t for r in rejected)) for t in ROWS)}
    for name in ROWS:
        assert stored.table(name).count() + counts[name] == wh.table(name).distinct().count()


@pytest.mark.parametrize("depth", [1, 2, 40])
def test_deep_trees_lose_what_is_below_a_missing_node(spark, depth):
    chain = [(i, i - 1 if i else -1) for i in range(depth)] + [(100, None), (101, 100), (102, 102)]
    lost = L.lost_in_tree(spark.createDataFrame(chain, "id long, parent long"))
    assert sorted(r["id"] for r in lost.collect()) == list(range(depth))
