"""Paths, peaks, completion curves and recommendations against plain computations over the same rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from golden import golden_warehouse, ts
from table_rows import duck_rows, duck_views, spark_rows

from coursetrail.plans import courses as C
from coursetrail.plans import engagement as E
from coursetrail.sources.warehouse import Warehouse


def test_learning_paths_equal_plain_sql(spark, wh, duck_sf001):
    plain = duck_rows(duck_sf001, """
        WITH e AS (
            SELECT course_id, element_id,
                   row_number() OVER (PARTITION BY course_id ORDER BY module_order, module_id, lesson_order, lesson_id, element_order, element_id) AS place
            FROM dim_learning_elements JOIN dim_lessons USING (lesson_id) JOIN dim_modules USING (module_id)),
        a AS (SELECT DISTINCT progress_id, student_id, element_id, start_time FROM fact_student_progress),
        n AS (
            SELECT e.course_id, element_id, student_id, lead(element_id) OVER w AS after, lead(place) OVER w - place AS step
            FROM a JOIN e USING (element_id) WINDOW w AS (PARTITION BY student_id, e.course_id ORDER BY start_time, progress_id))
        SELECT course_id, element_id, after, step, count(*), count(DISTINCT student_id), count(*) / sum(count(*)) OVER (PARTITION BY element_id)
        FROM n GROUP BY course_id, element_id, after, step""")
    assert plain and spark_rows(E.learning_paths(wh)) == plain
    assert E.learning_paths(golden_warehouse(spark, fact_student_progress=[])).isEmpty()


def plain_peaks(rows):
    """Peak and its first moment per day, by counting at every start and every midnight."""
    runs = {(r[1], r[6], r[7]) for r in rows if r[7] and dt.timedelta(0) < r[7] - r[6] < dt.timedelta(days=1)}
    first, last = min(r[6] for r in rows).date(), max(r[6] for r in rows).date()
    out = []
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        midnight = dt.datetime.combine(day, dt.time())
        moments = {midnight, *(s for _, s, _ in runs if s.date() == day)}
        peak, negative = max((len({who for who, s, e in runs if s <= t < e}), -(t - midnight)) for t in moments)
        out.append((day, peak, midnight - negative if peak else None))
    return out


def test_peaks_equal_plain_counts(spark):
    draw, rows = random.Random(4), []
    for i in range(250):  # made-up attempts: few students, many overlaps, some past midnight or without a valid end
        start = ts("2025-01-01 20:00:00") + dt.timedelta(minutes=10 * draw.randrange(700))
        end = start + dt.timedelta(minutes=10 * draw.choice([-1, 0, 1, 2, 6, 30, 143, 144])) if draw.random() < 0.9 else None
        rows.append((i, draw.randrange(12), 1, 1, 1, 1, start, end, None, None, True, False))
    rows.append((999, 1, 1, 1, 1, 1, ts("2025-01-09 12:00:00"), None, None, None, True, False))  # after quiet days
    got = E.peak_concurrent_students(golden_warehouse(spark, fact_student_progress=rows + rows[:40])).orderBy("full_date").collect()
    assert [tuple(r) for r in got] == plain_peaks(rows)
    assert E.peak_concurrent_students(golden_warehouse(spark, fact_student_progress=[])).isEmpty()


@pytest.mark.parametrize("as_of", [None, dt.datetime(2024, 3, 1, 12)])
def test_completion_curve_equals_plain_estimate(wh, as_of):
    rows = [(r["student_id"], r["course_id"], r["registration_date"], r["registration_id"], r["completion_date"]) for r in wh.registrations.collect()]
    until = as_of or max(x for r in rows for x in (r[2], r[4]) if x)
    first = {}
    for r in sorted(rows, key=lambda r: r[2:4]):
        first.setdefault(r[:2], r)
    lengths = defaultdict(list)
    for _, course, start, _, end in first.values():
        if start <= until and not (end and end < start):
            done = bool(end and end <= until)
            lengths[course].append((((end if done else until) - start).days, done))
    plain = {}
    for course, known in lengths.items():
        left = 1.0
        for day in sorted({d for d, done in known if done}):
            risk, completed = sum(d >= day for d, _ in known), known.count((day, True))
            left *= 1 - completed / risk
            plain[course, day] = (risk, completed, pytest.approx(1 - left, abs=1e-9))
    assert plain and {tuple(r)[:2]: tuple(r)[2:] for r in C.course_completion_curve(wh, as_of).collect()} == plain


@pytest.mark.parametrize("k", [1, 5])
def test_recommendations_equal_plain_similarity(spark, k):
    draw = random.Random(k)
    courses = [(i, f"Course {i}", None, ts("2020-01-01 00:00:00"), [True, True, True, False, None][i % 5]) for i in range(14)]
    taken = {s: {min(draw.randrange(16), draw.randrange(16)) for _ in range(draw.randint(1, 7))} for s in range(60)}  # 14 and 15 are unknown courses
    rows = [(100 * s + c, s, c, ts("2024-01-01 00:00:00"), None, True) for s, own in taken.items() for c in own]
    takers = {c: {s for s, own in taken.items() if c in own} for c in range(16)}
    plain = []
    for s, own in taken.items():
        scored = []
        for c in range(14):
            if courses[c][4] and c not in own:
                score, because = max((len(takers[c] & takers[o]) / len(takers[c] | takers[o]), -o) for o in own)
                if score:
                    scored.append((-score, c, -because))
        plain += [(s, i, c, because, -less) for i, (less, c, because) in enumerate(sorted(scored)[:k], 1)]
    warehouse = golden_warehouse(spark, dim_courses=courses, dim_course_registrations=rows + [(9999, *rows[0][1:])])
    assert sorted(map(tuple, C.course_recommendations(warehouse, k).collect())) == sorted(plain)


def test_small_warehouse_peaks(spark, sf0001):
    """Peaks over the smallest test warehouse equal counts at every start by SQL."""
    most = duck_rows(duck_views(sf0001), """
        WITH r AS (SELECT DISTINCT student_id, start_time AS s, end_time AS e FROM fact_student_progress WHERE e > s AND epoch(e) - epoch(s) < 86400),
        m AS (SELECT a.s, count(DISTINCT b.student_id) AS n FROM (SELECT DISTINCT s FROM r) a JOIN r b ON b.s <= a.s AND a.s < b.e GROUP BY a.s)
        SELECT max(n) FROM m""")[0][0]
    assert E.peak_concurrent_students(Warehouse(spark, sf0001)).agg({"peak": "max"}).first()[0] == most
