"""Deliveries leave what one full load of everything delivered so far leaves."""

from golden import ROWS, golden_warehouse, ts

from coursetrail.operators.deliveries import DeliveredWarehouse, yearly_deliveries
from coursetrail.operators.full_load import load_warehouse
from coursetrail.session import work_dir
from coursetrail.sources.warehouse import Warehouse


def contents(stored, rejected):
    tables = {name: sorted(map(repr, (tuple(r) for r in stored.table(name).collect()))) for name in ROWS}
    return tables, sorted((r["table_name"], r["row_id"], r["status"]) for r in rejected.collect())


def full_load(spark, batch):
    root = work_dir(spark, "full-load")
    return contents(*load_warehouse(batch, f"{root}/warehouse", f"{root}/quarantine"))


def so_far(spark, batches):
    frames = {}
    for _, batch in batches:
        for name, rows in batch.frames.items():
            frames[name] = frames[name].unionByName(rows) if name in frames else rows
    return Warehouse(spark, None, frames)


def last_entry(warehouse):
    log = warehouse.log().collect()
    number = max(r["number"] for r in log)
    return {r["table_name"]: (r["stored"], r["rejected"], r["recovered"], r["withdrawn"]) for r in log if r["number"] == number}


def test_late_parents_and_preferred_rows(spark):
    # Made-up rows: student 9 has an address that the preferred student 2 brings a year later, and student 4 comes after their attempts.
    fact = ROWS["fact_student_progress"][0]
    attempt = lambda i, student, start: (i, student, *fact[2:6], ts(start), *fact[7:])
    batch = golden_warehouse(
        spark,
        dim_students=[*ROWS["dim_students"], (9, "Bo", "Ray", "bob@example.com", ts("2023-05-01 00:00:00"), None)],
        dim_course_registrations=[
            *ROWS["dim_course_registrations"], (10, 9, 1, ts("2023-06-01 00:00:00"), None, True),
            (11, 4, 2, ts("2023-07-01 00:00:00"), None, True), (12, 4, 2, ts("2024-07-01 00:00:00"), None, True)],
        fact_student_progress=[*ROWS["fact_student_progress"], ROWS["fact_student_progress"][0], attempt(30, 9, "2023-06-02 10:00:00"), attempt(31, 4, "2023-07-02 10:00:00"), attempt(32, 77, "2023-07-02 10:00:00")])
    batches = list(yearly_deliveries(batch))
    assert [year for year, _ in batches] == [2023, 2024, 2025]
    warehouse = DeliveredWarehouse.create(spark, work_dir(spark, "deliveries"))
    seen = []
    for i, (year, rows) in enumerate(batches):
        warehouse.deliver(year, rows)
        if i:
            assert contents(warehouse.stored(), warehouse.rejected()) == full_load(spark, so_far(spark, batches[:i + 1]))
        seen.append(last_entry(warehouse))
    assert [s["dim_students"] for s in seen] == [(2, 0, 0, 0), (3, 1, 0, 1), (4, 1, 0, 0)]
    assert [s["dim_course_registrations"] for s in seen] == [(2, 1, 0, 0), (3, 3, 0, 1), (5, 2, 1, 0)]
    assert [s["fact_student_progress"] for s in seen] == [(1, 2, 0, 0), (7, 3, 0, 1), (12, 2, 1, 0)]

    before = contents(warehouse.stored(), warehouse.rejected())
    warehouse.deliver(*batches[1])
    assert contents(warehouse.stored(), warehouse.rejected()) == before
    assert last_entry(warehouse) == {name: (stored, rejected, 0, 0) for name, (stored, rejected, _, _) in seen[-1].items()}
