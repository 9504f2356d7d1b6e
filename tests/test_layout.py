from table_rows import spark_rows
from test_plans import plan_text

from coursetrail.operators import serving as S
from coursetrail.plans import reports as R
from coursetrail.session import work_dir
from coursetrail.sources.layout import write_partitioned_warehouse
from coursetrail.sources.warehouse import Warehouse


def test_partitioned_layout_gives_same_reports_and_prunes(spark, wh):
    root = work_dir(spark, "layout")
    write_partitioned_warehouse(wh, root)
    lay = Warehouse(spark, root)
    assert lay.progress.count() == wh.progress.distinct().count()
    assert [tuple(r) for r in R.cohort_longest_attempt_report(lay).collect()] == [
        tuple(r) for r in R.cohort_longest_attempt_report(wh).collect()]
    top = R.last_year_top_topics(lay, "2025-03-01")
    assert spark_rows(top) == spark_rows(R.last_year_top_topics(wh, "2025-03-01"))
    assert "PartitionFilters: [isnotnull(reg_year" in plan_text(top)
    args = ("2024-02-10 12:00:00", "2024-05-01", (1, 5), None, None, None)
    part = R.progress_slice(lay, *args)
    assert part.columns == wh.progress.columns
    assert spark_rows(part) == spark_rows(R.progress_slice(wh, *args).distinct())
    assert "start_month" in [line for line in plan_text(part).splitlines() if "PartitionFilters" in line][0]
    assert spark_rows(S.progress_state_view(lay)) == spark_rows(S.progress_state_view(wh))
