import contextlib
import io

from coursetrail.__main__ import job_names, main


def test_cli_lists_and_runs_jobs(spark, sf0001):
    names = job_names()
    assert "cohort_longest_attempt_report" in names and "streaming_progress_state" in names
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["--list"])
    assert out.getvalue().split() == names
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["hard_topic_course_list", sf0001, "--show", "50"])
    assert "course_id" in out.getvalue()
