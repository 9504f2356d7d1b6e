"""Run one job from the command line.

    python -m coursetrail JOB WAREHOUSE_ROOT [--out PATH] [--show N]

Prints the first N result rows, or writes the whole result as Parquet to a
new folder PATH.  ``python -m coursetrail --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from coursetrail import jobs
from coursetrail.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coursetrail")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}")
    logging.basicConfig()
    logging.getLogger("coursetrail").setLevel(logging.INFO)
    spark = build_session(args.master, f"coursetrail-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
