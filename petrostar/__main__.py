"""Run one job by name and print its result.

    python -m petrostar totalsales /data/petroleum
    python -m petrostar import_then_report /data/petroleum --report top3countries
    python -m petrostar --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from petrostar import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="petrostar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. totalsales")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--report", default="totalsales", help="report for import_then_report")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from petrostar.session import local_session
    spark = local_session()
    kwargs = {"report": args.report} if args.job == "import_then_report" else {}
    getattr(jobs, args.job)(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
