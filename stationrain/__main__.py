"""Command line: run one job over a folder of tables.

    python -m stationrain JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]
                                      [--as-of YYYY-MM-DD]
                                      [--start YYYY-MM-DD] [--end YYYY-MM-DD]
    python -m stationrain --list

Without ``--out`` the first rows are printed; with it the result is written
to a new folder (``--replace`` allows replacing an existing one).  ``--as-of``
is the day of a top-up, ``--start`` and ``--end`` are the first and last day of
a backfill, for jobs that depend on them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from stationrain import jobs
from stationrain.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationrain", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--replace", action="store_true")
    days = [parser.add_argument(name, type=dt.date.fromisoformat) for name in ("--as-of", "--start", "--end")]
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    job, options = getattr(jobs, args.job), {}
    for day in days:
        if getattr(args, day.dest):
            if day.dest not in inspect.signature(job).parameters:
                parser.error(f"{args.job} does not depend on {day.option_strings[0]}")
            options[day.dest] = getattr(args, day.dest)
    spark = build_session(args.master)
    df = job(spark, args.tables_dir, **options)
    if args.out:
        writer = df.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
