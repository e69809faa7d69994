"""Run one dashboard job from the command line.

    python -m curbside location_counts /data/tables --out /data/results/location_counts
    python -m curbside code_options /data/tables --show 20
    python -m curbside --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from curbside import jobs
from curbside.session import build_session


def available_jobs() -> dict:
    """Every public job in :mod:`curbside.jobs`: a function of (spark, tables_dir)."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m curbside", description="Run one dashboard job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: the session's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in found or not args.tables:
        parser.error("give a job name from --list and the tables folder")

    spark = build_session(args.master)
    result = found[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
