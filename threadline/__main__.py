"""Command line: run one job over a data folder and show or save its result.

    python -m threadline list
    python -m threadline posts_per_community /data/forum --show 20
    python -m threadline run_daily /data/forum --out /data/out/serving --format parquet
    python -m threadline run_daily /data/forum --run-date 2025-04-01 --deployment /data/live
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from threadline import jobs
from threadline.session import forum_session

_HELPERS = {"latest_run_date", "run_date_range", "end_of_latest_run_date"}


def job_names() -> list[str]:
    """Every job of `threadline.jobs` that takes (spark, folder)."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threadline", description="Run a forum data job with Spark.")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("folder", nargs="?", help="folder holding the forum tables as <table>.parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="run date of run_daily; default: the latest")
    parser.add_argument("--deployment", help="folder whose raw, curated and serving data stay between starts of run_daily")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from 'list' and a data folder")
    options = {k: v for k, v in (("run_date", args.run_date), ("deployment", args.deployment)) if v is not None}
    if options and args.job != "run_daily":
        parser.error("--run-date and --deployment belong to run_daily")
    spark = forum_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
