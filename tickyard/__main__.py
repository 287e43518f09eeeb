"""Run one job from the command line and write its result as Parquet.

    python -m tickyard JOB TABLE_ROOT OUTPUT [--mode overwrite|append]
    python -m tickyard --list

The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage for jobs that journal or stream.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from tickyard import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickyard", description="Run a tickyard job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="table root: folder with <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        from tickyard import jobs

        for name in job_names():
            print(f"{name:28s} {(getattr(jobs, name).__doc__ or '').strip()}")
        return 0
    if not (args.job and args.root and args.output):
        parser.error("JOB, TABLE_ROOT and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from tickyard import jobs

    spark = SparkSession.builder.appName(f"tickyard-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.root).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
