"""Run one job from the command line and store its result as Parquet.

    python -m tidecast --list
    python -m tidecast JOB TABLES_DIR OUTPUT [--checkpoint-dir SHARED_DIR]

TABLES_DIR holds the tables as ``<name>.parquet``.  Jobs that store results on
their own write them under the shared folder (``spark.checkpoint.dir``, or
``--checkpoint-dir``); the returned rows are written to OUTPUT, failing if it
exists.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidecast import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidecast", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir", dest="checkpoint_dir")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidecast-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
