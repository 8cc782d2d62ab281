"""Run one job over a folder of tables and write its result as Parquet.

    python -m covisit <job> <data_dir> <output_dir>
    python -m covisit --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from covisit.jobs import available_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="covisit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where to write the result: a folder that does not exist yet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"covisit-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
