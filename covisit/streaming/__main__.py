"""Run a continuous job until it is stopped; started again over the same state folder, it resumes.

    python -m covisit.streaming exact hdfs:///covisit/exact --kafka broker:9092
    python -m covisit.streaming publish /data/published --source /data/view_requests --once
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from covisit.streaming.runner import run_to_end
from covisit.streaming.service import SERVICES, start_service


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="covisit.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(SERVICES))
    parser.add_argument("state_dir", help="shared folder for the job's state and results")
    parser.add_argument("--source", help="folder of Parquet files to consume")
    parser.add_argument("--kafka", help="bootstrap servers of the view topic")
    parser.add_argument("--once", action="store_true", help="stop when all present input is processed")
    args = parser.parse_args(argv)
    if not (args.source or args.kafka):
        parser.error("give --source or --kafka")
    spark = SparkSession.builder.appName(f"covisit-{args.job}").getOrCreate()
    _, query = start_service(spark, args.job, args.state_dir, source=args.source,
                             kafka_servers=args.kafka, available_now=args.once)
    run_to_end(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
