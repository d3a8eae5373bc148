"""Command line: list the jobs, or run one over a folder of tables.

    python -m wideload list
    python -m wideload run <job> <tables-folder> <output-folder>

The result is written as Parquet to the output folder (replacing it). Runs
on the session that ``spark-submit`` or the environment configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wideload.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wideload")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="folder to write the result to")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"wideload-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
