"""Command-line interface: ``python -m sluiceway list`` and ``python -m sluiceway run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from sluiceway.jobs import discover_jobs
from sluiceway.session import build_session
from sluiceway.streaming.runs import resume


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="sluiceway", description="Runs jobs over the sensor network's tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="print each job's name and purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    run_parser.add_argument(
        "--resume",
        metavar="FOLDER",
        help="keep state here, and read only files not read before",
    )
    run_parser.add_argument(
        "--every",
        metavar="DURATION",
        help="with --resume: stay up, and look for new files this often",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.every and not args.resume:
        parser.error(
            "--every needs --resume, the folder for the job's state and outputs"
        )
    job = jobs[args.job]
    spark = build_session(args.master)
    if args.resume:
        result_df = resume(job, spark, args.data_dir, args.resume, args.every)
    else:
        result_df = job(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
