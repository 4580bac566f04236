"""Run one job from the command line.

    python -m barflow <job> <tables_dir> [--show N] [--out PATH] [--master URL]

``job`` is a job name such as ``bronze_to_silver`` or ``hourly_close_report``
(see ``python -m barflow --list``).  The result is shown, or written as Parquet
to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from barflow import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m barflow", description="Run one barflow job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; choose from: {', '.join(job_names())}")

    from pyspark.sql import SparkSession

    from barflow.session import ensure_checkpoint_dir, local_session

    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"barflow-{args.job}").getOrCreate()
        ensure_checkpoint_dir(spark)
    result = getattr(jobs, f"{args.job}_job")(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
