"""Run a named job from the command line.

    python -m tidemark --list
    python -m tidemark <job> <tables-folder> [--out <path>] [--show <rows>]

With ``--out`` the result is written as Parquet to ``path`` (which must not
exist yet); otherwise the first rows are shown.  The session takes its
master and settings from ``spark-submit`` or the environment; the web UI
stays off.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.root:
        parser.error(f"give a job from --list and a tables folder (got {args.job!r})")
    spark = (
        SparkSession.builder.appName(f"tidemark {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
