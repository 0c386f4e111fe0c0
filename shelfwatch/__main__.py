"""Run a named job over a table folder.

    python -m shelfwatch market_share /data/tables
    python -m shelfwatch load_catalog /data/tables --out /data/reports/catalog --master local[8]
    python -m shelfwatch --list
"""

from __future__ import annotations

import argparse
import sys

from shelfwatch.plans import jobs


def job_names() -> list[str]:
    return sorted(n.removesuffix("_job") for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example market_share")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")
    from shelfwatch.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, f"{args.job}_job")(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
