"""Run one job by name and write its result.

    python -m opsflow.run JOB BASE_DIR OUTPUT [--format parquet|csv|json] [--master local[8]]
    python -m opsflow.run --list

BASE_DIR holds one ``<table>.parquet`` per table; OUTPUT is replaced by the job's result.
"""

from __future__ import annotations

import argparse
import sys

from opsflow.plans.catalog import jobs
from opsflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m opsflow.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(catalog))
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("JOB, BASE_DIR and OUTPUT are required")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"opsflow-{args.job}", master=args.master)
    result = catalog[args.job](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
