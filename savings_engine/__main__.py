"""Run one job from the command line and write its result.

    python -m savings_engine --list
    python -m savings_engine clearance_feed --tables /data/promotions --output /data/out/clearance
    python -m savings_engine broad_offer_feed --tables ... --output ... --as-of "2026-03-15 12:00:00"
    python -m savings_engine savings_backfill --tables ... --output ... --set from_day=2026-03-09 \\
        --set "clubs=[6279, 4107]" --set output_prefix=/data/savings/ --set run_id=march
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import date, datetime

from pyspark.sql import SparkSession

from savings_engine.jobs import JOBS, WRITERS
from savings_engine.session import build_session


def parameter(text: str) -> tuple[str, object]:
    """A job parameter from ``name=value``: JSON, an ISO day or instant, or plain text."""
    name, _, value = text.partition("=")
    for read in (json.loads, date.fromisoformat, datetime.fromisoformat):
        try:
            return name, read(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="savings_engine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding the raw <table>.parquet datasets")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--as-of", help="run instant, 'YYYY-MM-DD HH:MM:SS'")
    parser.add_argument("--day", help="run day, 'YYYY-MM-DD'")
    parser.add_argument(
        "--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", help="any other parameter of the job"
    )
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted((JOBS | WRITERS).items()):
            print(f"{name:36s} {(inspect.getdoc(job) or '').splitlines()[0]}")
        return
    if not (args.tables and args.output):
        parser.error("--tables and --output are required")
    job = (JOBS | WRITERS)[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    if args.day and "day" in params:
        kwargs["day"] = date.fromisoformat(args.day)
    kwargs |= dict(args.set)
    if unknown := kwargs.keys() - params.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, f"savings-engine {args.job}")
    if args.job in WRITERS:
        print(job(spark, args.tables, args.output, **kwargs))
    else:
        writer = job(spark, args.tables, **kwargs).write.mode("errorifexists")
        writer.json(args.output) if args.format == "json" else writer.parquet(args.output)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
