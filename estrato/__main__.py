"""Command line for the lake jobs and queries.

    python -m estrato refresh --source DIR --lake ROOT [--date YYYY-MM-DD]
    python -m estrato bronze  --source DIR --lake ROOT [--date YYYY-MM-DD]
    python -m estrato land    --source DIR --lake ROOT
    python -m estrato silver  --lake ROOT
    python -m estrato quality --lake ROOT
    python -m estrato gold    --lake ROOT
    python -m estrato run estrato.plans.gold:rate_by_municipality_year --source DIR [--out PATH] [--show N]

Each command prints the DataFrame the job returns. ``run`` executes any query function of
(spark, source folder) and either stores its result as Parquet or shows its first rows.
"""

from __future__ import annotations

import argparse
import importlib

from estrato.plans import events, jobs
from estrato.session import build_session


def main(argv: list[str] | None = None, spark=None) -> None:
    """Parse ``argv`` and run one command. A session passed in is used and left running;
    otherwise one is built and stopped at the end."""
    parser = argparse.ArgumentParser(prog="estrato")
    parser.add_argument("command", choices=["refresh", "bronze", "land", "silver", "quality", "gold", "run"])
    parser.add_argument("query", nargs="?", help="module:function for the run command")
    parser.add_argument("--source", help="folder with the source tables")
    parser.add_argument("--lake", help="lake root (local path or object-store URI)")
    parser.add_argument("--date", default=None, help="run date, ISO day; default today in UTC")
    parser.add_argument("--out", default=None, help="where run stores its result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows run shows when --out is absent")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    own_session = spark is None
    if own_session:
        spark = build_session(args.master)
    date = args.date or jobs.today_utc()
    if args.command == "refresh":
        result = jobs.run_lake_refresh(spark, args.source, args.lake, date)
    elif args.command == "bronze":
        result = jobs.run_bronze_ingest(spark, args.source, args.lake, date)
    elif args.command == "land":
        events.land_feed(spark, args.source, args.lake)
        result = None
    elif args.command == "silver":
        result = jobs.run_silver_build(spark, args.lake)
    elif args.command == "quality":
        result = jobs.run_quality_report(spark, args.lake)
    elif args.command == "gold":
        result = jobs.run_gold_build(spark, args.lake)
    else:
        module, _, name = args.query.partition(":")
        query = getattr(importlib.import_module(module), name)
        result = query(spark, args.source)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            result = None
    if result is not None:
        result.show(args.show, truncate=False)
    if own_session:
        spark.stop()


if __name__ == "__main__":
    main()
