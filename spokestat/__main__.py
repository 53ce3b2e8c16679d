"""Command line: run a named query over a folder of tables, or start one of the jobs.

    python -m spokestat list
    python -m spokestat run top_stations /data/tables --show 20
    python -m spokestat run daily_station_departures /data/tables --output /data/out/departures
    python -m spokestat ingest /data/incoming /data/warehouse/bike_trips --cleaned /data/cleaned --quarantine /data/quarantine
    python -m spokestat score /data/warehouse/bike_trips /data/predictions /data/models/rf-2026.02 --version rf-2026.02
    python -m spokestat live /data/live --scored /data/live_scored --rejects /data/live_rejects --checkpoints /data/checkpoints
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from spokestat.plans import corrections, live, queries, scoring, stock

QUERY_MODULES = (queries, live, scoring, stock, corrections)


def _query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    return None


def _names() -> list[str]:
    skip = {"run_station_catalog_merge", "append_forecasts", "train_and_save", "model_for",
            "run_batch_scoring", "run_stock_ingest", "train_availability_model", "availability_forecasts",
            "append_availability", "latest_versions", "changed_trips", "run_corrections_merge"}
    out = []
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and name not in skip):
                out.append(name)
    return sorted(out)


def _add_jobs(commands) -> None:
    ingest = commands.add_parser("ingest", help="clean a folder of trip CSV files and append new rides to the warehouse")
    ingest.add_argument("files", help="folder of trip CSV files")
    ingest.add_argument("warehouse", help="warehouse trip table; created if absent")
    ingest.add_argument("--cleaned", required=True, help="folder for the cleaned copy of each file")
    ingest.add_argument("--quarantine", required=True, help="folder for rows that break a length limit")
    score = commands.add_parser("score", help="predict the durations of warehouse trips not scored yet")
    score.add_argument("warehouse", help="warehouse trip table")
    score.add_argument("predictions", help="predictions table to append to")
    score.add_argument("model", help="folder of a saved duration model")
    score.add_argument("--version", required=True, help="model version to record")
    live = commands.add_parser("live", help="score live trip files as they arrive, until stopped")
    live.add_argument("files", help="folder in which live CSV files land")
    live.add_argument("--scored", required=True, help="table of scored rows")
    live.add_argument("--rejects", required=True, help="table of rows that cannot be scored")
    live.add_argument("--checkpoints", required=True, help="folder for the state of the streams")
    live.add_argument("--model", help="folder of a saved duration model; else a distance baseline")
    live.add_argument("--version", default="distance-baseline", help="model version to record")
    for command in (ingest, score, live):
        command.add_argument("--master", help="Spark master, e.g. local[8]")


def _run_job(spark, args: argparse.Namespace) -> None:
    from spokestat.ml.duration_model import load_model
    from spokestat.plans.ingest import run_daily_ingest
    from spokestat.sources.csv_files import read_trip_directory
    from spokestat.sources.warehouse import read_trip_table
    from spokestat.streaming.jobs import start_live_scoring

    now = dt.datetime.now(dt.timezone.utc)
    if args.command == "ingest":
        run_daily_ingest(spark, read_trip_directory(spark, args.files), args.warehouse, args.cleaned, args.quarantine, now).show()
    elif args.command == "score":
        # runs start at most once a second, so the time numbers them
        count = scoring.run_batch_scoring(spark, read_trip_table(spark, args.warehouse), args.predictions, args.model,
                                          args.version, int(now.timestamp()), now)
        print(f"{count} predictions appended")
    else:
        model = load_model(args.model) if args.model else None
        start_live_scoring(spark, args.files, args.scored, args.rejects, args.checkpoints, model,
                           args.version).await_any_termination(spark)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokestat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run a named query")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    _add_jobs(sub)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_names()))
        return 0
    from spokestat.session import build_session

    if args.command != "run":
        _run_job(build_session(f"spokestat {args.command}", master=args.master), args)
        return 0
    fn = _query(args.query)
    if fn is None:
        print(f"unknown query {args.query!r}; see 'python -m spokestat list'", file=sys.stderr)
        return 2
    spark = build_session(f"spokestat {args.query}", master=args.master)
    result = fn(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
