"""Run one job or report from the command line.

    python -m pricewell <name> <input folder> [--out <folder>] [--show N]

``<name>`` is any entry point of ``pricewell.catalog`` (``python -m pricewell
--list`` prints them).  The result is written as Parquet to ``--out`` or, by
default, its first rows are printed.

    python -m pricewell medallion_refresh <input folder> --store <folder> [--run-time T]
    python -m pricewell incremental_refresh <input folder> --store <folder>
    python -m pricewell replay_period --store <folder> --start T --end T [--run-time T]
    python -m pricewell <table or ranking> --store <folder>

With ``--store`` the tables live in that folder from run to run.  A medallion
refresh loads all landed snapshots into what earlier runs stored there; an
incremental refresh, meant to be started on a schedule, loads only files that
landed since the last one.  ``replay_period`` repairs silver from the stored
archive.  A table's name (``silver``, ``daily_summary``, ...) reads it back, and
``mart_price_ranking``, ``mart_daily_history`` and ``mart_top_movers`` rank what
it holds.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from pricewell import catalog
from pricewell.operators import marts
from pricewell.plans import refresh
from pricewell.sources.store import SCHEMAS, TableStore
from pricewell.sources.tables import read_table, table_path
from pricewell.streaming import jobs

# What can be asked of stored tables, besides the tables themselves.
RANKINGS = {
    "mart_price_ranking": lambda store: marts.rank_prices(store.read("latest_prices")),
    "mart_daily_history": lambda store: marts.newest_days(store.read("daily_summary")),
    "mart_top_movers": lambda store: marts.largest_changes(store.read("price_changes")),
}
STORED_JOBS = ("medallion_refresh", "incremental_refresh", "replay_period")


def entry_points() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def run_stored(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on stored tables, or read them."""
    store = TableStore(spark, args.store)
    run_time = args.run_time or dt.datetime.now(dt.timezone.utc)
    if args.name == "medallion_refresh":
        return refresh.medallion_refresh(spark, store, read_table(spark, args.folder, "snapshots"), run_time)
    if args.name == "incremental_refresh":
        # The stream's progress is kept beside the tables it belongs to.
        jobs.incremental_refresh(spark, store, table_path(args.folder, "snapshots") + "*", f"{store.root}/_checkpoint")
        return TableStore(spark, args.store).read("silver")
    if args.name == "replay_period":
        return refresh.replay_period(store, store.read("bronze"), args.start, args.end, run_time)
    return RANKINGS[args.name](store) if args.name in RANKINGS else store.read(args.name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricewell", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="job or report to run")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available jobs and reports")
    parser.add_argument("--store", help="folder that keeps the tables between runs")
    parser.add_argument("--run-time", help="ISO time of the run in UTC; now by default")
    parser.add_argument("--start", help="start of the period to repair, ISO time in UTC")
    parser.add_argument("--end", help="end of the period to repair")
    args = parser.parse_args(argv)
    points = entry_points()
    if args.list or not args.name:
        for name, fn in sorted(points.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.store:
        known = [*STORED_JOBS, *sorted(RANKINGS), *sorted(SCHEMAS)]
        if args.name not in known:
            parser.error(f"--store takes one of {', '.join(known)}")
        if args.name.endswith("_refresh") and not args.folder:
            parser.error("name the folder with the landed snapshots")
        if args.name == "replay_period" and not (args.start and args.end):
            parser.error("name the period with --start and --end")
    elif args.name not in points or not args.folder:
        parser.error(f"unknown job {args.name!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"pricewell-{args.name}").getOrCreate()
    result = run_stored(spark, args) if args.store else points[args.name](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
