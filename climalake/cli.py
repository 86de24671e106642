"""Command-line interface with one subcommand per job, for use from a shell, spark-submit or a scheduler."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from climalake import queries
from climalake.operators.columns import conform_to_schema, require_columns
from climalake.operators.keyed import OnConflict
from climalake.operators.requests import LOOKBACK_DAYS
from climalake.plans import daily, gold, ingest, load, migrate, refresh, replay, silver
from climalake.quality.validation import validate_silver
from climalake.schemas import LOCATIONS, SILVER_TABLE
from climalake.session import get_session
from climalake.sources.database import Database
from climalake.sources.lake import Lake
from climalake.sources.service import (
    SERVICE_URL,
    HttpClient,
    HttpService,
    ReplayService,
    Service,
)
from climalake.sources.warehouse import ParquetWarehouse, Warehouse
from climalake.streaming.publishing import IncrementalPublish

log = logging.getLogger("climalake")

_OPTIONS = {
    "--data-dir": {
        "default": "data",
        "help": "the lake's folder (default: %(default)s)",
    },
    "--run-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--locations": {
        "help": f"a CSV or Parquet table of {', '.join(LOCATIONS.names)} (default: four cities)"
    },
    "--days-back": {"type": int, "default": LOOKBACK_DAYS},
    "--days-per-request": {
        "type": int,
        "help": "cut a long range into requests of this many days",
    },
    "--service-url": {"default": SERVICE_URL},
    "--max-connections": {
        "type": int,
        "default": HttpService.max_connections,
        "help": "simultaneous calls",
    },
    "--answers": {
        "help": "a Parquet log of earlier calls to answer from, instead of the service"
    },
    "--all-runs": {"action": "store_true"},
    "--multi-line": {
        "action": "store_true",
        "help": "each raw file is one document over several lines",
    },
    "--snapshots": {
        "type": gold.Snapshots,
        "choices": list(gold.Snapshots),
        "default": gold.Snapshots.ALL,
    },
    "--warehouse": {
        "help": "a folder or a JDBC URL (default: $CLIMALAKE_WAREHOUSE, or <data-dir>/warehouse)"
    },
    "--stop-after": {
        "metavar": "STAGE",
        "help": "fetch, clean, gold or 'load <table>'",
    },
    "--on-conflict": {
        "type": OnConflict,
        "choices": list(OnConflict),
        "default": OnConflict.SKIP,
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first run to load (default: all)",
    },
    "--retry-pause": {
        "type": float,
        "default": daily.RETRY_PAUSE_SECONDS,
        "help": "seconds before a stage is retried",
    },
    "--old-dir": {"required": True, "help": "the data folder of a single-machine job"},
    "--pattern": {"required": True, "help": "a glob pattern of Parquet files"},
    "--table": {"required": True},
    "--columns": {"required": True, "nargs": "+"},
    "--keys": {"required": True, "nargs": "+"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "--archive": {"required": True, "help": "a folder of exported tables"},
    "--output": {
        "help": "a new folder to write Parquet to (default: show the first rows)"
    },
    "name": {
        "choices": sorted(queries.by_name()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}
_FETCH_OPTIONS = (
    "--run-date",
    "--locations",
    "--days-back",
    "--service-url",
    "--max-connections",
    "--answers",
)
_LOAD_OPTIONS = ("--warehouse", "--on-conflict")
_STAGE_OPTIONS = ("--snapshots", *_LOAD_OPTIONS, "--retry-pause")


def _read_locations(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if not args.locations:
        return None
    is_csv = args.locations.endswith(".csv")
    raw_df = (
        spark.read.csv(args.locations, header=True, escape='"')
        if is_csv
        else spark.read.parquet(args.locations)
    )
    return conform_to_schema(require_columns(raw_df, LOCATIONS.names), LOCATIONS)


def _create_service(spark: SparkSession, args: Namespace) -> Service:
    if args.answers:
        return ReplayService(spark.read.parquet(args.answers))
    return HttpService(HttpClient(args.service_url), args.max_connections)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    target = (
        args.warehouse
        or os.environ.get("CLIMALAKE_WAREHOUSE")
        or f"{args.data_dir}/warehouse"
    )
    return (
        Database(spark, target)
        if target.startswith("jdbc:")
        else ParquetWarehouse(spark, target)
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the data for a run date (default: today) and write it as raw JSON."""
    sources = _read_locations(spark, args), _create_service(spark, args)
    ingest.ingest_raw(
        spark,
        args.data_dir,
        args.run_date,
        *sources,
        args.days_back,
        args.days_per_request,
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw data for a run (default: latest) and write it to the silver layer."""
    if args.all_runs:
        silver.clean_runs(spark, args.data_dir, multi_line=args.multi_line)
    else:
        silver.build_silver(spark, args.data_dir, args.run_date, args.multi_line)


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Build the gold tables for a run from the full silver layer."""
    gold.build_gold(spark, args.data_dir, args.run_date, args.snapshots)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the silver and gold layers into the four warehouse tables."""
    stats_df = load.load_warehouse(
        spark,
        args.data_dir,
        _create_warehouse(spark, args),
        args.on_conflict,
        args.since,
    )
    stats_df.show(truncate=False)


def _load_table(spark: SparkSession, args: Namespace) -> None:
    """Load matching Parquet files from the data directory into a table with the given key columns."""
    target_args = (
        _create_warehouse(spark, args),
        args.table,
        args.columns,
        args.keys,
        args.on_conflict,
    )
    load.load_table(spark, args.data_dir, args.pattern, *target_args)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the fetch, clean, gold and load stages, resuming an incomplete run where it stopped."""
    daily.run_day(
        spark,
        args.data_dir,
        _create_warehouse(spark, args),
        args.run_date,
        _read_locations(spark, args),
        _create_service(spark, args),
        days_back=args.days_back,
        snapshots=args.snapshots,
        on_conflict=args.on_conflict,
        stop_after=args.stop_after,
        retry_pause=args.retry_pause,
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill raw runs missing from silver: clean them, build their gold tables and load the results."""
    options = {
        "snapshots": args.snapshots,
        "on_conflict": args.on_conflict,
        "retry_pause": args.retry_pause,
    }
    daily.catch_up(spark, args.data_dir, _create_warehouse(spark, args), **options)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the current gold tables from new, overwritten and emptied silver runs."""
    refresh.CurrentGold(Lake(spark, args.data_dir)).refresh()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid values and spikes, and publish the latest valid values for each day."""
    lake = Lake(spark, args.data_dir)
    validate_silver(lake, lake.silver.rows())


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming raw files through silver and gold into the warehouse."""
    lake = Lake(spark, args.data_dir)
    IncrementalPublish(lake, _create_warehouse(spark, args)).start(
        lake.raw.stream(), args.every
    ).awaitTermination()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from silver, reproducing the result of the scheduled daily loads."""
    lake = Lake(spark, args.data_dir)
    replay.replay_runs(
        lake.silver.rows(),
        _create_warehouse(spark, args),
        lake.rejected(SILVER_TABLE.name),
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate silver data written with pandas into the lake."""
    migrate.migrate_silver(spark, args.old_dir, args.data_dir)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on an archive."""
    result_df = queries.by_name()[args.name](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "fetch": (_fetch, ("--data-dir", *_FETCH_OPTIONS, "--days-per-request")),
    "clean": (_clean, ("--data-dir", "--run-date", "--all-runs", "--multi-line")),
    "gold": (_build_gold, ("--data-dir", "--run-date", "--snapshots")),
    "load": (_load, ("--data-dir", *_LOAD_OPTIONS, "--since")),
    "load-table": (
        _load_table,
        ("--data-dir", "--pattern", "--table", "--columns", "--keys", *_LOAD_OPTIONS),
    ),
    "daily": (
        _run_daily,
        ("--data-dir", *_FETCH_OPTIONS, *_STAGE_OPTIONS, "--stop-after"),
    ),
    "catch-up": (_catch_up, ("--data-dir", *_STAGE_OPTIONS)),
    "refresh": (_refresh, ("--data-dir",)),
    "validate": (_validate, ("--data-dir",)),
    "publish": (_publish, ("--data-dir", "--warehouse", "--every")),
    "replay": (_replay, ("--data-dir", "--warehouse")),
    "migrate": (_migrate, ("--data-dir", "--old-dir")),
    "query": (_query, ("name", "--archive", "--output")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="climalake", description="A daily weather lake on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8] (default: as spark-submit says)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(get_session(args.master), args)
    except ingest.FetchError as exc:
        log.error("%s", exc)
        exc.report.outcomes.where("fault IS NOT NULL").show()
        return 1
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0
