"""Command-line interface. Run ``python -m tenantry <command>``, or pass the same arguments via spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenantry.jobs import (
    change_merge,
    company_daily,
    deployment,
    extract,
    legacy,
    overrides,
    snapshot_load,
    upkeep,
)
from tenantry.jobs.compaction import TARGET_FILE_BYTES
from tenantry.jobs.tallies import tallies_for
from tenantry.jobs.views import Views
from tenantry.plans.layers import CompanyLayers
from tenantry.queries import catalog
from tenantry.session import build_session
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.archive import Archive
from tenantry.sources.database import JdbcSource
from tenantry.sources.landing import UploadSource
from tenantry.sources.schemas import CORE_TABLES, DAILY_FEEDS, LOGIN_APP, change_table
from tenantry.sources.warehouse import Warehouse, open_source
from tenantry.streaming import ingest, signup_counts
from tenantry.streaming.pacing import TriggerConfig

_FEEDS_BY_NAME = {feed.name: feed for feed in DAILY_FEEDS}
_CORE_TABLE_NAMES = [table.name for table in CORE_TABLES]
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Report-specific options, keyed by the report function's parameter name.
_REPORT_OPTIONS = {
    **dict.fromkeys(
        ("snapshot_date", "published_date", "report_date", "as_of"), _DATE_OPTION
    ),
    **dict.fromkeys(("week", "first_day", "last_day", "last_dt"), _DATE_OPTION),
    **dict.fromkeys(("export_file", "out_dir", "warehouse_dir"), {}),
    "ledger_files": {"nargs": "+"},
    "feeds": {"nargs": "+", "choices": _FEEDS_BY_NAME},
    **dict.fromkeys(("year", "grace_days"), {"type": int}),
}


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a report from an archive or a warehouse."""
    report_fn = catalog()[args.name]
    report_params = inspect.signature(report_fn).parameters
    options = {
        name: getattr(args, name)
        for name in _REPORT_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported := sorted(options.keys() - report_params.keys()):
        raise SystemExit(
            f"The report {args.name} does not take {', '.join(map(_to_cli_flag, unsupported))}"
        )
    if "settings" in report_params:
        options["settings"] = _load_dated_settings(args)
    _save_or_show(report_fn(spark, args.data, **options), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the views, using the deployed views if they exist and no settings file is given."""
    if not args.settings and Warehouse(spark, args.data).view_definitions.read():
        views = deployment.Deployment(spark, args.data, args.run_date)
    else:
        views = Views(open_source(spark, args.data), _load_dated_settings(args))
    _save_or_show(views.sql(args.statement), args)


def deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deploy the views, SQL functions and settings to the warehouse for use in later sessions."""
    print(
        *deployment.deploy(Warehouse(spark, args.data), _load_dated_settings(args)),
        sep="\n",
    )


def trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up a company's trips in a date range."""
    _save_or_show(
        open_source(spark, args.data).company_trips(
            args.company_seq, args.first_day, args.last_day
        ),
        args,
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a snapshot feed for one upload date, or backfill a date range."""
    warehouse = Warehouse(spark, args.data)
    upload_source = _get_upload_source(warehouse, args)
    print(
        snapshot_load.load_snapshots(
            warehouse, upload_source, _FEEDS_BY_NAME[args.feed], args.dt, args.through
        ).entry
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the change feeds for one upload date or a date range."""
    warehouse = Warehouse(spark, args.data)
    tables = args.tables and [change_table(name) for name in args.tables]
    print(
        *change_merge.merge_changes(
            warehouse,
            _get_upload_source(warehouse, args),
            args.dt,
            args.through,
            tables,
        ),
        sep="\n",
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the trip aggregates, monthly usage and company rollups to reflect merged changes."""
    print(
        *upkeep.refresh_derived(
            Warehouse(spark, args.data), _load_settings(args), args.buckets
        ),
        sep="\n",
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact partitions that have too many files for their size."""
    warehouse = Warehouse(spark, args.data)
    _save_or_show(
        upkeep.compact_tables(
            warehouse, args.tables, args.target_mib * 2**20, args.everything
        ),
        args,
    )


def extract_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract operational tables from the database into the landing zone."""
    database = JdbcSource.from_toml(spark, args.database)
    landing = Warehouse(spark, args.data).landing
    if args.full:
        extract.extract_full(database, landing, args.tables, args.dt, args.year)
    else:
        extract.extract_changes(
            database, landing, args.tables, args.dt, args.first_day, args.last_day
        )


def load_legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a yearly snapshot or detail file that predates the daily feeds."""
    job = legacy.load_legacy_year if args.kind == "year" else legacy.load_legacy_detail
    job(Warehouse(spark, args.data), args.file)


def sync_overrides(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the override table with the manually maintained account rulings and list the rejected rows."""
    warehouse = Warehouse(spark, args.data)
    sync_result = overrides.sync_overrides(
        warehouse, warehouse.side_table("account_rulings")
    )
    sync_result.actions.groupBy("action").count().show()
    _save_or_show(sync_result.rejected, args)


def store_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each company's state and running totals for one day."""
    warehouse = Warehouse(spark, args.data)
    company_daily.store_company_day(
        warehouse, CompanyLayers(warehouse, _load_settings(args)), args.day
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the running trip totals for the given days and show what changed."""
    warehouse = Warehouse(spark, args.data)
    layers = CompanyLayers(warehouse, _load_settings(args))
    trip_aggregates = tallies_for(warehouse, layers, args.days)
    _save_or_show(
        company_daily.restate_trip_totals(
            warehouse, layers.companies(), trip_aggregates, args.days
        ),
        args,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from the landing zone, either continuously or until the backlog is processed."""
    warehouse = Warehouse(spark, args.data)
    trigger_config = TriggerConfig(args.every, args.files_per_batch)
    if args.what in _FEEDS_BY_NAME:
        query = ingest.ingest_snapshots(
            warehouse, warehouse.landing, _FEEDS_BY_NAME[args.what], trigger_config
        )
    elif args.what == "changes":
        query = ingest.ingest_changes(
            warehouse,
            warehouse.landing,
            list(map(change_table, args.tables)),
            trigger_config,
        )
    else:
        query = signup_counts.start_weekly_signup_stream(
            warehouse, warehouse.landing, trigger_config, args.state_partitions
        )
    query.awaitTermination()


def recent_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the last seven days of the run log, newest first."""
    _save_or_show(
        Warehouse(spark, args.data).run_log.recent(
            args.as_of or _load_dated_settings(args).run_date
        ),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        report_docs = {
            name: inspect.getdoc(report_fn) for name, report_fn in catalog().items()
        }
        for name, description in (
            Views.descriptions() if args.views else report_docs
        ).items():
            print(f"{name}: {description.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tenantry").setLevel(logging.INFO)
    args.run(build_session(args.local), args)


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    return settings.on_day(args.run_date) if args.run_date else settings


def _load_dated_settings(args: argparse.Namespace) -> Settings:
    """Load settings for a date-dependent command, requiring an explicit run date.

    Snapshots for that date are required unless the settings file disables ``require_snapshots``, because a
    scheduler would not detect a warning.
    """
    file_config = (
        tomllib.loads(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else {}
    )
    if not args.run_date and not {"run_date", "report_date"} <= file_config.keys():
        raise SystemExit("Give --run-date, or --settings with run_date and report_date")
    return _load_settings(args).using(
        require_snapshots=file_config.get("require_snapshots", True)
    )


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _get_upload_source(warehouse: Warehouse, args: argparse.Namespace) -> UploadSource:
    return Archive(warehouse.spark, args.archive) if args.archive else warehouse.landing


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenantry", description="Account-lifecycle analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports, or the views.").add_argument(
        "--views", action="store_true"
    )

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data",
            required=True,
            help="the warehouse folder; for reports also an archive",
        )
        subparser.add_argument("--settings", type=Path, metavar="TOML")
        subparser.add_argument(
            "--run-date",
            help="today; weekly reports cover the last week that has ended",
            **_DATE_OPTION,
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return subparser.add_argument

    add_report_arg = add_command("report", report)
    add_sql_arg = add_command("sql", sql)
    add_report_arg("name", choices=catalog(), metavar="NAME")
    for parameter, arg_spec in _REPORT_OPTIONS.items():
        add_report_arg(_to_cli_flag(parameter), **arg_spec)
    add_sql_arg("statement")
    add_restate_arg = add_command("restate", restate)
    add_log_arg = add_command("recent-loads", recent_loads)
    add_restate_arg("days", nargs="+", **_DATE_OPTION)
    add_log_arg("--as-of", **_DATE_OPTION)
    add_trips_arg = add_command("trips", trips)
    add_compact_arg = add_command("compact", compact)
    add_trips_arg("company_seq", type=int)
    add_trips_arg("--first-day", required=True, **_DATE_OPTION)
    add_trips_arg("--last-day", required=True, **_DATE_OPTION)
    add_compact_arg("--tables", nargs="+", default=[LOGIN_APP.name])
    add_compact_arg(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size that files should have",
    )
    add_compact_arg(
        "--everything",
        action="store_true",
        help="also rewrite partitions that are compact",
    )
    add_sync_arg = add_command("sync-overrides", sync_overrides)
    for add_arg in (
        add_report_arg,
        add_sql_arg,
        add_restate_arg,
        add_log_arg,
        add_trips_arg,
        add_compact_arg,
        add_sync_arg,
    ):
        add_arg(
            "--save",
            metavar="FOLDER",
            help="write all rows as Parquet instead of showing the first",
        )
        add_arg("--rows", type=int, default=50, help="how many rows to show")

    add_load_arg = add_command("load", load)
    add_merge_arg = add_command("merge", merge)
    add_load_arg("feed", choices=_FEEDS_BY_NAME)
    add_merge_arg(
        "--tables",
        nargs="+",
        help="by default the core tables, and history tables that have landed",
    )
    for add_arg in (add_load_arg, add_merge_arg):
        add_arg("--dt", required=True, **_DATE_OPTION)
        add_arg("--through", help="the last upload day of a range", **_DATE_OPTION)
        add_arg(
            "--archive",
            metavar="FOLDER",
            help="replay an archive instead of reading the landing zone",
        )

    add_arg = add_command("extract", extract_tables)
    add_arg(
        "--database",
        required=True,
        metavar="TOML",
        help="the JDBC url, options and name mappings",
    )
    add_arg("--tables", nargs="+", default=_CORE_TABLE_NAMES)
    add_arg("--dt", required=True, **_DATE_OPTION)
    add_arg("--first-day", **_DATE_OPTION)
    add_arg("--last-day", **_DATE_OPTION)
    add_arg(
        "--full", action="store_true", help="whole tables instead of a period's changes"
    )
    add_arg("--year", type=int, help="with --full, only the trips of this year")

    add_arg = add_command("load-legacy", load_legacy)
    add_arg("kind", choices=("year", "detail"))
    add_arg("file")

    add_arg = add_command("stream", stream)
    add_arg("what", choices=(*_FEEDS_BY_NAME, "changes", "signup-counts"))
    add_arg("--tables", nargs="+", default=_CORE_TABLE_NAMES)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '10 minutes'",
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--state-partitions",
        type=int,
        help="for the first run of signup-counts; by default one per shuffle task",
    )

    add_command("refresh", refresh)(
        "--buckets", type=int, help="of each rollup; by default as many as before"
    )
    add_command("deploy", deploy)
    add_command("store-day", store_day)("day", **_DATE_OPTION)
    return parser
