"""Command-line entry point for scheduled jobs: ``python -m campaignlake <command> --help``."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campaignlake.config import Config
from campaignlake.functions.dates import day_range, utc_midnight
from campaignlake.legacy import loads
from campaignlake.legacy.pull import HighWaterMark
from campaignlake.plans import (
    dimension,
    gold,
    ingest,
    maintenance,
    review,
    rollback,
    silver,
)
from campaignlake.quality import checks
from campaignlake.session import build_session
from campaignlake.sources import inputs
from campaignlake.sources.database import read_database_table
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.streaming import jobs

# Queries in REPORT_MODULES can also run against a lakehouse.
REPORT_MODULES = ("analytics.queries", "models.queries")
QUERY_MODULES = (
    *REPORT_MODULES,
    "plans.queries",
    "plans.drills",
    "quality.queries",
    "legacy.queries",
    "governance.queries",
    "streaming.queries",
)
STREAM_JOBS = {
    "web-events": jobs.deduplicate_web,
    "web-sessions": jobs.build_sessions,
    "lead-validation": lambda lake: jobs.validate_leads(lake, lake.campaigns.read()),
    "lead-stages": jobs.track_lead_stages,
    "email-counts": jobs.count_email_hourly,
    "clicks-to-goals": jobs.match_clicks_to_goals,
}

_TABLE_HELP = "Parquet, or JSON lines or CSV if the path ends in .json or .csv"


def discover_queries(
    module_names: Sequence[str] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of the given modules by name. Each reads a folder of input tables."""
    modules = [import_module(f"campaignlake.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    if "config" in args:
        config = Config.load(args.config) if args.config else Config()
        args.run(Lakehouse(spark, args.lake, config), args)
    else:
        args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="campaignlake")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_lake: bool = True, needs_date: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the lakehouse"
            )
            subparser.add_argument(
                "--config",
                help="JSON or YAML file of further feeds, rules and the alert threshold",
            )
        if needs_date:
            subparser.add_argument(
                "--date",
                required=True,
                type=date.fromisoformat,
                help="run date, as yyyy-MM-dd",
            )
            subparser.add_argument(
                "--through", type=date.fromisoformat, help="last date of a range"
            )
        return subparser

    add_command("load-campaigns", _load_campaigns).add_argument(
        "path", help=_TABLE_HELP
    )
    add_command("edit-campaigns", _edit_campaigns).add_argument(
        "path", help=_TABLE_HELP
    )
    ingest_cmd = add_command("ingest", _ingest, needs_date=True)
    daily_cmd = add_command("daily", _daily, needs_date=True)
    ingest_cmd.add_argument("source")
    ingest_cmd.add_argument(
        "--format", choices=("json", "csv"), help="by default the registered one"
    )
    daily_cmd.add_argument("--control", required=True, help=_TABLE_HELP)
    for batch_cmd in (ingest_cmd, daily_cmd):
        batch_cmd.add_argument(
            "--raw",
            help="first copy the files from <raw>/<source>/dt=<date> to landing",
        )
    add_command("gold", _gold, needs_date=True)
    add_command("review", _review, needs_date=True)
    add_command("check", _check, needs_date=True)
    add_command("withdraw", _withdraw, needs_date=True).add_argument(
        "sources", nargs="+"
    )
    add_command("arrivals", _arrivals).add_argument("source")
    add_command("stream", _stream).add_argument("job", choices=STREAM_JOBS)
    copy_cmd = add_command("legacy-copy", _legacy_copy, needs_date=True)
    load_cmd = add_command("legacy-load", _legacy_load)
    load_cmd.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first set the mark to this day; needed once",
    )
    for legacy_cmd in (copy_cmd, load_cmd):
        legacy_cmd.add_argument(
            "table",
            help=f"a database table with --connection; else a path: {_TABLE_HELP}",
        )
        legacy_cmd.add_argument(
            "--connection",
            help="JSON file of JDBC options, such as url, user and password",
        )
    add_command("maintain", _maintain)
    query_cmd = add_command("query", _query, needs_lake=False)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    input_group = query_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--inputs", help="folder of <table>.parquet inputs")
    input_group.add_argument(
        "--lake", help="lakehouse whose silver tables an analytics or model query reads"
    )
    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement")
    for output_cmd in (query_cmd, sql_cmd):
        output_cmd.add_argument(
            "--output",
            help="new folder for the result as Parquet; else the first rows are shown",
        )
    return parser


def _load_campaigns(lake: Lakehouse, args: Namespace) -> None:
    """Run a full load of the campaign dimension."""
    dimension.load_campaigns(lake, _read(lake, args.path, inputs.CAMPAIGNS_SCHEMA))


def _edit_campaigns(lake: Lakehouse, args: Namespace) -> None:
    """Merge campaign edits, then refresh the affected silver records and marts."""
    dimension.merge_campaign_changes(
        lake, _read(lake, args.path, inputs.CAMPAIGN_CHANGES_SCHEMA)
    )
    for feed in lake.config.feeds.values():
        if feed.campaign_column:
            silver.reenrich(lake, feed)
    gold.refresh_stale_days(lake)


def _ingest(lake: Lakehouse, args: Namespace) -> None:
    """Ingest one source's landed files into bronze and silver."""
    ingest.ingest_source(lake, args.source, _get_run_dates(args), args.format, args.raw)


def _daily(lake: Lakehouse, args: Namespace) -> None:
    """Ingest the sources that the control table marks as active, then update the marts."""
    ingest.run_daily(
        lake,
        _get_run_dates(args),
        _read(lake, args.control, inputs.CONTROL_SCHEMA),
        args.raw,
    )


def _gold(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the marts for the given event dates."""
    gold.refresh_marts(lake, _get_run_dates(args))


def _review(lake: Lakehouse, args: Namespace) -> None:
    """Publish the weekly review for the weeks containing the given dates."""
    review.publish_weekly_review(lake, _get_run_dates(args))


def _check(lake: Lakehouse, args: Namespace) -> None:
    """Show violations per data-quality rule for the records loaded on the given dates."""
    report_df = checks.check_loads(lake, _get_run_dates(args)).read()
    report_df.orderBy("source_name", "rule").show(
        sum(map(len, lake.config.rules.values())), truncate=False
    )


def _withdraw(lake: Lakehouse, args: Namespace) -> None:
    """Roll back faulty loads from bronze, silver and the marts, and show row counts per action."""
    for run_date in _get_run_dates(args):
        report_df = rollback.withdraw_load(
            lake, list(map(lake.config.feed, args.sources)), run_date
        )
        report_df.groupBy("source_name", "dt", "action").count().show(truncate=False)


def _arrivals(lake: Lakehouse, args: Namespace) -> None:
    """Incrementally ingest one source's files that have landed since the last run."""
    jobs.ingest_files(lake, lake.config.feed(args.source))


def _stream(lake: Lakehouse, args: Namespace) -> None:
    """Run a streaming job over the data available in its feeds' inboxes."""
    STREAM_JOBS[args.job](lake)


def _legacy_copy(lake: Lakehouse, args: Namespace) -> None:
    """Copy legacy CRM changes for the given dates into bronze and merge them with the CRM feed."""
    loads.copy_to_bronze(lake, _read_legacy_source(lake, args), _get_run_dates(args))
    loads.merge_crm_sources(lake, _get_run_dates(args))


def _legacy_load(lake: Lakehouse, args: Namespace) -> None:
    """Load legacy CRM changes since the high-water mark into the stage history."""
    if args.since:
        HighWaterMark(lake, loads.WAREHOUSE_JOB).set(utc_midnight(args.since))
    loads.load_warehouse(lake, _read_legacy_source(lake, args), lake.campaigns.read())


def _maintain(lake: Lakehouse, _: Namespace) -> None:
    """Check key constraints, compact tables, expire old versions, export history and print reclaimable folders."""
    now = datetime.now(UTC)
    checks.check_constraints(lake, now.date())
    tables = lake.stored_tables()
    maintenance.run_maintenance(lake, tables, now)
    for table in tables:
        for folder in maintenance.find_reclaimable_folders(table):
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables, or a report over a lakehouse."""
    if args.lake and args.name not in discover_queries(REPORT_MODULES):
        raise SystemExit(f"{args.name} runs over input tables only; give it --inputs")
    _write_or_show(discover_queries()[args.name](spark, args.inputs or args.lake), args)


def _sql(lake: Lakehouse, args: Namespace) -> None:
    """Run SQL over the stored tables, which are named <layer>_<table>, and over table_history."""
    lake.create_views()
    _write_or_show(lake.spark.sql(args.statement), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _get_run_dates(args: Namespace) -> list[date]:
    return day_range(args.date, args.through or args.date)


def _read_legacy_source(lake: Lakehouse, args: Namespace) -> DataFrame:
    if not args.connection:
        return _read(lake, args.table, inputs.LEGACY_CRM_SCHEMA)
    jdbc_options = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    return read_database_table(
        lake.spark, jdbc_options, args.table, inputs.LEGACY_CRM_SCHEMA, "row_id"
    )


def _read(lake: Lakehouse, path: str, schema: StructType) -> DataFrame:
    suffix = path.rpartition(".")[2]
    file_format = suffix if suffix in ("json", "csv") else "parquet"
    return lake.spark.read.load(
        path, file_format, schema, header=True, mode="FAILFAST", timeZone="UTC"
    )
