"""Ingest a source from raw files to silver, and orchestrate the daily run across all sources."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import Days, date_in_days, normalize_run_dates
from campaignlake.governance.audit import RETRY_POLICIES, RetryPolicy, RowCounts, JobRun
from campaignlake.governance.metrics import log_alert
from campaignlake.plans import bronze, gold, silver
from campaignlake.quality.checks import raise_rule_alerts
from campaignlake.session import run_concurrently
from campaignlake.sources.control import active_sources
from campaignlake.sources.landing import copy_files, land_lines
from campaignlake.storage.lakehouse import Lakehouse

MAX_CONCURRENT_SOURCES = 4


def ingest_source(
    lake: Lakehouse,
    source_name: str,
    days: Days,
    file_format: str | None = None,
    raw_data: DataFrame | str | None = None,
    policies: Mapping[str, RetryPolicy] = RETRY_POLICIES,
) -> None:
    """Copy a source's files to landing, load bronze, then merge into silver, auditing each step.

    ``raw_data`` is a folder with ``<source>/dt=<date>`` subfolders, or a DataFrame with one row per
    line. Omit it if the files are already in landing. ``file_format`` overrides the registered format.
    Multiple days are loaded in a single pass, with the same result as loading them sequentially.
    """
    feed, days = lake.config.feed(source_name), normalize_run_dates(days)
    feed = replace(feed, file_format=file_format or feed.file_format)
    run = JobRun(lake, "ingest_source", days, feed.name, policies=policies)
    if isinstance(raw_data, str):
        run.perform(
            "copy",
            lambda: copy_files(
                lake.spark, f"{raw_data}/{feed.name}", lake.landing(feed), days
            ),
        )
    elif raw_data is not None:
        source_lines_df = raw_data.filter(
            (F.col("source_name") == feed.name) & date_in_days(F.col("dt"), days)
        )
        run.perform("copy", lambda: land_lines(source_lines_df, lake.landing(feed)))
    _load_feed(run, feed, lambda: bronze.load_files(lake, feed, days))


def ingest_deliveries(run: JobRun, feed: Feed, deliveries_df: DataFrame) -> None:
    """Load records for the run dates into bronze and silver from a DataFrame instead of files."""
    records_df = bronze.stamp_deliveries(
        deliveries_df.filter(date_in_days(F.col("dt"), run.days)), feed
    )
    _load_feed(
        run, feed, lambda: bronze.load(run.lake, feed, records_df, days=run.days)
    )


def run_daily(
    lake: Lakehouse,
    days: Days,
    control_df: DataFrame,
    raw_data: DataFrame | str | None = None,
    policies: Mapping[str, RetryPolicy] = RETRY_POLICIES,
) -> None:
    """Ingest every active source, then refresh the marts only if all sources succeed.

    The marts are rebuilt for every event date affected by the loads, not just the run date. Their row
    count is audited under the last run date. Failures are logged as alerts and re-raised.
    """
    days = normalize_run_dates(days)

    def ingest_feed(feed: Feed) -> None:
        ingest_source(lake, feed.name, days, feed.file_format, raw_data, policies)

    def refresh_gold() -> RowCounts:
        return dict.fromkeys(days, 0) | {days[-1]: gold.refresh_stale_days(lake)}

    try:
        run_concurrently(
            lake.spark,
            ingest_feed,
            _get_active_feeds(lake, control_df, days),
            MAX_CONCURRENT_SOURCES,
        )
        JobRun(lake, "daily_run", days, policies=policies).perform("gold", refresh_gold)
    except Exception as error:
        log_alert(lake, "run_failed", f"{type(error).__name__}: {error}", days)
        raise


def _load_feed(run: JobRun, feed: Feed, load_bronze: Callable[[], RowCounts]) -> None:
    """Load bronze, applying quality rules to quarantine rows and raise alerts, then merge into silver with rule flags."""

    def load_bronze_and_alert() -> RowCounts:
        row_counts = load_bronze()
        raise_rule_alerts(run.lake, feed, run.days)
        return row_counts

    run.perform("bronze", load_bronze_and_alert)
    run.perform("silver", lambda: silver.merge_bronze(run.lake, feed, run.days))


def _get_active_feeds(
    lake: Lakehouse, control_df: DataFrame, days: list[date]
) -> list[Feed]:
    """Return the active feeds. If the control table conflicts with the registry, use the registry and log an alert."""
    feeds = []
    for name, formats in active_sources(control_df).items():
        feed = lake.config.feeds.get(name)
        if feed is None:
            log_alert(
                lake,
                "unknown_source",
                "the source is active but has no registered schema",
                days,
                name,
            )
            continue
        feed = replace(feed, file_format=feed.file_format or min(formats, default=None))
        if formats - {feed.file_format}:
            log_alert(
                lake,
                "format_mismatch",
                f"listed as {sorted(formats)}, read as {feed.file_format}",
                days,
                name,
            )
        feeds.append(feed)
    return feeds
