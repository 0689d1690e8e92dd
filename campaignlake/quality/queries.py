"""Entry points that run the data-quality checks on a folder of input tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.feeds import ADS, CRM, EMAIL, FEEDS, WEB, Feed, union_feed_reports
from campaignlake.governance.metrics import LoadCounts, log_run_metrics
from campaignlake.plans import bronze
from campaignlake.quality import catalog, checks, reports
from campaignlake.quality.rules import ForeignKey
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import Inputs
from campaignlake.sources.records import parse_lines
from campaignlake.storage.lakehouse import Lakehouse


def bad_records_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the lines that fail to parse against their feed's schema, with position and failure reason."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)

    def write_bad_records(feed: Feed) -> None:
        _, malformed_df = bronze.split_lines(
            parse_lines(inputs.lines(feed), feed), feed
        )
        bronze.append_idempotent(lake.bad_records(feed), malformed_df)

    run_concurrently(spark, write_bad_records, FEEDS)
    return union_feed_reports(lambda feed: lake.bad_records(feed).read()).select(
        "source_name",
        F.col("_ingest_date").alias("dt"),
        F.col("_source_file").alias("file_name"),
        F.col("_source_row").cast("int").alias("line_no"),
        "line",
        "reason",
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unexpected and missing fields in landed JSON relative to the registered schemas, per feed and day."""
    inputs = Inputs(spark, folder)
    json_feeds = [feed for feed in FEEDS if feed.file_format == "json"]
    return union_feed_reports(
        lambda feed: reports.detect_schema_drift(inputs.lines(feed), feed), json_feeds
    )


def quarantine_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write incomplete records to each feed's quarantine table, and return them with their missing fields."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)

    def quarantine_records(feed: Feed) -> None:
        bronze.quarantine(
            lake, feed, bronze.stamp_deliveries(inputs.deliveries(feed), feed)
        )

    run_concurrently(spark, quarantine_records, FEEDS)
    return union_feed_reports(
        lambda feed: (
            lake.quarantine(feed)
            .read()
            .select(
                F.col("_ingest_date").alias("dt"),
                F.col("_source_row").alias("arrival_no"),
                F.col("_missing_columns").alias("missing_columns"),
                F.col("_quarantine_reason").alias("reason"),
            )
        )
    )


def run_metrics_quarantine_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Log each feed's daily row counts and raise quarantine alerts. A feed with no data is logged with zeros."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)

    def count_daily_rows(feed: Feed) -> dict[date, LoadCounts]:
        records = bronze.stamp_deliveries(inputs.deliveries(feed), feed)
        return bronze.count_by_day(feed, bronze.validate_records(lake, feed, records))

    counts_by_feed = dict(
        zip(FEEDS, run_concurrently(spark, count_daily_rows, FEEDS), strict=True)
    )
    days = sorted(set().union(*counts_by_feed.values()))
    load_counts = [
        counts_by_feed[feed].get(day, LoadCounts(feed.name, day))
        for day in days
        for feed in FEEDS
    ]
    log_run_metrics(lake, "bronze", load_counts)
    return lake.run_metrics.read().drop("rows_malformed", "portion", "logged_at")


def dq_spend_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current ad reports, flagging those with spend outside the allowed range."""
    current_reports = Inputs(spark, folder).current(ADS).select(*ADS.key, "spend_usd")
    return catalog.SPEND_IN_RANGE.flag(current_reports, "out_of_range")


def dq_allowed_value_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Report lead stages and email event types outside the allowed values, so that new codes can be reviewed."""
    inputs = Inputs(spark, folder)
    rules = {CRM: catalog.STAGE_IS_KNOWN, EMAIL: catalog.EMAIL_TYPE_IS_KNOWN}

    def find_invalid_values(feed: Feed) -> DataFrame:
        flagged_df = rules[feed].flag(inputs.deliveries(feed), "not_allowed")
        return reports.summarise_flagged_values(
            flagged_df, "not_allowed", rules[feed].column
        )

    return union_feed_reports(find_invalid_values, rules)


def dq_campaign_reference_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Report campaign ids in current records that are missing from the dimension, with unattributed row counts."""
    inputs = Inputs(spark, folder)
    tables = {catalog.CAMPAIGN_TABLE: inputs.campaigns()}

    def find_orphan_keys(feed: Feed) -> DataFrame:
        rule = ForeignKey(
            feed.campaign_column, catalog.CAMPAIGN_TABLE, key="campaign_id"
        )
        return reports.summarise_flagged_values(
            rule.flag(inputs.current(feed), "orphan", tables), "orphan", rule.column
        )

    return (
        union_feed_reports(find_orphan_keys)
        .withColumnRenamed("bad_value", "campaign_id")
        .drop("column_name")
    )


def dq_mistagged_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report campaign links whose channel tag differs from the dimension, making web analytics and marts disagree."""
    inputs = Inputs(spark, folder)
    return reports.find_mistagged_links(inputs.current(WEB), inputs.campaigns())


def dq_web_freshness(
    spark: SparkSession,
    folder: str,
    first_check: datetime = datetime(2025, 2, 3, 1, tzinfo=UTC),
    last_check: datetime = datetime(2025, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Report the age of the latest landed web event at each hour, with an alert when it exceeds three hours."""
    deliveries = Inputs(spark, folder).deliveries(WEB)
    return reports.check_hourly_freshness(
        deliveries, catalog.WEB_IS_FRESH, first_check, last_check
    )


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's duplicate natural keys, distinguishing exact duplicates from conflicting versions."""
    inputs = Inputs(spark, folder)
    return union_feed_reports(
        lambda feed: reports.find_duplicate_keys(inputs.deliveries(feed), feed)
    )


def dq_rule_catalog_report(
    spark: SparkSession, folder: str, rules: catalog.Catalog = catalog.DEFAULT_CATALOG
) -> DataFrame:
    """Run a rule catalog against the raw feed deliveries, and return the stored violation count per rule."""
    inputs = Inputs(spark, folder)
    tables = {feed.name: inputs.deliveries(feed) for feed in FEEDS} | {
        catalog.CAMPAIGN_TABLE: inputs.campaigns()
    }
    return checks.run_catalog(Lakehouse.scratch(spark), tables, rules).read()
