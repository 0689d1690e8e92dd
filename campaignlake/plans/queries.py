"""Batch job entry points that load a folder of input tables into a new lakehouse in the shared checkpoint folder.

Each function returns the output its job wrote. To retain the tables, call the jobs with your own ``Lakehouse``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.config import Config
from campaignlake.enrichment import CAMPAIGN_DEFAULTS
from campaignlake.feeds import ADS, CRM, EMAIL, FEEDS, WEB, Feed, union_feed_reports
from campaignlake.functions.dates import Days
from campaignlake.functions.numbers import total
from campaignlake.governance.audit import RETRY_POLICIES, JobRun
from campaignlake.operators.changes import compare_by_key, diff_rows
from campaignlake.plans import (
    bronze,
    dimension,
    gold,
    ingest,
    load_reports,
    review,
    rollback,
    silver,
)
from campaignlake.session import run_concurrently
from campaignlake.sources.control import upsert_active_source
from campaignlake.sources.inputs import (
    CAMPAIGNS_SCHEMA,
    Inputs,
    resolve_load_days,
    collect_delivery_days,
)
from campaignlake.sources.landing import land_lines
from campaignlake.storage.lakehouse import Lakehouse

# Feed definition for push notification receipts, as it would appear in a configuration file.
PUSH_RECEIPTS = {
    "fields": {"receipt": "string", "shown": "boolean"},
    "required": ["receipt"],
    "key": ["receipt"],
}


def bronze_ingest_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Land the daily ad performance JSON files and load them into bronze."""
    return _load_bronze_from_lines(Inputs(spark, folder), ADS)


def bronze_ingest_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the web event JSON files and load them into bronze."""
    return _load_bronze_from_lines(Inputs(spark, folder), WEB)


def bronze_ingest_crm_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Land the lead stage change JSON files and load them into bronze."""
    return _load_bronze_from_lines(Inputs(spark, folder), CRM)


def bronze_ingest_email_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the email engagement CSV files and load them into bronze."""
    return _load_bronze_from_lines(Inputs(spark, folder), EMAIL)


def silver_merge_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ad reports into silver, overwriting earlier metrics when a day is restated."""
    return _load_silver_from_deliveries(Inputs(spark, folder), ADS)


def silver_merge_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the web events into silver by event id."""
    return _load_silver_from_deliveries(Inputs(spark, folder), WEB)


def silver_merge_crm_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stage changes into silver, preserving each lead's full history."""
    return _load_silver_from_deliveries(Inputs(spark, folder), CRM)


def silver_merge_email_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Merge email engagement into silver by engagement id."""
    return _load_silver_from_deliveries(Inputs(spark, folder), EMAIL)


def dim_campaign_scd1_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the campaign dimension, apply changes as SCD Type 1, and return each campaign with its merge outcome."""
    inputs = Inputs(spark, folder)
    lake = _create_lakehouse_with_campaigns(inputs)
    initial_df = lake.campaigns.read()
    dimension.merge_campaign_changes(lake, inputs.campaign_changes())
    diff_df = compare_by_key(
        initial_df, lake.campaigns.read(), ["campaign_id"], CAMPAIGNS_SCHEMA.names[1:]
    )
    return diff_df.select("campaign_id", "new.*", F.col("change").alias("outcome"))


def silver_version_diff(
    spark: SparkSession, folder: str, old_through: date = date(2025, 3, 23)
) -> DataFrame:
    """Return the silver ad report rows added or removed between the ``old_through`` load and the latest load."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    table = lake.silver(ADS)
    _merge_deliveries(inputs, lake, ADS, F.col("dt") <= old_through)
    old_version = table.version().version
    _merge_deliveries(inputs, lake, ADS, F.col("dt") > old_through)
    changed_days = table.changed_partitions(old_version)
    old_df = table.read(changed_days, old_version)
    new_df = table.read(changed_days)
    return diff_rows(old_df.select(*ADS.fields), new_df.select(*ADS.fields)).drop(
        "copies"
    )


def silver_merge_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys inserted, updated or redelivered unchanged in each daily merge."""
    inputs = Inputs(spark, folder)
    return union_feed_reports(
        lambda feed: load_reports.count_merge_changes(inputs.complete(feed), feed)
    )


def late_rows_affected_dates(spark: SparkSession, folder: str) -> DataFrame:
    """For each load, list the other dates whose marts are made stale by its late-arriving or corrected rows."""
    inputs = Inputs(spark, folder)
    return union_feed_reports(
        lambda feed: load_reports.find_affected_dates(inputs.complete(feed), feed)
    )


def silver_reenrich_after_dim_change(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the campaign changes, then re-enrich and return the affected silver web events."""
    inputs = Inputs(spark, folder)
    lake = _create_lakehouse_with_campaigns(inputs)
    _merge_deliveries(inputs, lake, WEB)
    dimension.merge_campaign_changes(lake, inputs.campaign_changes())
    return silver.reenrich(lake, WEB)


def source_ingest_job(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Ingest each feed's files through landing, bronze and silver, and return daily row counts by destination."""
    inputs = Inputs(spark, folder)
    lake = _create_lakehouse_with_campaigns(inputs)

    def ingest_feed(feed: Feed) -> None:
        if load_days := resolve_load_days(inputs.lines(feed), days):
            ingest.ingest_source(
                lake, feed.name, load_days, feed.file_format, inputs.lines()
            )

    run_concurrently(spark, ingest_feed, FEEDS)
    return union_feed_reports(lambda feed: load_reports.count_stored_rows(lake, feed))


def daily_master_run(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Run the daily pipeline, by default for every day that has files, and return the marts' control totals."""
    inputs = Inputs(spark, folder)
    lake = _create_lakehouse_with_campaigns(inputs)
    if load_days := resolve_load_days(inputs.lines(), days):
        ingest.run_daily(lake, load_days, inputs.control(), inputs.lines())
    return gold.compute_control_totals(lake)


def daily_load_rule_actions(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Load all days with the quality rules applied, and report each load's row counts, stored flags and alerts."""
    return load_reports.summarise_rule_outcomes(
        _create_lakehouse_with_all_loads(Inputs(spark, folder), config)
    )


def new_source_by_configuration(
    spark: SparkSession,
    folder: str,
    source_name: str = "push_notification_receipts",
    feed_config: Mapping = PUSH_RECEIPTS,
    file_format: str = "json",
) -> DataFrame:
    """Register and activate a source from configuration only, run the daily pipeline, and return its silver rows."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark, Config.of({"feeds": {source_name: feed_config}}))
    feed = lake.config.feed(source_name)
    if days := collect_delivery_days(inputs.lines(feed)):
        ingest.run_daily(
            lake,
            days,
            upsert_active_source(inputs.control(), source_name, file_format),
            inputs.lines(),
        )
    return (
        lake.silver(feed)
        .read()
        .select(*feed.fields, "_ingest_date", "_source_file", "_run_id")
    )


def bad_load_rollback(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    day: date = date(2025, 3, 19),
) -> DataFrame:
    """Load all data through to the marts, roll back the loads for ``day``, and return the affected silver rows."""
    lake = _create_lakehouse_with_all_loads(Inputs(spark, folder))
    gold.refresh_stale_days(lake)
    report = rollback.withdraw_load(lake, feeds, day).drop(
        "dt", "withdrawn_file", "restored_file", "logged_at"
    )
    return report.withColumnsRenamed(
        {"withdrawn_row": "withdrawn_arrival_no", "restored_row": "restored_arrival_no"}
    )


def weekly_review_from_silver(
    spark: SparkSession, folder: str, weeks: Days | None = None
) -> DataFrame:
    """Build silver, then use only those tables to publish the weekly spend-to-revenue review by channel type."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    run_concurrently(spark, lambda feed: _merge_deliveries(inputs, lake, feed), FEEDS)
    return review.publish_weekly_review(lake, weeks).read()


def gold_campaign_roi_daily(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Write spend, won revenue, ROAS, cost per acquisition and click-through rate. Defaults to all days."""
    inputs = Inputs(spark, folder)
    source_dfs = [inputs.enriched(ADS), inputs.current(CRM)]
    return gold.CAMPAIGN_ROI.store(Lakehouse.scratch(spark), source_dfs, days).read()


def gold_funnel_by_stage(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Write the number of distinct leads entering each funnel stage. Defaults to all days."""
    return gold.FUNNEL.store(
        Lakehouse.scratch(spark), [Inputs(spark, folder).complete(CRM)], days
    ).read()


def gold_channel_attribution(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Write visitors, sessions, goals and conversion rate per channel type. Defaults to all days."""
    events = Inputs(spark, folder).enriched(WEB)
    return gold.CHANNEL_PERFORMANCE.store(
        Lakehouse.scratch(spark), [events], days
    ).read()


def gold_email_engagement(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Write sends, engagement counts and rates per email campaign. Defaults to all days."""
    return gold.EMAIL_ENGAGEMENT.store(
        Lakehouse.scratch(spark), [Inputs(spark, folder).current(EMAIL)], days
    ).read()


def gold_marts_refresh(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Build silver, refresh all four marts from it, and return the daily totals. Defaults to all days."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    run_concurrently(spark, lambda feed: _merge_deliveries(inputs, lake, feed), FEEDS)
    stored_days = {day for feed in FEEDS for day in lake.silver(feed).partitions()}
    if days is not None or stored_days:
        gold.refresh_marts(lake, stored_days if days is None else days)

    def sum_mart_metric(mart: gold.MartDefinition, metric: str) -> Column:
        return total(F.when(F.col("mart") == mart.name, F.col(metric)))

    return (
        gold.compute_control_totals(lake)
        .groupBy("metric_date")
        .agg(
            sum_mart_metric(gold.CAMPAIGN_ROI, "row_count").alias("roi_rows"),
            sum_mart_metric(gold.CAMPAIGN_ROI, "total").alias("spend_usd"),
            sum_mart_metric(gold.FUNNEL, "row_count").alias("funnel_rows"),
            sum_mart_metric(gold.FUNNEL, "total").cast("long").alias("funnel_leads"),
            sum_mart_metric(gold.CHANNEL_PERFORMANCE, "row_count").alias(
                "channel_rows"
            ),
            sum_mart_metric(gold.CHANNEL_PERFORMANCE, "total")
            .cast("long")
            .alias("goal_completions"),
            sum_mart_metric(gold.EMAIL_ENGAGEMENT, "row_count").alias("email_rows"),
            sum_mart_metric(gold.EMAIL_ENGAGEMENT, "total").cast("long").alias("sends"),
        )
    )


def gold_late_restatement(
    spark: SparkSession, folder: str, old_through: date = date(2025, 3, 22)
) -> DataFrame:
    """Report how web events loaded after ``old_through`` restate the channel mart's metrics through that date."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    metric_aliases = {
        "visitors": "visitors",
        "sessions": "sessions",
        "goal_completions": "goals",
    }
    snapshots = []
    for load_filter in (F.col("dt") <= old_through, F.col("dt") > old_through):
        _merge_deliveries(inputs, lake, WEB, load_filter)
        gold.refresh_stale_days(lake, [gold.CHANNEL_PERFORMANCE])
        snapshots.append(
            gold.CHANNEL_PERFORMANCE.read(lake).filter(
                F.col("metric_date") <= old_through
            )
        )
    key_columns = ["metric_date", "channel_type"]
    restated_df = compare_by_key(*snapshots, key_columns, list(metric_aliases)).filter(
        F.col("change") != "unchanged"
    )
    comparison_columns = [
        F.coalesce(F.col(version)[metric], F.lit(0)).alias(f"{version}_{alias}")
        for metric, alias in metric_aliases.items()
        for version in ("old", "new")
    ]
    return restated_df.select(*key_columns, *comparison_columns)


def _create_lakehouse_with_campaigns(
    inputs: Inputs, config: Config | None = None
) -> Lakehouse:
    lake = Lakehouse.scratch(inputs.spark, config)
    dimension.load_campaigns(lake, inputs.campaigns())
    return lake


def _create_lakehouse_with_all_loads(
    inputs: Inputs, config: Config | None = None
) -> Lakehouse:
    lake = _create_lakehouse_with_campaigns(inputs, config)

    def ingest_feed(feed: Feed) -> None:
        deliveries = inputs.deliveries(feed)
        if days := collect_delivery_days(deliveries):
            ingest.ingest_deliveries(
                JobRun(lake, "ingest_source", days, feed.name, policies=RETRY_POLICIES),
                feed,
                deliveries,
            )

    run_concurrently(inputs.spark, ingest_feed, FEEDS)
    return lake


def _load_bronze_from_lines(inputs: Inputs, feed: Feed) -> DataFrame:
    lake = Lakehouse.scratch(inputs.spark)
    lines = inputs.lines(feed)
    if days := collect_delivery_days(lines):
        land_lines(lines, lake.landing(feed))
        bronze.load_files(lake, feed, days)
    return (
        lake.bronze(feed)
        .read()
        .select(*feed.fields, "_ingest_date", "_source_file", "_run_id")
    )


def _merge_deliveries(
    inputs: Inputs, lake: Lakehouse, feed: Feed, load_filter: Column | None = None
) -> None:
    deliveries = (
        inputs.deliveries(feed)
        if load_filter is None
        else inputs.deliveries(feed).filter(load_filter)
    )
    silver.merge_records(
        lake, feed, bronze.stamp_deliveries(deliveries, feed), inputs.campaigns()
    )


def _load_silver_from_deliveries(inputs: Inputs, feed: Feed) -> DataFrame:
    """Backfill the table from all earlier loads in one batch, then upsert the latest load as a daily run would."""
    lake = Lakehouse.scratch(inputs.spark)
    (latest_day,) = inputs.deliveries(feed).agg(F.max("dt")).first()
    _merge_deliveries(inputs, lake, feed, F.col("dt") < F.lit(latest_day))
    _merge_deliveries(inputs, lake, feed, F.col("dt") == F.lit(latest_day))
    return (
        lake.silver(feed)
        .read()
        .select(*feed.fields, "_ingest_date", *CAMPAIGN_DEFAULTS)
    )
