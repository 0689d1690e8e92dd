"""Entry points for running analytics reports against a lakehouse or a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campaignlake.analytics import attribution, campaigns, email, leads, sketches, web
from campaignlake.feeds import ADS, CRM, EMAIL, WEB, union_feed_reports
from campaignlake.sources.stored import open_record_source
from campaignlake.storage.lakehouse import Lakehouse


def channel_performance_with_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily sessions, goals, ad spend, cost per session and cost per goal by channel type."""
    source = open_record_source(spark, folder)
    return campaigns.compute_channel_costs(source.enriched(WEB), source.enriched(ADS))


def campaign_roi_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly return on ad spend and cost per acquisition by campaign, counting won revenue exactly once."""
    source = open_record_source(spark, folder)
    return campaigns.compute_weekly_roi(source.current(ADS), source.current(CRM))


def campaign_revenue_by_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each campaign's daily won revenue to its ad channels by spend share."""
    source = open_record_source(spark, folder)
    return campaigns.allocate_revenue_by_spend_share(
        source.current(ADS), source.current(CRM)
    )


def campaign_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's cumulative spend with its budget and schedule."""
    source = open_record_source(spark, folder)
    return campaigns.compute_budget_pacing(source.current(ADS), source.campaigns())


def platform_vs_site_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare platform-reported conversions with on-site goal completions by week and campaign."""
    source = open_record_source(spark, folder)
    return campaigns.compare_platform_and_site_conversions(
        source.current(ADS), source.current(WEB)
    )


def campaign_full_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per campaign with funnel metrics from all four feeds."""
    source = open_record_source(spark, folder)
    return campaigns.build_full_funnel(
        *map(source.current, (ADS, WEB, CRM, EMAIL)), source.campaigns()
    )


def ad_spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily spend outliers against a trailing baseline for each campaign and channel."""
    return campaigns.detect_spend_anomalies(
        open_record_source(spark, folder).current(ADS)
    )


def spend_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a response curve of clicks against spend for each campaign and channel."""
    return campaigns.fit_response_curves(open_record_source(spark, folder).current(ADS))


def funnel_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily conversion rates relative to the previous and first funnel stages, including empty stages."""
    return leads.compute_daily_conversion_rates(
        open_record_source(spark, folder).complete(CRM)
    )


def lead_cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the leads in each weekly cohort that reached each funnel stage."""
    return leads.build_cohort_funnel(open_record_source(spark, folder).complete(CRM))


def lead_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Report duration statistics for each lead stage transition."""
    return leads.compute_stage_durations(
        open_record_source(spark, folder).complete(CRM)
    )


def open_deals_weekly_snapshot(
    spark: SparkSession,
    folder: str,
    first_snapshot: date = date(2025, 2, 10),
    num_snapshots: int = 9,
) -> DataFrame:
    """Report open lead counts and deal value at the start of each week, by stage and region."""
    return leads.snapshot_open_deals(
        open_record_source(spark, folder).current(CRM), first_snapshot, num_snapshots
    )


def web_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize web events by inactivity gap and fill in missing session IDs."""
    return web.sessionize(open_record_source(spark, folder).current(WEB))


def top_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten landing pages by session count for each channel type."""
    source = open_record_source(spark, folder)
    return web.get_top_landing_pages(source.current(WEB), source.campaigns())


def visitor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly visitor retention by acquisition week and channel type."""
    source = open_record_source(spark, folder)
    return web.build_retention_cohorts(source.current(WEB), source.campaigns())


def visitor_identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Map each visitor ID to a person ID so that cookie resets do not inflate visitor counts."""
    return web.resolve_visitor_identities(
        open_record_source(spark, folder).current(WEB)
    )


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each web goal to its visitor's last paid touchpoint within a one-week lookback."""
    return attribution.attribute_last_touch(
        open_record_source(spark, folder).enriched(WEB)
    )


def linear_multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute goals to campaigns, splitting credit equally among the visitor's touchpoints within a one-week lookback."""
    return attribution.attribute_linear(open_record_source(spark, folder).current(WEB))


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to channel types in proportion to their Markov chain removal effects."""
    return attribution.attribute_markov(open_record_source(spark, folder).enriched(WEB))


def email_send_cohort_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report email open and click rates by campaign and first send date, counting each recipient once."""
    return email.compute_send_cohort_rates(
        open_record_source(spark, folder).current(EMAIL)
    )


def email_sends_after_unsubscribe(spark: SparkSession, folder: str) -> DataFrame:
    """Return emails sent to recipients who had already unsubscribed."""
    return email.find_sends_after_unsubscribe(
        open_record_source(spark, folder).current(EMAIL)
    )


def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct visitors per channel type from stored daily sketches."""
    reach_table = Lakehouse.scratch(spark).table(
        "gold.daily_reach", sort_by="metric_date"
    )
    reach_table.replace(
        sketches.daily_reach(open_record_source(spark, folder).enriched(WEB))
    )
    return sketches.estimate_reach_by_period(reach_table.read())


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of channel types."""
    return sketches.estimate_audience_overlap(
        open_record_source(spark, folder).enriched(WEB)
    )


def approx_arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival lag percentiles by feed and day to help set freshness thresholds and restatement windows."""
    source = open_record_source(spark, folder)
    return union_feed_reports(
        lambda feed: sketches.estimate_arrival_lag_quantiles(
            source.deliveries(feed), feed
        ),
        (WEB, CRM, EMAIL),
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent visitors, campaigns and pages in raw web traffic to help detect bots, shared IDs and skew."""
    raw_events = open_record_source(spark, folder).deliveries(WEB)
    return sketches.find_heavy_hitters(
        raw_events, ["visitor_id", "utm_campaign_id", "page_url"]
    )
