"""Transformations that build the four daily marts from silver records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import (
    CRM,
    EMAIL,
    EMAIL_EVENT_TYPES,
    FUNNEL_STAGES,
    WEB,
    is_goal,
    is_won,
    stage_order,
)
from campaignlake.functions.numbers import per_unit, total


def aggregate_won_revenue(leads: DataFrame) -> DataFrame:
    """Aggregate ``revenue_usd`` and ``deals_won`` by day and campaign, including rows with a null campaign."""
    return (
        leads.filter(is_won())
        .groupBy(CRM.event_date().alias("metric_date"), "campaign_id")
        .agg(
            total("deal_value_usd").alias("revenue_usd"),
            F.count("*").alias("deals_won"),
        )
    )


def campaign_roi(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """Compare ad spend with won revenue for each day, campaign and ad channel.

    A campaign's revenue is repeated for each of its channels and omitted on days without an ad
    report. See ``analytics.campaigns`` for reports that count it exactly once.
    """
    ad_reports_df = ads.select(
        F.col("report_date").alias("metric_date"),
        "campaign_id",
        "channel",
        "campaign_name",
        "channel_type",
        "spend_usd",
        *[
            F.col(name).cast("long")
            for name in ("impressions", "clicks", "conversions")
        ],
    )
    return (
        ad_reports_df.join(
            aggregate_won_revenue(leads), ["metric_date", "campaign_id"], "left"
        )
        .fillna({"revenue_usd": 0.0})
        .withColumns(
            {
                "roas": F.round(F.try_divide("revenue_usd", "spend_usd"), 3),
                "cpa_usd": F.round(per_unit("spend_usd", "conversions"), 2),
                "ctr": F.round(per_unit("clicks", "impressions"), 5),
            }
        )
    )


def funnel_by_stage(leads: DataFrame) -> DataFrame:
    """Count the distinct leads entering each funnel stage per day. Duplicate records do not affect the result."""
    return (
        leads.filter(F.col("stage").isin(*FUNNEL_STAGES))
        .groupBy(CRM.event_date().alias("metric_date"), "stage")
        .agg(
            stage_order().alias("stage_order"),
            F.count_distinct("lead_id").alias("lead_count"),
        )
    )


def channel_performance(web: DataFrame) -> DataFrame:
    """Compute visitors, sessions, goal completions and goals per session by day and campaign channel type."""
    traffic_df = web.groupBy(WEB.event_date().alias("metric_date"), "channel_type").agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_goal()).alias("goal_completions"),
    )
    return traffic_df.withColumn(
        "conversion_rate", F.round(per_unit("goal_completions", "sessions"), 5)
    )


def email_engagement(email: DataFrame) -> DataFrame:
    """Compute event counts and engagement rates by day and email campaign. Counts are null for absent event types."""
    count_exprs = [
        F.sum(F.when(F.col("event_type") == event_type, 1)).alias(event_type)
        for event_type in EMAIL_EVENT_TYPES
    ]
    rate_exprs = {
        "open_rate": per_unit("open", "send"),
        "click_through_rate": per_unit("click", "open"),
        "unsubscribe_rate": per_unit("unsubscribe", "send"),
    }
    event_counts_df = email.groupBy(
        EMAIL.event_date().alias("metric_date"), "email_campaign_id"
    ).agg(*count_exprs)
    return event_counts_df.withColumns(
        {name: F.round(rate, 5) for name, rate in rate_exprs.items()}
    )
