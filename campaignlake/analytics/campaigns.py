"""Campaign spend, revenue and performance reports.

Each feed is aggregated to the report's grain before joining, which avoids skew from high-volume
campaigns and keeps join fan-out from inflating metrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.enrichment import CAMPAIGN_DEFAULTS, enrich_with_campaign
from campaignlake.feeds import CRM, WEB, is_goal, is_won
from campaignlake.functions.dates import parse_date, week_start
from campaignlake.functions.numbers import per_unit, total
from campaignlake.operators.joins import stack
from campaignlake.plans.marts import aggregate_won_revenue
from campaignlake.quality.catalog import SPEND_IN_RANGE

HALF_A_CENT = 0.005


def compute_channel_costs(web: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute cost per session and per goal by day and channel type. Both inputs require ``channel_type``."""
    traffic = web.groupBy(WEB.event_date().alias("metric_date"), "channel_type").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_goal()).alias("goal_completions"),
    )
    spend = ads.select(
        F.col("report_date").alias("metric_date"), "channel_type", "spend_usd"
    )
    return _sum_by_key([traffic, spend], "metric_date", "channel_type").withColumns(
        {
            "cost_per_session": F.try_divide("spend_usd", "sessions"),
            "cost_per_goal": F.try_divide("spend_usd", "goal_completions"),
        }
    )


def compute_weekly_roi(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute return on ad spend and cost per acquisition by week and campaign, counting each won deal once."""
    spend = ads.select(
        week_start("report_date").alias("week_start"),
        "campaign_id",
        "spend_usd",
        "conversions",
    )
    won_deals = leads.filter(is_won()).select(
        week_start(CRM.event_date()).alias("week_start"),
        "campaign_id",
        F.col("deal_value_usd").alias("revenue_usd"),
        F.lit(1).alias("deals_won"),
    )
    return _sum_by_key([spend, won_deals], "week_start", "campaign_id").withColumns(
        {
            "roas": F.when(
                F.col("spend_usd") >= HALF_A_CENT,
                F.try_divide("revenue_usd", "spend_usd"),
            ),
            "cpa_usd": per_unit("spend_usd", "conversions"),
        }
    )


def allocate_revenue_by_spend_share(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """Allocate daily campaign revenue to channels by spend share, or to a null channel on days with no spend."""
    join_keys = ["metric_date", "campaign_id"]
    revenue = aggregate_won_revenue(leads).filter(F.col("campaign_id").isNotNull())
    ads_with_spend = ads.filter(F.col("spend_usd") > 0).withColumnRenamed(
        "report_date", "metric_date"
    )
    spend_share = F.coalesce(
        F.col("spend_usd") / F.sum("spend_usd").over(Window.partitionBy(*join_keys)),
        F.lit(1.0),
    )
    return (
        revenue.join(
            ads_with_spend.select(*join_keys, "channel", "spend_usd"), join_keys, "left"
        )
        .withColumn("spend_share", spend_share)
        .withColumn("revenue_usd", F.col("revenue_usd") * F.col("spend_share"))
        .fillna({"spend_usd": 0.0})
        .select(*join_keys, "channel", "spend_usd", "spend_share", "revenue_usd")
    )


def compute_budget_pacing(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each known campaign's cumulative spend, summed in whole cents, with its budget and schedule."""
    daily_spend = ads.groupBy("campaign_id", "report_date").agg(
        total(_to_decimal_amount("spend_usd")).alias("spend")
    )
    cumulative_spend = daily_spend.withColumn(
        "so_far",
        F.sum("spend").over(Window.partitionBy("campaign_id").orderBy("report_date")),
    )
    start = parse_date(F.col("start_date"))
    end = parse_date(F.col("end_date"))
    duration_days = F.when(end >= start, F.datediff(end, start) + 1)
    budgets = campaigns.select(
        "campaign_id", "budget_usd", start.alias("start"), duration_days.alias("days")
    )
    spend_to_date = F.col("so_far")
    budget = F.col("budget_usd")
    scheduled_days = F.col("days")
    day_number = F.when(
        scheduled_days.isNotNull(), F.datediff("report_date", "start") + 1
    )
    return cumulative_spend.join(budgets, "campaign_id").select(
        "campaign_id",
        "report_date",
        F.col("spend").cast("double").alias("spend_usd"),
        spend_to_date.cast("double").alias("spend_to_date"),
        F.when(budget > 0, F.try_divide(spend_to_date.cast("double"), budget)).alias(
            "budget_used"
        ),
        (spend_to_date > _to_decimal_amount("budget_usd")).alias("over_budget"),
        (
            F.least(F.greatest(day_number, F.lit(0)), scheduled_days) / scheduled_days
        ).alias("schedule_used"),
        (~day_number.between(1, scheduled_days)).alias("outside_schedule"),
    )


def compare_platform_and_site_conversions(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Compare platform-reported conversions with on-site goal completions by week and campaign."""
    platform_conversions = ads.groupBy(
        week_start("report_date").alias("week_start"), "campaign_id"
    ).agg(total("conversions").alias("platform_conversions"))
    site_conversions = (
        web.filter(is_goal())
        .groupBy(
            week_start(WEB.event_date()).alias("week_start"),
            F.col("utm_campaign_id").alias("campaign_id"),
        )
        .agg(
            F.count("*").alias("site_goals"),
            F.count_distinct("visitor_id").alias("site_converters"),
        )
    )
    return (
        platform_conversions.join(
            site_conversions, ["week_start", "campaign_id"], "left"
        )
        .fillna(0, ["site_goals", "site_converters"])
        .withColumn("excess", F.col("platform_conversions") - F.col("site_goals"))
        .withColumn("inflation", F.try_divide("platform_conversions", "site_goals"))
    )


def build_full_funnel(
    ads: DataFrame,
    web: DataFrame,
    leads: DataFrame,
    email: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Return one row per campaign with ad spend, web traffic, email clicks, leads and won revenue."""
    funnel_inputs = [
        campaigns.select("campaign_id"),
        ads.select("campaign_id", "spend_usd", F.col("clicks").alias("ad_clicks")),
        web.groupBy(F.col("utm_campaign_id").alias("campaign_id")).agg(
            F.count_distinct("visitor_id").alias("visitors"),
            F.count_if(is_goal()).alias("goal_completions"),
        ),
        email.select(
            F.col("linked_ad_campaign_id").alias("campaign_id"),
            (F.col("event_type") == "click").cast("int").alias("email_clicks"),
        ),
        leads.groupBy("campaign_id").agg(
            F.count_distinct("lead_id").alias("leads"),
            F.count_if(is_won()).alias("deals_won"),
            F.sum(F.when(is_won(), F.col("deal_value_usd"))).alias("revenue_usd"),
        ),
    ]
    metrics = _sum_by_key(funnel_inputs, "campaign_id").filter(
        F.col("campaign_id").isNotNull()
    )
    return enrich_with_campaign(metrics, campaigns, "campaign_id").select(
        "campaign_id", *CAMPAIGN_DEFAULTS, *metrics.columns[1:]
    )


def detect_spend_anomalies(
    ads: DataFrame, baseline_days: int = 14, min_days: int = 7, z_threshold: float = 3.0
) -> DataFrame:
    """Return daily spend rows whose absolute z-score against a trailing baseline exceeds ``z_threshold``.

    There is one row per campaign, channel and day, so the date range bounds each window partition.
    """
    series_window = Window.partitionBy("campaign_id", "channel").orderBy(
        F.unix_date("report_date")
    )
    baseline_window = series_window.rangeBetween(-baseline_days, -1)
    with_baseline = ads.filter(F.col("spend_usd").isNotNull()).select(
        "campaign_id",
        "channel",
        "report_date",
        "spend_usd",
        F.count("*").over(baseline_window).alias("baseline_days"),
        F.avg("spend_usd").over(baseline_window).alias("baseline_mean"),
        F.stddev_samp("spend_usd").over(baseline_window).alias("baseline_stddev"),
    )
    z_score = F.try_divide(
        F.col("spend_usd") - F.col("baseline_mean"), "baseline_stddev"
    )
    scored = with_baseline.filter(F.col("baseline_days") >= min_days).withColumn(
        "z_score", z_score
    )
    return scored.filter(F.abs("z_score") > z_threshold)


def fit_response_curves(ads: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of ln(clicks) on ln(spend) per campaign and channel.

    An elasticity below 1 indicates diminishing returns on additional spend.
    """
    valid_ads = ads.filter(
        (F.col("clicks") > 0) & (F.col("spend_usd") > 0) & ~SPEND_IN_RANGE.broken()
    )
    log_clicks = F.log("clicks")
    log_spend = F.log("spend_usd")
    fits = valid_ads.groupBy("campaign_id", "channel").agg(
        F.count("*").alias("day_count"),
        F.regr_intercept(log_clicks, log_spend).alias("intercept"),
        F.regr_slope(log_clicks, log_spend).alias("elasticity"),
        F.least(F.regr_r2(log_clicks, log_spend), F.lit(1.0)).alias("r_squared"),
        (
            (F.min("spend_usd") < F.max("spend_usd"))
            & (F.min("clicks") < F.max("clicks"))
        ).alias("varies"),
    )
    return fits.filter(F.col("varies") & (F.col("day_count") >= min_days)).drop(
        "varies"
    )


def _sum_by_key(dfs: list[DataFrame], *key_columns: str) -> DataFrame:
    """Union ``dfs`` and sum each non-key column by key, returning 0 where a key has no values."""
    unioned = stack(dfs)
    return unioned.groupBy(*key_columns).agg(
        *[
            total(name).alias(name)
            for name in unioned.columns
            if name not in key_columns
        ]
    )


def _to_decimal_amount(amount_column: str) -> Column:
    return F.col(amount_column).cast("decimal(28,2)")
