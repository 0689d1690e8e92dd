"""Entry points that train and apply the models on a lakehouse or a folder of input tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from campaignlake.feeds import ADS, CRM, EMAIL, ONLINE_DEALS, WEB
from campaignlake.models import media_mix, propensity, segments
from campaignlake.sources.stored import open_record_source

SCORE_FROM = datetime(2025, 3, 17, tzinfo=UTC)
PLAN_FROM = date(2025, 4, 7)


def lead_win_scoring(
    spark: SparkSession, folder: str, score_from: datetime = SCORE_FROM
) -> DataFrame:
    """Predict the win probability of each opportunity that had not closed before ``score_from``."""
    source = open_record_source(spark, folder)
    return propensity.predict_lead_wins(
        source.current(CRM), source.campaigns(), score_from
    )


def session_goal_propensity(
    spark: SparkSession, folder: str, score_from: datetime = SCORE_FROM
) -> DataFrame:
    """Predict the goal probability of each session from ``score_from`` onwards, based on its first hit."""
    source = open_record_source(spark, folder)
    return propensity.predict_session_goals(
        source.current(WEB), source.campaigns(), score_from
    )


def email_open_propensity(
    spark: SparkSession, folder: str, score_from: datetime = SCORE_FROM
) -> DataFrame:
    """Predict the open probability of each email sent from ``score_from`` onwards, based on recipient history."""
    return propensity.email_opens(
        open_record_source(spark, folder).current(EMAIL),
        score_from - propensity.EMAIL_OPEN_WINDOW,
    )


def visitor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each visitor to one of five segments based on visit and conversion activity."""
    return segments.segment_visitors(open_record_source(spark, folder).current(WEB))


def media_mix_budget_plan(
    spark: SparkSession,
    folder: str,
    as_of: date = PLAN_FROM,
    max_shift: float | None = None,
) -> DataFrame:
    """Estimate each channel's lagged, saturating effect on won revenue and allocate budget from ``as_of`` onwards."""
    source = open_record_source(spark, folder)
    return media_mix.build_budget_plan(
        *map(source.current, (ADS, CRM, EMAIL)), source.campaigns(), as_of, max_shift
    )


def online_deals_budget_plan(
    spark: SparkSession,
    folder: str,
    as_of: date = PLAN_FROM,
    max_shift: float | None = None,
) -> DataFrame:
    """Build the media mix budget plan for self-service deals, which respond to spend within days."""
    source = open_record_source(spark, folder)
    feed_dfs = map(source.current, (ADS, ONLINE_DEALS, EMAIL))
    return media_mix.build_budget_plan(*feed_dfs, source.campaigns(), as_of, max_shift)
