"""Propensity models for lead wins, session conversions and email opens.

Each model is trained only on data from before a cut-off, and its features use only information
available at the point in time being scored.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.analytics.web import get_session_entries
from campaignlake.enrichment import enrich_with_campaign
from campaignlake.feeds import CLOSED_STAGES, EMAIL_EVENT_TYPES, is_won
from campaignlake.functions.dates import (
    DAY,
    HOUR,
    elapsed_time,
    timestamp_literal,
    period_number,
)
from campaignlake.functions.text import ascii_lower, page_path
from campaignlake.models.classifier import predict_probabilities
from campaignlake.operators.dedup import top_n_per_key
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.operators.timeline import Timeline, running_count, with_range_sums
from campaignlake.storage.scratch import materialize

EMAIL_OPEN_WINDOW = timedelta(hours=48)


def predict_lead_wins(
    leads: DataFrame, campaigns: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on opportunities closed before ``train_before`` and predict the win probability of the rest."""
    deals = materialize(
        enrich_with_campaign(_get_first_opportunities(leads), campaigns, "campaign_id")
    )
    features = {
        "channel_type": F.col("channel_type"),
        "region": _normalise_category("owner_region"),
        "value": F.log(F.col("deal_value_usd") / 1000),
        "has_value": F.coalesce(F.col("deal_value_usd") > 0, F.lit(False)),
        "days_to_qualify": F.log1p(elapsed_time("first_ts", "opened_ts", DAY)),
    }
    is_train = F.coalesce(
        F.col("closed_ts") < timestamp_literal(train_before), F.lit(False)
    )
    scored = predict_probabilities(
        deals.filter(is_train),
        deals.filter(~is_train),
        "won",
        features,
        "win_probability",
    )
    return scored.select("lead_id", "opened_ts", "won", "win_probability")


def predict_session_goals(
    web_events: DataFrame, campaigns: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on sessions started before ``train_before`` and score later sessions using first-hit features."""
    first_hit_columns = ["page", "utm_campaign_id", "utm_channel", "country_code"]
    entries = get_session_entries(
        web_events.withColumn("page", page_path("page_url")), first_hit_columns
    ).drop("event_id")
    sessions = materialize(enrich_with_campaign(entries, campaigns, "utm_campaign_id"))
    features = {
        "page": _normalise_category("page"),
        "section": F.substring_index(_normalise_category("page"), "/", 2),
        "channel_type": F.col("channel_type"),
        "tag": _normalise_category("utm_channel"),
        "country": _normalise_category("country_code"),
    }
    is_train = F.col("event_ts") < timestamp_literal(train_before)
    training_df = sessions.filter(is_train)
    scoring_df = sessions.filter(~is_train)
    # Use stronger regularisation because most pages appear only a few times.
    scored = predict_probabilities(
        training_df,
        scoring_df,
        "converted",
        features,
        "goal_probability",
        shrinkage=30.0,
    )
    return scored.select(
        "session_id",
        F.col("event_ts").alias("started_ts"),
        "converted",
        "goal_probability",
    )


def email_opens(email_events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on emails sent before ``train_before`` and score those sent once all training labels are final."""
    sends = materialize(_get_sends_with_history(email_events))
    prior_sends = F.col("earlier_send")
    prior_opens = F.col("earlier_open")
    smoothed_open_rate = (F.least(prior_opens, prior_sends) + 1) / (prior_sends + 3)
    features = {
        "open_odds": F.log(smoothed_open_rate / (1 - smoothed_open_rate)),
        "clicks": F.log1p("earlier_click"),
        "bounced": F.col("earlier_bounce") > 0,
        "unsubscribed": F.col("earlier_unsubscribe") > 0,
        "time_of_day": F.pmod(period_number("event_ts", 3 * HOUR), F.lit(8)).cast(
            "string"
        ),
    }
    training_df = sends.filter(F.col("event_ts") < timestamp_literal(train_before))
    scoring_df = sends.filter(
        F.col("event_ts") >= timestamp_literal(train_before + EMAIL_OPEN_WINDOW)
    )
    scored = predict_probabilities(
        training_df, scoring_df, "opened", features, "open_probability"
    )
    sent_ts = F.col("event_ts").alias("sent_ts")
    return scored.select(
        "engagement_id", "visitor_id", sent_ts, "opened", "open_probability"
    )


def _normalise_category(column: str) -> Column:
    return ascii_lower(F.trim(column))


def _get_first_opportunities(leads: DataFrame) -> DataFrame:
    """Return each lead's first opportunity, with the lead's first-seen time and first subsequent close."""
    opportunities = leads.filter(F.col("stage") == "opportunity")
    first_opportunities = top_n_per_key(
        opportunities, ["lead_id"], [F.asc("stage_change_ts")], 1, "place"
    )
    opened = first_opportunities.select(
        "lead_id",
        F.col("stage_change_ts").alias("opened_ts"),
        "campaign_id",
        "deal_value_usd",
        "owner_region",
    )
    change_ts = F.col("stage_change_ts")
    is_closed = F.col("stage").isin(*CLOSED_STAGES)
    closed_ts = F.min(F.when(is_closed & (change_ts >= F.col("opened_ts")), change_ts))
    won_ts = F.min(F.when(is_won() & (change_ts >= F.col("opened_ts")), change_ts))
    return (
        lookup_join(
            leads.select("lead_id", "stage", "stage_change_ts"),
            opened,
            ["lead_id"],
            "inner",
        )
        .groupBy(*opened.columns)
        .agg(
            F.min(F.when(~is_closed, change_ts)).alias("first_ts"),
            closed_ts.alias("closed_ts"),
            F.when(closed_ts.isNotNull(), won_ts.eqNullSafe(closed_ts)).alias("won"),
        )
    )


def _get_sends_with_history(email_events: DataFrame) -> DataFrame:
    """Return each send with its ``opened`` label and the recipient's counts of strictly earlier events by type."""
    email_key = ["visitor_id", "email_campaign_id"]
    event_type = F.col("event_type")
    events = materialize(
        email_events.filter(F.col("visitor_id").isNotNull()).select(
            "engagement_id", *email_key, event_type, "event_ts"
        )
    )
    # Repeat opens of an email add no signal, so deduplicate engagements to one per email, type and day.
    engagements = (
        events.filter(event_type != "send")
        .groupBy(*email_key, "event_type", period_number("event_ts", DAY).alias("day"))
        .agg(F.min("event_ts").alias("event_ts"))
    )
    counts = {
        f"earlier_{name}": running_count(event_type == name)
        for name in EMAIL_EVENT_TYPES
    }
    history = Timeline.of(["visitor_id"], "event_ts").before(
        stack([events.filter(event_type == "send"), engagements]), **counts
    )
    sends = history.filter(event_type == "send")
    opens = events.filter(event_type == "open")
    sends_with_opens = with_range_sums(
        sends,
        opens,
        email_key,
        "event_ts",
        {"opens": F.lit(1)},
        ahead=EMAIL_OPEN_WINDOW,
    )
    return sends_with_opens.withColumn("opened", F.col("opens") > 0)
