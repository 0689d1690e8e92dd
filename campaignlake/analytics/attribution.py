"""Last-touch, linear and Markov attribution of web goals, without a many-to-many join of goals and touchpoints."""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.enrichment import PAID_CHANNEL_TYPES
from campaignlake.feeds import is_goal
from campaignlake.functions.dates import WEEK, to_micros, micros_between
from campaignlake.operators.joins import stack
from campaignlake.operators.timeline import (
    Timeline,
    running_count,
    running_max,
    with_range_sums,
)
from campaignlake.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    build_schema,
    create_small_dataframe,
)
from campaignlake.storage.scratch import materialize

_CHANNEL_ATTRIBUTION_SCHEMA = build_schema(
    channel_type=TEXT,
    journeys=LONG,
    removal_effect=DOUBLE,
    attributed_conversions=DOUBLE,
)


def attribute_last_touch(web: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each goal to its visitor's last paid touchpoint within ``lookback``, if any. Requires ``channel_type``."""
    is_touch = F.col("channel_type").isin(*PAID_CHANNEL_TYPES)
    touch = F.when(
        is_touch, F.struct("event_ts", "event_id", "utm_campaign_id", "channel_type")
    )
    with_last_touch = Timeline.of(["visitor_id"], "event_ts").through(
        web.filter(is_touch | is_goal()), last=running_max(touch)
    )
    attributed_touch = F.when(
        micros_between("last.event_ts", "event_ts") <= to_micros(lookback),
        F.col("last"),
    )
    return with_last_touch.filter(is_goal()).select(
        "event_id",
        "visitor_id",
        F.col("event_ts").alias("goal_ts"),
        attributed_touch["utm_campaign_id"].alias("campaign_id"),
        attributed_touch["channel_type"].alias("channel_type"),
        attributed_touch["event_ts"].alias("touch_ts"),
    )


def attribute_linear(web: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Split credit for each goal equally among its visitor's campaign page views within ``lookback``.

    Goals with no touchpoints are attributed to a null campaign. The first pass counts touchpoints
    per goal; the second sums the credit each touchpoint receives from subsequent goals.
    """
    is_touch = (F.col("event_type") == "page_view") & F.col(
        "utm_campaign_id"
    ).isNotNull()
    campaign_id = F.when(is_touch, F.col("utm_campaign_id")).alias("campaign_id")
    events = materialize(
        web.filter(is_touch | is_goal()).select("visitor_id", "event_ts", campaign_id)
    )
    touches = events.filter(F.col("campaign_id").isNotNull())
    goals = events.filter(F.col("campaign_id").isNull())

    key_columns = ["visitor_id"]
    count_increment = F.lit(1)
    goals = materialize(
        with_range_sums(
            goals,
            touches,
            key_columns,
            "event_ts",
            {"touches": count_increment},
            back=lookback,
        )
    )
    credit_metrics = {"credit": 1 / F.col("touches"), "goals": count_increment}
    touch_credits = with_range_sums(
        touches,
        goals.filter(F.col("touches") > 0),
        key_columns,
        "event_ts",
        credit_metrics,
        ahead=lookback,
    )
    unattributed_goals = goals.filter(F.col("touches") == 0).select(
        F.lit(1.0).alias("credit")
    )
    return (
        stack([touch_credits.filter(F.col("goals") > 0), unattributed_goals])
        .groupBy("campaign_id")
        .agg(
            F.sum("credit").alias("credited_goals"),
            F.count("goals").alias("credited_touches"),
        )
    )


def attribute_markov(web: DataFrame) -> DataFrame:
    """Attribute conversions to channel types in proportion to their Markov chain removal effects.

    Spark aggregates journeys to one transition count per pair of channel types, so the collected
    data stays small regardless of event volume. The chain is then solved exactly on the driver.
    """
    transitions = _build_journey_transitions(web)
    journey_counts = (
        transitions.groupBy("channel_type")
        .agg(F.count_distinct("visitor_id"))
        .collect()
    )
    transition_rows = (
        transitions.groupBy("previous", "channel_type")
        .agg(F.sum("moves"), F.sum("conversions"))
        .collect()
    )
    transition_counts = {
        (previous, channel): count
        for previous, channel, count, _ in transition_rows
        if previous != channel
    }
    conversions = {channel: 0 for channel, _ in journey_counts}
    for _, channel, _, count in transition_rows:
        conversions[channel] += count

    effects = compute_removal_effects(transition_counts, conversions)
    total_conversions = sum(conversions.values())
    total_effect = sum(effects.values())
    attributed_conversions = {
        channel: total_conversions * effect / total_effect
        for channel, effect in effects.items()
    }
    attribution_rows = [
        dict(
            zip(
                _CHANNEL_ATTRIBUTION_SCHEMA.names,
                (
                    channel,
                    count,
                    effects.get(channel),
                    attributed_conversions.get(channel),
                ),
                strict=True,
            )
        )
        for channel, count in journey_counts
    ]
    return create_small_dataframe(
        web.sparkSession, attribution_rows, _CHANNEL_ATTRIBUTION_SCHEMA
    )


def compute_removal_effects(
    transition_counts: Mapping[tuple[str | None, str], int],
    conversions: Mapping[str, int],
) -> dict[str, float]:
    """Return the fraction of conversion probability lost by removing each channel.

    ``transition_counts`` is keyed by (source, target) channel, with None as the start state.
    Journeys that enter a channel and neither transition nor convert count as drop-offs.
    The result is empty if there are no conversions.
    """
    if not any(conversions.values()):
        return {}
    state_index = {state: index for index, state in enumerate([None, *conversions])}
    count_matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transition_counts.items():
        count_matrix[state_index[source], state_index[target]] = count
    visit_counts = count_matrix.sum(axis=0)
    visit_counts[0] = count_matrix[0].sum()
    expected_visits = np.linalg.inv(
        np.eye(len(state_index)) - count_matrix / visit_counts[:, None]
    )
    conversion_probs = expected_visits @ (
        np.array([0, *conversions.values()]) / visit_counts
    )
    hitting_probs = expected_visits[0] / np.diag(expected_visits)
    effects = np.clip(hitting_probs * conversion_probs / conversion_probs[0], 0, 1)
    return dict(zip(conversions, effects[1:].tolist(), strict=True))


def _build_journey_transitions(web: DataFrame) -> DataFrame:
    """Count transitions and conversions per visitor and channel type pair, up to and including the first goal."""
    with_history = Timeline.of(["visitor_id"], "event_ts", ties=["event_id"]).before(
        web,
        last=running_max(F.struct("event_ts", "event_id", "channel_type")),
        earlier_goals=running_count(is_goal()),
    )
    return materialize(
        with_history.filter(F.col("earlier_goals") == 0)
        .groupBy(
            "visitor_id", F.col("last.channel_type").alias("previous"), "channel_type"
        )
        .agg(F.count("*").alias("moves"), F.count_if(is_goal()).alias("conversions"))
    )
