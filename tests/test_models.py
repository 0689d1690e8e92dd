"""Model tests: label correctness, holdout accuracy, and absence of temporal data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from campaignlake.feeds import ADS, CLOSED_STAGES, CRM, EMAIL, WEB
from campaignlake.models import media_mix, propensity, queries, segments
from campaignlake.schemas import create_small_dataframe
from campaignlake.sources.inputs import CAMPAIGNS_SCHEMA, Inputs
from campaignlake.sql import build_reference_sql
from tests.builders import at, day, deliveries, hit
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

# (query, reference SQL for all columns except the score, label column, minimum AUC, maximum bias)
SCORERS = [
    (queries.lead_win_scoring, "lead_outcomes", "won", 0.68, 0.08),
    (queries.session_goal_propensity, "session_outcomes", "converted", 0.65, 0.03),
    (queries.email_open_propensity, "send_outcomes", "opened", 0.68, 0.08),
]


def pop_predictions_and_assert_rows(
    rows: list[dict], statement: str, input_dir: str
) -> np.ndarray:
    """Remove and return the prediction column, asserting that the remaining columns match the reference SQL."""
    predictions = np.array([row.popitem()[1] for row in rows])
    assert_same_rows(
        rows, run_sql(build_reference_sql("campaignlake.models", statement), input_dir)
    )
    return predictions


@pytest.mark.parametrize(
    ("query", "statement", "label", "least_auc", "largest_bias"), SCORERS
)
def test_holdout_scores_meet_auc_and_bias_thresholds(
    spark, data_dir, query, statement, label, least_auc, largest_bias
):
    input_dir = str(data_dir / "sf0.1")
    rows = collect_rows(query(spark, input_dir))
    scores = pop_predictions_and_assert_rows(rows, statement, input_dir)
    labeled = (
        pd.DataFrame({"score": scores, "label": [row[label] for row in rows]})
        .dropna()
        .astype(float)
    )
    positives = labeled.label.sum()
    auc = (labeled.score.rank()[labeled.label == 1].mean() - (positives + 1) / 2) / (
        len(labeled) - positives
    )
    assert auc >= least_auc
    assert abs(labeled.score.mean() - labeled.label.mean()) <= largest_bias


@pytest.mark.parametrize(("query", "statement"), [scorer[:2] for scorer in SCORERS])
def test_all_edge_case_rows_are_scored(spark, awkward_dir, query, statement):
    scores = pop_predictions_and_assert_rows(
        collect_rows(query(spark, awkward_dir)), statement, awkward_dir
    )
    assert len(scores) and ((scores >= 0) & (scores <= 1)).all()


def test_scores_default_to_half_without_training_data(spark, awkward_dir):
    assert set(
        collect_sorted_values(
            queries.lead_win_scoring(spark, awkward_dir, at(-90)), "win_probability"
        )
    ) == {0.5}


def test_future_outcomes_do_not_leak_into_lead_scores(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    leads_df = inputs.current(CRM)
    censored_df = leads_df.where(
        (F.col("stage_change_ts") < at(17)) | ~F.col("stage").isin(*CLOSED_STAGES)
    )
    full_scores, censored_scores = (
        dict(
            collect_sorted_values(
                propensity.predict_lead_wins(df, inputs.campaigns(), at(17)),
                "lead_id",
                "win_probability",
            )
        )
        for df in (leads_df, censored_df)
    )
    assert censored_scores == pytest.approx(full_scores, abs=1e-6)


def test_future_engagement_does_not_leak_into_email_scores(spark, awkward_dir):
    email_df = Inputs(spark, awkward_dir).current(EMAIL)
    cutoff = at(23)
    is_sent_at_cutoff = (F.col("event_ts") == cutoff) & (F.col("event_type") == "send")
    censored_df = email_df.where((F.col("event_ts") < cutoff) | is_sent_at_cutoff)
    full_scores, censored_scores = (
        dict(
            collect_sorted_values(
                propensity.email_opens(df, at(15)), "engagement_id", "open_probability"
            )
        )
        for df in (email_df, censored_df)
    )
    assert censored_scores and censored_scores == pytest.approx(
        {key: full_scores[key] for key in censored_scores}, abs=1e-6
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir, scale):
    rows = collect_rows(queries.visitor_segments(spark, str(data_dir / scale)))
    labels = pop_predictions_and_assert_rows(
        rows, "visitor_counts", str(data_dir / scale)
    )
    log_counts = np.log1p(
        [[row[name] for name in segments.ACTIVITY_COLUMNS] for row in rows]
    )
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_identical_visitors_form_a_single_segment(spark):
    events_df = deliveries(
        spark, WEB, [hit(visitor_id, visitor_id=visitor_id) for visitor_id in "abc"]
    )
    assert collect_sorted_values(segments.segment_visitors(events_df), "segment") == [
        0,
        0,
        0,
    ]


# Per-channel (carryover, saturation exponent, weight) used to generate synthetic revenue from spend.
TRUE_CURVES = {"google_ads": (0.5, 0.5, 30.0), "billboards": (0.85, 0.7, 2.0)}
PLAN_START_DATE = day(31)


@pytest.fixture(scope="module")
def market() -> dict:
    rng, ads, deals = np.random.default_rng(5), [], []
    for campaign_id in map(str, range(12)):
        adstock = dict.fromkeys(TRUE_CURVES, 0.0)
        mean_spend = dict(zip(TRUE_CURVES, rng.uniform(5, 300, 2), strict=True))
        for day_number in range(1, 31):
            revenue = 10.0
            for channel, (carryover, exponent, weight) in TRUE_CURVES.items():
                spend = rng.exponential(mean_spend[channel])
                adstock[channel] = (
                    carryover * adstock[channel] + (1 - carryover) * spend
                )
                revenue += weight * adstock[channel] ** exponent
                report = {
                    "channel": channel,
                    "report_date": day(day_number),
                    "spend_usd": spend,
                }
                ads.append(report | {"campaign_id": campaign_id})
            won_deal = {
                "stage": "closed_won",
                "stage_change_ts": at(day_number),
                "deal_value_usd": revenue,
            }
            deals.append(won_deal | {"campaign_id": campaign_id})
    return {ADS: ads, CRM: deals, EMAIL: []}


def compute_budget_plan(
    spark, records_by_feed: dict, max_shift: float | None = None
) -> dict[str, dict]:
    feed_dfs = [deliveries(spark, feed, rows) for feed, rows in records_by_feed.items()]
    plan_df = media_mix.build_budget_plan(
        *feed_dfs,
        create_small_dataframe(spark, [], CAMPAIGNS_SCHEMA),
        PLAN_START_DATE,
        max_shift
    )
    return {row["channel"]: row for row in collect_rows(plan_df)}


@pytest.fixture(scope="module")
def plan(spark, market) -> dict[str, dict]:
    return compute_budget_plan(spark, market)


def test_media_mix_recovers_known_curves_and_favours_higher_roas_channel(market, plan):
    for channel, (carryover, exponent, _) in TRUE_CURVES.items():
        assert (plan[channel]["carryover"], plan[channel]["saturation_exponent"]) == (
            carryover,
            exponent,
        )
    assert (
        plan["email"]["carryover"] is None
        and plan["email"]["attributed_revenue_usd"] == 0
    )

    def sum_column(column: str) -> float:
        return sum(plan[channel][column] for channel in TRUE_CURVES)

    assert (
        plan["google_ads"]["held_out_r_squared"] == pytest.approx(1)
        and plan["email"]["baseline_r_squared"] < 0.01
    )
    assert sum_column("attributed_revenue_usd") == pytest.approx(
        sum(deal["deal_value_usd"] - 10 for deal in market[CRM])
    )
    assert sum_column("proposed_spend_usd") == pytest.approx(
        sum_column("last_week_spend_usd")
    )
    assert (
        plan["google_ads"]["proposed_spend_usd"]
        > plan["google_ads"]["last_week_spend_usd"]
    )
    assert plan["google_ads"]["marginal_roas"] == pytest.approx(
        plan["billboards"]["marginal_roas"], rel=0.03
    )
    assert sum_column("expected_revenue_proposed_usd") > sum_column(
        "expected_revenue_unchanged_usd"
    )


def test_excluded_rows_are_reported_without_affecting_plan(spark, market, plan):
    report = market[ADS][0]
    won_deal = market[CRM][0] | {"deal_value_usd": 7.0}
    excluded_rows = {
        ADS: [
            report | {"spend_usd": 2e6},
            report | {"report_date": day(50), "spend_usd": 5.0},
        ],
        CRM: [won_deal | {"campaign_id": None}, won_deal | {"stage_change_ts": at(50)}],
        EMAIL: [
            {"event_type": "send", "event_ts": at(50), "linked_ad_campaign_id": "0"}
        ],
    }
    actual = compute_budget_plan(
        spark, {feed: market[feed] + excluded_rows[feed] for feed in market}
    )
    for channel, spend in {
        "google_ads": 2e6 + 5,
        "billboards": 0,
        "email": None,
    }.items():
        excluded_totals = {"left_out_revenue_usd": 14, "left_out_spend_usd": spend}
        assert actual[channel] == pytest.approx(plan[channel] | excluded_totals)


def test_holdout_revenue_affects_only_fit_metrics(spark, market, plan):
    deals = [
        (
            deal | {"deal_value_usd": float(deal["campaign_id"])}
            if deal["stage_change_ts"] > at(24)
            else deal
        )
        for deal in market[CRM]
    ]
    actual = compute_budget_plan(spark, market | {CRM: deals})["google_ads"]
    fit_metrics = {
        name: actual[name] for name in ("held_out_r_squared", "baseline_r_squared")
    }
    assert actual["held_out_r_squared"] < 0 and actual == pytest.approx(
        plan["google_ads"] | fit_metrics
    )


@pytest.mark.parametrize("seed", range(2))
def test_allocation_is_unchanged_when_revenue_is_independent_of_spend(
    spark, market, seed
):
    rng = np.random.default_rng(seed)
    deals = [deal | {"deal_value_usd": rng.exponential(100)} for deal in market[CRM]]
    for row in compute_budget_plan(spark, market | {CRM: deals}).values():
        assert (
            row["carryover"] is None
            and row["proposed_spend_usd"] == row["last_week_spend_usd"]
        )


def test_budget_shift_limit_is_enforced_and_reported(spark, market, plan):
    capped_rows = list(map(compute_budget_plan(spark, market, 0.1).get, TRUE_CURVES))
    shifts = [
        abs(row["proposed_spend_usd"] / row["last_week_spend_usd"] - 1)
        for row in capped_rows
    ]
    assert (
        0.095 < max(shifts) <= 0.1 and capped_rows[np.argmax(shifts)]["at_shift_limit"]
    )
    assert [row["largest_shift"] for row in capped_rows] == [0.1, 0.1] and not plan[
        "google_ads"
    ]["at_shift_limit"]


def test_online_deals_model_outperforms_baseline_on_holdout(spark, data_dir):
    plan = {
        row["channel"]: row
        for row in collect_rows(
            queries.online_deals_budget_plan(spark, str(data_dir / "sf0.1"))
        )
    }
    for channel in ("google_ads", "meta_ads"):
        assert plan[channel]["carryover"] is not None
        assert (
            plan[channel]["held_out_r_squared"]
            > plan[channel]["baseline_r_squared"] + 0.1
        )


def test_reallocate_budget_equalizes_marginal_returns_within_limits():
    def reallocate(*revenues: float, max_shift: float | None = None) -> list[float]:
        return media_mix.reallocate_budget(
            [media_mix.ChannelResponse(100.0, revenue, 0.5) for revenue in revenues],
            max_shift,
        )

    assert reallocate(110, 100) == pytest.approx(
        [200 * 1.21 / 2.21, 200 / 2.21], abs=0.2
    )
    assert reallocate(900, 100) == pytest.approx([200 * 81 / 82, 200 / 82], abs=0.2)
    assert reallocate(900, 100, max_shift=0.3) == pytest.approx([130, 70], abs=0.21)
    assert reallocate(0, 0) == [100, 100]
