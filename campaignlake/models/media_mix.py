"""A media-mix model that estimates each channel's lagged, saturating effect on won revenue and reallocates budget.

A campaign's daily revenue is modelled as a baseline for its type (paid or unpaid), plus
``weight * adstock ** exponent`` for each channel. Adstock is the channel's past activity, decayed
daily by a ``carryover`` factor; an exponent below 1 gives diminishing returns.

Spark builds the campaign-by-day panel and reduces it to Gram matrices over all candidate curves.
Their size depends only on the number of channels, and they are sufficient statistics for least squares.
The results show association, not causation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.enrichment import PAID_CHANNEL_TYPES, enrich_with_campaign
from campaignlake.feeds import ADS, CRM, EMAIL, is_won
from campaignlake.functions.dates import WEEK, day_literal
from campaignlake.functions.numbers import total
from campaignlake.functions.text import ascii_lower
from campaignlake.operators.joins import stack
from campaignlake.quality.catalog import SPEND_IN_RANGE
from campaignlake.schemas import (
    BOOLEAN,
    DOUBLE,
    TEXT,
    build_schema,
    create_small_dataframe,
)
from campaignlake.storage.scratch import materialize

CARRYOVERS = (0.0, 0.5, 0.75, 0.85, 0.92)
EXPONENTS = (0.3, 0.5, 0.7, 0.9)
# Chronological split points, as fractions of the days: train (fit weights), validation (select curves), test.
PERIOD_ENDS = (0.6, 0.8)
# To be selected, a curve must reduce the squared error by this fraction, and by this many rows' worth of error.
LEAST_GAIN, LEAST_GAIN_IN_ROWS = 0.005, 16

_PLAN_SCHEMA = build_schema(
    channel=TEXT,
    carryover=DOUBLE,
    mean_delay_days=DOUBLE,
    saturation_exponent=DOUBLE,
    attributed_revenue_usd=DOUBLE,
    last_week_spend_usd=DOUBLE,
    proposed_spend_usd=DOUBLE,
    largest_shift=DOUBLE,
    at_shift_limit=BOOLEAN,
    expected_revenue_unchanged_usd=DOUBLE,
    expected_revenue_proposed_usd=DOUBLE,
    marginal_roas=DOUBLE,
    held_out_r_squared=DOUBLE,
    baseline_r_squared=DOUBLE,
    left_out_spend_usd=DOUBLE,
    left_out_revenue_usd=DOUBLE,
)
# Measure indices: won revenue, emails sent, then the spend of each ad channel.
_WON, _MAILS, _SPEND = range(3)
# Panel column indices: revenue, intercept, paid-campaign indicator, then the curves.
_REVENUE, _CONSTANT, _PAID = range(3)
_BUDGET_STEPS = 1000


@dataclass(frozen=True, order=True)
class CandidateCurve:
    """A candidate response curve for a measure, with its column index in the panel."""

    column: int
    measure: int
    carryover: float
    exponent: float


@dataclass(frozen=True)
class ChannelResponse:
    """A channel's steady-state weekly revenue at ``spend``, with the saturation exponent used to scale it."""

    spend: float = 0.0
    revenue: float = 0.0
    exponent: float = 1.0

    def revenue_at(self, spend: float) -> float:
        return (
            self.revenue * (spend / self.spend) ** self.exponent if self.spend else 0.0
        )

    def marginal_at(self, spend: float) -> float | None:
        return (
            self.exponent * self.revenue_at(spend) / spend
            if spend and self.revenue
            else None
        )


def build_budget_plan(
    ads: DataFrame,
    leads: DataFrame,
    email: DataFrame,
    campaigns: DataFrame,
    as_of: date,
    max_shift: float | None = None,
) -> DataFrame:
    """Fit curves for email and each ad channel, and reallocate the budget of the week before ``as_of``.

    A channel gets a curve only if it clearly reduces validation error, and budget moves only between
    channels that have one. ``max_shift`` caps each channel's change as a fraction of its spend; by
    default there is no limit. R squared for both the model and the baseline is computed on held-out
    test days.

    Excluded data is reported in the left_out columns: each channel's out-of-range spend, won revenue
    without a campaign, and any spend or revenue dated ``as_of`` or later.
    """
    activity = materialize(_aggregate_daily_activity(ads, leads, email, as_of))
    excluded_amount = total(F.when(~F.col("usable"), F.col("amount")))
    excluded_totals = {
        row[:2]: row[2]
        for row in activity.groupBy("kind", "channel").agg(excluded_amount).collect()
    }
    channels = sorted(channel for kind, channel in excluded_totals if kind == _SPEND)
    channel_index = (
        F.array_position(F.lit(channels).cast("array<string>"), F.col("channel")) - 1
    )
    valid_activity = activity.filter("usable").withColumn(
        "measure", (F.col("kind") + F.coalesce(channel_index, F.lit(0))).cast("int")
    )

    channel_names = dict(enumerate(["email", *channels], _MAILS))
    candidates = [
        CandidateCurve(column, *params)
        for column, params in enumerate(
            product(channel_names, CARRYOVERS, EXPONENTS), 3
        )
    ]
    train_gram, val_gram, test_gram = grams = _compute_gram_matrices(
        valid_activity, campaigns, candidates[-1]
    )
    curves = _select_curves(candidates, train_gram, val_gram)
    weights = _fit_least_squares(train_gram + val_gram, curves)
    responses = _compute_steady_state_responses(
        valid_activity.filter(F.col("day") >= day_literal(as_of - WEEK)),
        curves,
        weights,
    )
    adjustable = {
        measure: response
        for measure, response in sorted(responses.items())
        if measure >= _SPEND and response.revenue
    }
    allocation = dict(
        zip(
            adjustable,
            reallocate_budget(list(adjustable.values()), max_shift),
            strict=True,
        )
    )
    step = sum(allocation.values()) / _BUDGET_STEPS

    def build_plan_row(measure: int) -> dict:
        response = responses.get(measure, ChannelResponse())
        spend = allocation.get(measure, response.spend)
        plan_row = {
            "channel": channel_names[measure],
            "attributed_revenue_usd": 0.0,
            "expected_revenue_unchanged_usd": response.revenue,
            "expected_revenue_proposed_usd": response.revenue_at(spend),
            "held_out_r_squared": _r_squared(test_gram, weights),
            "baseline_r_squared": _r_squared(
                test_gram, _fit_least_squares(train_gram + val_gram, [])
            ),
            "left_out_revenue_usd": excluded_totals.get((_WON, None), 0.0),
        }
        for curve in (curve for curve in curves if curve.measure == measure):
            plan_row |= {
                "carryover": curve.carryover,
                "mean_delay_days": curve.carryover / (1 - curve.carryover),
                "saturation_exponent": curve.exponent,
                "attributed_revenue_usd": weights[curve.column]
                * grams[:, _CONSTANT, curve.column].sum(),
            }
        if measure >= _SPEND:
            max_change = math.inf if max_shift is None else max_shift * response.spend
            plan_row |= {
                "last_week_spend_usd": response.spend,
                "proposed_spend_usd": spend,
                "largest_shift": max_shift,
                "at_shift_limit": measure in allocation
                and abs(spend - response.spend) + step > max_change,
                "marginal_roas": response.marginal_at(spend),
                "left_out_spend_usd": excluded_totals[_SPEND, channel_names[measure]],
            }
        return plan_row

    return create_small_dataframe(
        ads.sparkSession,
        map(build_plan_row, channel_names if excluded_totals else ()),
        _PLAN_SCHEMA,
    )


def reallocate_budget(
    responses: Sequence[ChannelResponse], max_shift: float | None = None
) -> list[float]:
    """Greedily shift spend in small steps from the lowest to the highest marginal return, preserving the total."""
    spends = [response.spend for response in responses]
    step = sum(spends) / _BUDGET_STEPS

    def compute_gain(channel: int, delta: float) -> float:
        response = responses[channel]
        spend = spends[channel] + delta
        exceeds_limit = (
            max_shift is not None
            and abs(spend - response.spend) > response.spend * max_shift
        )
        return (
            -math.inf
            if spend < 0 or exceeds_limit
            else response.revenue_at(spend) - response.revenue_at(spends[channel])
        )

    for _ in range(_BUDGET_STEPS):
        moves = permutations(range(len(spends)), 2)
        gain, source, target = max(
            ((compute_gain(a, -step) + compute_gain(b, step), a, b) for a, b in moves),
            default=(0, 0, 0),
        )
        if gain <= 0:
            break
        spends[source] -= step
        spends[target] += step
    return spends


def _aggregate_daily_activity(
    ads: DataFrame, leads: DataFrame, email: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate won revenue, emails sent and channel spend to (kind, channel, campaign_id, day, usable, amount)."""
    spend = ads.withColumns(
        {"channel": ascii_lower(F.trim("channel")), "doubted": SPEND_IN_RANGE.broken()}
    )
    sources = {
        _WON: (CRM, leads.filter(is_won()), [F.col("deal_value_usd").alias("amount")]),
        _MAILS: (
            EMAIL,
            email.filter(F.col("event_type") == "send"),
            [F.lit(1.0).alias("amount")],
        ),
        _SPEND: (
            ADS,
            spend,
            [F.col("spend_usd").alias("amount"), "channel", "doubted"],
        ),
    }
    amounts = stack(
        df.select(
            F.lit(kind).alias("kind"),
            feed.campaign_column,
            feed.event_date().alias("day"),
            *extra_cols,
        ).withColumnRenamed(feed.campaign_column, "campaign_id")
        for kind, (feed, df, extra_cols) in sources.items()
    )
    is_usable = (
        F.isnotnull("campaign_id")
        & (F.col("day") < day_literal(as_of))
        & ~F.col("doubted").eqNullSafe(True)
    )
    grouped = amounts.groupBy(
        "kind", "channel", "campaign_id", "day", is_usable.alias("usable")
    )
    return grouped.agg(total("amount").alias("amount"))


def _compute_gram_matrices(
    activity: DataFrame, campaigns: DataFrame, last_curve: CandidateCurve
) -> np.ndarray:
    """Compute the train, validation and test Gram matrices of the panel columns up to and including ``last_curve``."""
    day_number = F.unix_date("day").alias("day_number")
    days = np.array(
        sorted(day for (day,) in activity.select(day_number).distinct().collect()),
        np.int64,
    )
    gaps = np.diff(days, prepend=days[:1])
    split_indices = np.searchsorted(
        np.multiply(PERIOD_ENDS, len(days)), np.arange(len(days)), "right"
    )
    carryovers = np.array(CARRYOVERS)
    exponents = np.array(EXPONENTS)
    measure_count = last_curve.measure + 1
    shape = (len(PERIOD_ENDS) + 1, last_curve.column + 1, last_curve.column + 1)

    def accumulate_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            entries, campaign_index = (
                batch["days"].flatten(),
                batch["days"].value_parent_indices().to_numpy(),
            )
            day, measure, amount = (field.to_numpy() for field in entries.flatten())
            baseline = np.column_stack([np.ones(len(batch)), batch["paid"].to_numpy()])
            adstock = np.zeros((len(batch), measure_count - 1, len(carryovers)))
            for current_day, gap, split in zip(days, gaps, split_indices, strict=True):
                values = np.zeros((len(batch), measure_count))
                day_mask = day == current_day
                values[campaign_index[day_mask], measure[day_mask]] = amount[day_mask]
                adstock = adstock * carryovers**gap + values[:, 1:, None] * (
                    1 - carryovers
                )
                curves = (adstock[..., None] ** exponents).reshape(len(batch), -1)
                rows = np.column_stack([values[:, 0], baseline, curves])
                grams[split] += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(grams.size), "value": grams.ravel()})

    # A campaign has at most one entry per day and measure, so the date range bounds the size of each list.
    entry = F.struct(day_number, "measure", "amount")
    histories = activity.groupBy("campaign_id").agg(F.collect_list(entry).alias("days"))
    is_paid = (
        F.col("channel_type").isin(*PAID_CHANNEL_TYPES).cast("double").alias("paid")
    )
    panels = enrich_with_campaign(histories, campaigns, "campaign_id").select(
        "days", is_paid
    )
    cells, values = (
        panels.mapInArrow(accumulate_grams, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(cells, values, math.prod(shape)).reshape(shape)


def _fit_least_squares(
    gram: np.ndarray, curves: Sequence[CandidateCurve]
) -> np.ndarray:
    """Return the least-squares weight of every panel column, with 0 for columns not in the model."""
    columns = [_CONSTANT, _PAID, *[curve.column for curve in curves]]
    weights = np.zeros(len(gram))
    weights[columns] = np.linalg.lstsq(
        gram[np.ix_(columns, columns)], gram[columns, _REVENUE]
    )[0]
    return weights


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    """Return the residual sum of squares, floored so that rounding error cannot appear to improve a perfect fit."""
    sum_of_squares = gram[_REVENUE, _REVENUE]
    return max(
        sum_of_squares - 2 * weights @ gram[_REVENUE] + weights @ gram @ weights,
        1e-10 * sum_of_squares,
    )


def _r_squared(gram: np.ndarray, weights: np.ndarray) -> float | None:
    row_count = gram[_CONSTANT, _CONSTANT]
    revenue = gram[_CONSTANT, _REVENUE]
    total_sum_of_squares = (
        gram[_REVENUE, _REVENUE] - revenue**2 / row_count if row_count else 0
    )
    return (
        1 - _squared_error(gram, weights) / total_sum_of_squares
        if total_sum_of_squares > 0
        else None
    )


def _select_curves(
    candidates: Sequence[CandidateCurve], train_gram: np.ndarray, val_gram: np.ndarray
) -> list[CandidateCurve]:
    """Run stepwise selection from the baseline, changing one channel's curve at a time. Curve weights must be positive."""
    penalty = 1 + max(
        LEAST_GAIN, LEAST_GAIN_IN_ROWS / max(val_gram[_CONSTANT, _CONSTANT], 1)
    )

    def compute_loss(curves: list[CandidateCurve]) -> float:
        weights = _fit_least_squares(train_gram, curves)
        final_weights = _fit_least_squares(train_gram + val_gram, curves)
        all_positive = all(
            weights[curve.column] > 0 and final_weights[curve.column] > 0
            for curve in curves
        )
        return (
            _squared_error(val_gram, weights) * penalty ** len(curves)
            if all_positive
            else math.inf
        )

    def generate_neighbours(
        curves: list[CandidateCurve],
    ) -> Iterator[list[CandidateCurve]]:
        for candidate in candidates:
            other_curves = [
                curve for curve in curves if curve.measure != candidate.measure
            ]
            yield (
                other_curves
                if candidate in curves
                else sorted([*other_curves, candidate])
            )

    selected: list[CandidateCurve] = []
    while compute_loss(
        best_neighbour := min(generate_neighbours(selected), key=compute_loss)
    ) < compute_loss(selected):
        selected = best_neighbour
    return selected


def _compute_steady_state_responses(
    week_activity: DataFrame, curves: Sequence[CandidateCurve], weights: np.ndarray
) -> dict[int, ChannelResponse]:
    """Compute each measure's response once every campaign's adstock converges to the week's average daily rate."""

    def lookup_by_measure(values: list[float], default: float) -> Column:
        cases = (
            F.when(F.col("measure") == curve.measure, value)
            for curve, value in zip(curves, values, strict=True)
        )
        return F.coalesce(*cases, F.lit(default))

    weight = lookup_by_measure([float(weights[curve.column]) for curve in curves], 0.0)
    exponent = lookup_by_measure([curve.exponent for curve in curves], 1.0)
    per_campaign = week_activity.groupBy("measure", "campaign_id").agg(
        F.sum("amount").alias("amount")
    )
    revenue = F.sum(7 * weight * (F.col("amount") / 7) ** exponent)
    per_measure = per_campaign.groupBy("measure").agg(
        F.sum("amount"), revenue, exponent
    )
    return {
        measure: ChannelResponse(*params) for measure, *params in per_measure.collect()
    }
