"""Tests that compare sketch estimates and Markov attribution with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from campaignlake.analytics import attribution, queries, sketches
from campaignlake.feeds import WEB
from campaignlake.sql import build_reference_sql
from tests.builders import at, deliveries, hit
from tests.comparison import collect_rows, run_sql, collect_sorted_values


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def run_exact_query(name: str, folder: str) -> list[dict]:
    return run_sql(build_reference_sql("campaignlake.analytics", name), folder)


def test_approx_reach_is_within_five_percent(spark, folder):
    def index_by_period(rows):
        return {
            (row["channel_type"], row["grain"], row["period_start"]): row
            for row in rows
        }

    estimates = index_by_period(
        collect_rows(queries.approx_channel_reach(spark, folder))
    )
    exact_reach = index_by_period(run_exact_query("exact_channel_reach", folder))
    assert estimates.keys() == exact_reach.keys()
    for period, expected in exact_reach.items():
        assert estimates[period]["events"] == expected["events"]
        assert estimates[period]["visitors_estimate"] == pytest.approx(
            expected["visitors"], rel=0.05, abs=2
        )


def test_approx_overlap_error_is_within_three_percent_of_union(spark, folder):
    audiences = {
        row["channel_type"]: set(row["visitors"])
        for row in run_exact_query("exact_channel_audiences", folder)
    }
    result_df = queries.approx_audience_overlap(spark, folder)
    estimates = collect_sorted_values(result_df, *result_df.columns)
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, shared_estimate in estimates:
        union_count = len(audiences[a] | audiences[b])
        shared_count = len(audiences[a] & audiences[b])
        assert (union_estimate, shared_estimate) == pytest.approx(
            (union_count, shared_count), abs=max(2, 0.03 * union_count)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    visits_df = spark.range(500_000).select(
        F.lit(at(1)).alias("event_ts"),
        F.when(F.col("id") < 300_000, "a").otherwise("b").alias("channel_type"),
        F.when(F.col("id") < 300_000, F.col("id"))
        .otherwise(F.col("id") - 100_000)
        .cast("string")
        .alias("visitor_id"),
    )
    (overlap,) = collect_sorted_values(
        sketches.estimate_audience_overlap(visits_df),
        "union_estimate",
        "shared_estimate",
    )
    assert overlap == pytest.approx((400_000, 100_000), abs=12_000)
    reach_df = sketches.estimate_reach_by_period(
        sketches.daily_reach(visits_df)
    ).filter("grain = 'all'")
    assert collect_sorted_values(reach_df, "visitors_estimate") == pytest.approx(
        [200_000, 300_000], rel=0.05
    )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    page = (
        F.when(id_col % 450 == 0, "heavy")
        .when(id_col % 1100 == 1, "light")
        .otherwise(id_col.cast("string"))
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(500_000).select(page.alias("page")), ["page"]
    )
    assert collect_sorted_values(heavy_hitters_df, "heavy_value", "rows_estimate") == [
        ("heavy", pytest.approx(1112, abs=500))
    ]


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, folder):
    lags_by_group = {
        (row["source_name"], row["dt"]): row["lags"]
        for row in run_exact_query("exact_arrival_lags", folder)
    }
    estimates = collect_rows(queries.approx_arrival_lag_percentiles(spark, folder))
    assert len(estimates) == len(lags_by_group)
    for row in estimates:
        lags = lags_by_group[row["source_name"], row["dt"]]
        assert (row["row_count"], row["max_seconds"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * len(lags) + 1
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= percentile / 100 * len(lags)
                <= bisect_right(lags, lag) + tolerance
            )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    heavy_hitters = collect_rows(queries.approx_heavy_hitters(spark, folder))
    reported = {(row["column_name"], row["heavy_value"]): row for row in heavy_hitters}
    for expected in run_exact_query("exact_value_counts", folder):
        frequency = expected["row_count"] / expected["total_rows"]
        row = reported.pop((expected["column_name"], expected["value"]), None)
        if row is None:
            assert frequency <= 0.002
        else:
            assert frequency >= 0.001 and row["total_rows"] == expected["total_rows"]
            assert row["rows_estimate"] == pytest.approx(
                expected["row_count"], abs=0.001 * expected["total_rows"]
            )
    assert not reported


def test_markov_removal_effects_match_iterative_solution(spark, folder):
    transition_counts = defaultdict(Counter)
    journey_counts = Counter()
    for visitor in run_exact_query("visitor_journeys", folder):
        has_conversion = "goal_completion" in visitor["event_types"]
        channels = visitor["channels"][
            : (
                visitor["event_types"].index("goal_completion") + 1
                if has_conversion
                else None
            )
        ]
        journey_counts.update(set(channels))
        path = [
            "start",
            *(channel for channel, _ in groupby(channels)),
            "converted" if has_conversion else "lost",
        ]
        for source, target in pairwise(path):
            transition_counts[source][target] += 1

    def compute_conversion_probability(removed_channel=None) -> float:
        probabilities = defaultdict(float, converted=1.0)
        for _ in range(2000):
            for state, targets in transition_counts.items():
                if state != removed_channel:
                    probabilities[state] = (
                        sum(
                            count * probabilities[target]
                            for target, count in targets.items()
                        )
                        / targets.total()
                    )
        return probabilities["start"]

    effects = {
        channel: 1
        - compute_conversion_probability(channel) / compute_conversion_probability()
        for channel in journey_counts
    }
    scale_factor = sum(
        targets["converted"] for targets in transition_counts.values()
    ) / sum(effects.values())
    result_df = queries.markov_channel_attribution(spark, folder)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (
            channel,
            journey_counts[channel],
            pytest.approx(effect, abs=1e-9),
            pytest.approx(effect * scale_factor, abs=1e-9),
        )
        for channel, effect in sorted(effects.items())
    ]


def test_markov_attribution_is_null_without_conversions(spark):
    events_df = deliveries(spark, WEB, [hit("1"), hit("2")]).withColumn(
        "channel_type", F.lit("direct")
    )
    result_df = attribution.attribute_markov(events_df)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        ("direct", 1, None, None)
    ]


def test_markov_attribution_scales_to_thousands_of_channel_types(spark):
    journeys = [
        hit(str(n), visitor_id=str(n), event_type=None if n % 3 else "goal_completion")
        for n in range(2001)
    ]
    result_df = attribution.attribute_markov(
        deliveries(spark, WEB, journeys).withColumn("channel_type", F.col("visitor_id"))
    )
    assert collect_sorted_values(result_df, "attributed_conversions") == pytest.approx(
        [0] * 1334 + [1] * 667
    )
