"""Test the generic operators against brute-force implementations, using random rows with many ties."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlake.operators.changes import compare_by_key, diff_rows
from campaignlake.operators.dedup import keep_latest
from campaignlake.operators.graph import connected_components, shortest_path_lengths
from campaignlake.operators.quantiles import exact_quantiles
from campaignlake.operators.sessions import merge_intervals, number_sessions
from campaignlake.operators.timeline import (
    Timeline,
    running_max,
    running_sum,
    with_range_sums,
)
from campaignlake.schemas import (
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
    create_small_dataframe,
)
from tests.builders import at
from tests.comparison import collect_sorted_values

SESSION_GAP = timedelta(minutes=30)
PAIR_SCHEMA = build_schema(a=LONG, b=LONG)


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "id": event_id,
            "key": rng.choice("aaabc"),
            "time": at(
                1,
                minutes=15 * rng.randrange(120),
                microseconds=rng.choice([0, 0, 1, -1]),
            ),
            "value": rng.choice([None, 0, 1, 5, -2]),
        }
        for event_id in range(200)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    return create_small_dataframe(
        spark, events, build_schema(id=LONG, key=TEXT, time=TIMESTAMP, value=LONG)
    )


def pairs(spark, rows):
    return create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in rows], PAIR_SCHEMA
    )


def get_related_values(events, row, predicate) -> list[int]:
    return [
        e["value"]
        for e in events
        if e["key"] == row["key"] and e["value"] is not None and predicate(e, row)
    ]


@pytest.mark.parametrize(
    ("method", "ties", "related"),
    [
        ("through", [], lambda other, row: other["time"] <= row["time"]),
        ("before", [], lambda other, row: other["time"] < row["time"]),
        (
            "before",
            ["id"],
            lambda other, row: (other["time"], other["id"]) < (row["time"], row["id"]),
        ),
    ],
)
@pytest.mark.parametrize("width", [timedelta(minutes=7), timedelta(hours=5)])
def test_running_aggregates_are_independent_of_slice_width(
    frame, events, method, ties, related, width
):
    aggregate = getattr(Timeline.of(["key"], "time", ties, width), method)
    result_df = aggregate(
        frame, total=running_sum(F.col("value")), peak=running_max(F.col("value"))
    )
    window_values = [get_related_values(events, row, related) for row in events]
    expected = [
        (event_id, sum(values), max(values, default=None))
        for event_id, values in enumerate(window_values)
    ]
    assert collect_sorted_values(result_df, "id", "total", "peak") == expected


def test_range_sums_include_both_bounds(frame, events):
    lookback = timedelta(hours=2)
    lookahead = timedelta(minutes=15)
    result_df = with_range_sums(
        frame, frame, ["key"], "time", {"near": F.col("value")}, lookback, lookahead
    )
    expected = [
        (
            row["id"],
            sum(
                get_related_values(
                    events,
                    row,
                    lambda other, current: -lookback
                    <= other["time"] - current["time"]
                    <= lookahead,
                )
            ),
        )
        for row in events
    ]
    assert collect_sorted_values(result_df, "id", "near") == expected


def brute_force_sessions(events) -> list[list[dict]]:
    sessions = []
    for event in sorted(events, key=lambda e: (e["key"], e["time"], e["id"])):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous
            and previous["key"] == event["key"]
            and event["time"] - previous["time"] <= SESSION_GAP
        ):
            sessions[-1].append(event)
        else:
            sessions.append([event])
    return sessions


def test_session_numbering_matches_brute_force(frame, events):
    sessions = brute_force_sessions(events)
    expected = [
        (
            event["id"],
            sum(s[0]["key"] == event["key"] for s in sessions[: index + 1]),
            event_no,
        )
        for index, session in enumerate(sessions)
        for event_no, event in enumerate(session, start=1)
    ]
    result_df = number_sessions(frame, "key", "time", "id", SESSION_GAP)
    assert collect_sorted_values(result_df, "id", "session_no", "event_no") == sorted(
        expected
    )


def test_sessions_can_be_built_incrementally(frame, events):
    intervals_df = frame.withColumns(
        {
            "session_start": F.col("time"),
            "session_end": F.col("time"),
            "events": F.lit(1),
        }
    )
    first_batch_df = merge_intervals(
        intervals_df.filter("id < 120"), "key", SESSION_GAP, ["events"]
    )
    merged_df = merge_intervals(
        first_batch_df.unionByName(intervals_df.filter("id >= 120"), True),
        "key",
        SESSION_GAP,
        ["events"],
    )
    expected = [
        (
            s[0]["key"],
            s[0]["time"].replace(tzinfo=None),
            s[-1]["time"].replace(tzinfo=None),
            len(s),
        )
        for s in brute_force_sessions(events)
    ]
    assert (
        collect_sorted_values(
            merged_df, "key", "session_start", "session_end", "events"
        )
        == expected
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        1: [7],
        2: [-4, 9],
        3: [5] * 9,
        4: [rng.randrange(-40, 400) for _ in range(301)],
    }
    df = pairs(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
    )
    result_df = exact_quantiles(
        df,
        ["a"],
        "b",
        {"low": 0.0, "half": 0.5, "most": 0.9, "top": 1.0},
        slice_width=16,
    )
    for key, *stats in collect_sorted_values(result_df, *result_df.columns):
        values = groups[key]
        assert stats == pytest.approx(
            [len(values), np.mean(values), *np.quantile(values, [0, 0.5, 0.9, 1])]
        )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    star = [(50, node) for node in range(10, 60)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges = [*pairwise(chain), *star, *cycle, (7, 7), (8, None)]
    expected = [
        (2, 1),
        (3, 1),
        *[(node, 10) for node in range(11, 60)],
        *[(node, 100) for node in range(101, 400)],
    ]
    assert (
        collect_sorted_values(
            connected_components(pairs(spark, edges)), "node", "component"
        )
        == expected
    )


def make_layered_graph(layers: int, width: int) -> list[tuple[int, int]]:
    """Build a layered graph with so many paths between node pairs that path doubling would be inefficient."""
    nodes = range(layers * width)
    return [(a, b) for a in nodes for b in nodes if b // width == a // width + 1]


@pytest.mark.parametrize(
    "edges",
    [
        [*pairwise(range(20)), (19, 12), (2, 9), (9, 9), (30, 5), (30, 5)],
        make_layered_graph(layers=7, width=30),
    ],
    ids=["chain with a cycle", "dense"],
)
def test_shortest_path_lengths_match_breadth_first_search(spark, edges):
    expected = []
    for source in {a for a, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(source, target, hops) for target in frontier]
    assert collect_sorted_values(
        shortest_path_lengths(pairs(spark, edges)), "source", "target", "hops"
    ) == sorted(expected)


def test_keep_latest_treats_null_keys_as_equal_and_null_as_oldest(spark):
    df = pairs(spark, [(1, None), (1, -5), (1, -5), (None, 1), (None, 2), (2, None)])
    assert collect_sorted_values(keep_latest(df, ["a"], ["b"]), "a", "b") == [
        (None, 2),
        (1, -5),
        (2, None),
    ]


def test_diff_rows_counts_duplicates(spark):
    old_df = pairs(spark, [(1, None), (2, 2), (2, 2), (2, 2)])
    new_df = pairs(spark, [(1, None), (2, 2), (3, 3)])
    assert collect_sorted_values(diff_rows(old_df, new_df), "side", "a", "copies") == [
        ("added", 3, 1),
        ("removed", 2, 2),
    ]
    assert diff_rows(old_df, old_df).isEmpty()


def test_compare_by_key_distinguishes_null_value_from_missing_row(spark):
    old_df = pairs(spark, [(1, None), (2, None), (3, None)])
    new_df = pairs(spark, [(2, None), (3, 0), (4, None)])
    assert collect_sorted_values(
        compare_by_key(old_df, new_df, ["a"], ["b"]), "a", "change", "changed_columns"
    ) == [
        (1, "deleted", None),
        (2, "unchanged", None),
        (3, "updated", "b"),
        (4, "inserted", None),
    ]
