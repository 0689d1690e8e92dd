"""Sessionisation by inactivity gap.

Time is bucketed into slices no longer than the gap, so all of a key's rows that start in one slice
belong to the same session. Rows are pre-aggregated per key and slice, and only those aggregates are
sorted per key, so even a hot key has at most one row to sort per time slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions.dates import to_micros, micros_between, period_number
from campaignlake.operators.timeline import SLICE_WIDTH


def merge_intervals(
    intervals: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's (session_start, session_end) intervals at most ``gap`` apart, summing ``sum_columns``.

    An event is a zero-length interval, so this can both build new sessions and extend existing ones.
    """
    sessions = _aggregate_time_slices(intervals, key, gap, sum_columns).groupBy(
        key, "session_start"
    )
    return sessions.agg(
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )


def number_sessions(
    events: DataFrame, key: str, time_column: str, tiebreaker: str, gap: timedelta
) -> DataFrame:
    """Add ``session_no`` (1-based per key), ``session_start`` and ``event_no`` (1-based per session)."""
    intervals = events.withColumns(
        {
            "session_start": F.col(time_column),
            "session_end": F.col(time_column),
            "_events": F.lit(1),
        }
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    earlier_events = F.col("_earlier_events")
    earlier_in_session = earlier_events - F.max(
        F.when(F.col("_opens"), earlier_events)
    ).over(key_window)
    slices = (
        _aggregate_time_slices(intervals, key, gap, ["_events"])
        .withColumn(
            "_earlier_events", F.sum("_events").over(key_window) - F.col("_events")
        )
        .select(
            key,
            "_slice",
            F.count_if("_opens").over(key_window).alias("session_no"),
            "session_start",
            earlier_in_session.alias("_earlier_in_session"),
        )
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(time_column, tiebreaker)
    )
    ranked = events.withColumn("_slice", _time_slice_id(time_column, gap)).withColumn(
        "_place", rank_in_slice
    )
    event_no = F.col("_earlier_in_session") + F.col("_place")
    return ranked.join(slices, [key, "_slice"], "left").select(
        *events.columns, "session_no", "session_start", event_no.alias("event_no")
    )


def _time_slice_id(time_column: str, gap: timedelta) -> Column:
    return period_number(time_column, min(gap, SLICE_WIDTH))


def _aggregate_time_slices(
    intervals: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key and slice, with its session's start time and a new-session flag."""
    slices = intervals.groupBy(
        key, _time_slice_id("session_start", gap).alias("_slice")
    ).agg(
        F.min("session_start").alias("_first"),
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    last_activity = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(last_activity, "_first") > to_micros(gap), F.lit(True)
    )
    session_start = F.max(F.when(F.col("_opens"), F.col("_first"))).over(key_window)
    return slices.withColumn("_opens", is_new_session).withColumn(
        "session_start", session_start
    )
