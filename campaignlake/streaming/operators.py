"""Stream deduplication and joins backed by tables instead of streaming state, so late data is never dropped."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import (
    DAY,
    SECOND,
    elapsed_time,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from campaignlake.operators.bloom import build_bloom_filter
from campaignlake.operators.dedup import top_n_per_key
from campaignlake.quality.rules import NotNull
from campaignlake.sources.inputs import ARRIVAL_ORDER
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import Table
from campaignlake.streaming.journal import (
    BATCH_COLUMN,
    Journal,
    Marks,
    run_available_now,
)

_ADDED_IN_COLUMN = "_added_in"


def deduplicate_stream(
    lake: Lakehouse, name: str, stream: DataFrame, feed: Feed, columns: Sequence[str]
) -> Journal:
    """Keep the key and ``columns`` of the first complete delivery per key, dropping duplicates however late.

    Results are stored in the table ``silver.<name>``. Each batch scans only that table's key columns,
    and shuffles only the existing keys that pass a Bloom filter of the batch's keys.
    """
    table = lake.table(f"silver.{name}")

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        base = table.version()
        first_arrivals = top_n_per_key(
            batch_df,
            feed.key,
            list(map(F.col, (BATCH_COLUMN, *ARRIVAL_ORDER))),
            1,
            "_rank",
        )
        if base.folders:
            existing = table.read().filter(
                build_bloom_filter(batch_df, feed.key, batch_df.count())
            )
            first_arrivals = first_arrivals.join(existing, list(feed.key), "left_anti")
        table.swap(
            base,
            (),
            first_arrivals.select(*feed.key, *columns, BATCH_COLUMN),
            "WRITE",
            marks,
        )

    complete, _ = NotNull(feed.required).split(stream)
    journal = run_available_now(
        lake,
        name,
        complete.select(*dict.fromkeys([*feed.key, *columns, *ARRIVAL_ORDER])),
    )
    journal.fold_into(table, process_batch)
    return Journal(name, table.read(), journal.newest)


def append_events_by_date(events: Journal, table: Table, condition: Column) -> None:
    """Append new events matching ``condition`` by ``event_date``, tagged with the table version that adds them."""

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        base = table.version()
        new_events = batch_df.filter(condition).withColumns(
            {
                "event_date": utc_date("event_ts"),
                _ADDED_IN_COLUMN: F.lit(base.version + 1),
            }
        )
        table.swap(
            base, (), table.balanced(new_events.drop(BATCH_COLUMN)), "WRITE", marks
        )

    events.fold_into(table, process_batch)


def append_incremental_join(
    target: Table, clicks: Table, goals: Table, max_delay: timedelta
) -> None:
    """Join the rows added by ``append_events_by_date`` since the last call, reading only partitions in range.

    New clicks are joined to all goals, and old clicks to new goals, so each pair is appended exactly once.
    """
    base = target.version()
    max_delay_days = math.ceil(max_delay / DAY)
    source_versions = {
        source.name: source.version().version for source in (clicks, goals)
    }
    if base.marks == source_versions:
        return
    click_days, goal_days = (
        source.changed_partitions(base.marks.get(source.name, -1))
        for source in (clicks, goals)
    )
    is_new_click, is_new_goal = (
        F.col(_ADDED_IN_COLUMN) > base.marks.get(source.name, -1)
        for source in (clicks, goals)
    )

    def read_partitions_in_range(
        source: Table, days: set[date], direction: int
    ) -> DataFrame:
        day_ordinals = {
            day.toordinal() + direction * offset
            for day in days
            for offset in range(max_delay_days + 1)
        }
        return source.read(
            [day for day in source.partitions() if day.toordinal() in day_ordinals]
        )

    new_click_matches = join_clicks_to_goals(
        clicks.read(click_days).filter(is_new_click),
        read_partitions_in_range(goals, click_days, 1),
        max_delay,
    )
    old_clicks = read_partitions_in_range(clicks, goal_days, -1).filter(~is_new_click)
    old_click_matches = join_clicks_to_goals(
        old_clicks, goals.read(goal_days).filter(is_new_goal), max_delay
    )
    target.swap(
        base,
        (),
        target.balanced(new_click_matches.union(old_click_matches)),
        "WRITE",
        source_versions,
    )


def join_clicks_to_goals(
    clicks: DataFrame, goals: DataFrame, max_delay: timedelta, num_buckets: int = 4
) -> DataFrame:
    """Join each email click to every goal that the same visitor completes at most ``max_delay`` later.

    The join key is the visitor and a time bucket of width ``max_delay / num_buckets``; each click is
    exploded into every bucket it could match. This spreads a high-volume visitor over many tasks to
    reduce skew, and a click is only compared with goals that are close to it in time.
    """
    bucket_width = max_delay / num_buckets
    click_bucket = period_number("event_ts", bucket_width)
    bucketed_clicks = clicks.select(
        "engagement_id",
        "visitor_id",
        "email_campaign_id",
        F.col("event_ts").alias("click_ts"),
        F.explode(F.sequence(click_bucket, click_bucket + num_buckets)).alias("period"),
    )
    bucketed_goals = goals.select(
        "event_id",
        "visitor_id",
        F.col("event_ts").alias("goal_ts"),
        period_number("event_ts", bucket_width).alias("period"),
    )
    return (
        bucketed_clicks.join(bucketed_goals, ["visitor_id", "period"])
        .filter(micros_between("click_ts", "goal_ts").between(0, to_micros(max_delay)))
        .select(
            "engagement_id",
            "event_id",
            "visitor_id",
            "email_campaign_id",
            "click_ts",
            "goal_ts",
        )
        .withColumn("seconds_to_goal", elapsed_time("click_ts", "goal_ts", SECOND))
    )
