"""Streaming jobs. Each call processes any newly arrived files and returns the job's updated table.

Results do not depend on how the input is split across calls or micro-batches, or on where a job was stopped.
"""

from datetime import timedelta
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.analytics.web import SESSION_GAP
from campaignlake.feeds import CRM, EMAIL, LEAD_STAGES, WEB, Feed, is_goal, stage_order
from campaignlake.functions.dates import (
    DAY,
    HOUR,
    elapsed_time,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from campaignlake.operators.joins import stack
from campaignlake.operators.sessions import merge_intervals
from campaignlake.plans import bronze, silver
from campaignlake.quality.catalog import (
    CAMPAIGN_IS_KNOWN,
    CAMPAIGN_TABLE,
    STAGE_IS_KNOWN,
)
from campaignlake.quality.rules import NotNull
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import ARRIVAL_ORDER
from campaignlake.sources.landing import landing_day, with_line_numbers, scan_stream
from campaignlake.sources.records import parse_lines
from campaignlake.storage.files import make_folder
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.merge import merge
from campaignlake.storage.table import Table
from campaignlake.streaming.inbox import arrivals, build_stream_reader
from campaignlake.streaming.journal import BATCH_COLUMN, Marks, run_available_now
from campaignlake.streaming.operators import (
    append_incremental_join,
    append_events_by_date,
    deduplicate_stream,
)

LATE_AFTER_HOURS = 3


def ingest_files(
    lake: Lakehouse, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest a feed's newly landed files through bronze into silver.

    Lines from files outside a date folder are quarantined as bad records and raise an alert.
    """
    make_folder(lake.spark, lake.landing(feed))
    lines = scan_stream(build_stream_reader(lake, files_per_batch), lake.landing(feed))
    journal = run_available_now(
        lake,
        f"{feed.name}_files",
        parse_lines(lines, feed, keep_text=landing_day().isNull()),
    )
    table = lake.silver(feed)

    def process_batch(parsed: DataFrame, marks: Marks) -> None:
        records, malformed = bronze.split_lines(
            bronze.quarantine_misplaced_lines(lake, feed, with_line_numbers(parsed)),
            feed,
        )
        bronze.load(
            lake,
            feed,
            records,
            malformed,
            portion=f"arrivals after batch {journal.taken_by(table)}",
        )
        valid_records, _ = bronze.split_valid_and_quarantined(
            bronze.validate_records(lake, feed, records)
        )
        silver.merge_records(lake, feed, valid_records, lake.campaigns.read(), marks)

    journal.fold_into(table, process_batch)
    return table.read()


def deduplicate_web(lake: Lakehouse, files_per_batch: int | None = None) -> DataFrame:
    """Deduplicate web events, keeping the first arrival. Unlike in silver, later corrections are ignored."""
    columns = [name for name in (*WEB.fields, *ARRIVAL_ORDER) if name not in WEB.key]
    return deduplicate_stream(
        lake, "first_web_events", arrivals(lake, WEB, files_per_batch), WEB, columns
    ).read()


def validate_leads(
    lake: Lakehouse, campaigns: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Quarantine incomplete lead records, and flag unknown stages and campaigns on the rest.

    Each group is written to its own table. Return their union, with ``route`` identifying the group.
    """
    complete, incomplete = NotNull(CRM.required).split(
        arrivals(lake, CRM, files_per_batch)
    )
    flagged = STAGE_IS_KNOWN.flag(complete, "unknown_stage")
    flagged = CAMPAIGN_IS_KNOWN.flag(
        flagged, "unknown_campaign", {CAMPAIGN_TABLE: campaigns}
    )
    routes = {"clean": flagged, "quarantine": incomplete}

    def write_route(route: str) -> DataFrame:
        return (
            run_available_now(lake, f"leads_{route}", routes[route])
            .read()
            .withColumn("route", F.lit(route))
        )

    return stack(run_concurrently(lake.spark, write_route, routes))


def count_email_hourly(
    lake: Lakehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain email counts per event-time hour, campaign and type. Late events are also counted separately."""
    table = lake.table(
        "gold.email_hourly_counts", partition_by="day", sort_by="hour_start"
    )
    key_columns = ["day", "hour_start", "email_campaign_id", "event_type"]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in ("events", "late_events")]
        )

    def process_batch(events: DataFrame, marks: Marks) -> None:
        is_late = elapsed_time("event_ts", "landed_at", HOUR) > LATE_AFTER_HOURS
        bucketed = events.withColumns(
            {"day": utc_date("event_ts"), "hour_start": period_start("event_ts", HOUR)}
        )
        counts = bucketed.select(
            *key_columns,
            F.lit(1).alias("events"),
            is_late.cast("int").alias("late_events"),
        )
        merge(table, counts, key_columns, sum_counts, marks=marks)

    stream = arrivals(lake, EMAIL, files_per_batch)
    columns = [*key_columns[2:], "event_ts", "landed_at"]
    deduplicate_stream(lake, "counted_email", stream, EMAIL, columns).fold_into(
        table, process_batch
    )
    return table.read().drop("day")


def build_sessions(
    lake: Lakehouse, files_per_batch: int | None = None, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize web events per visitor by inactivity gap, including sessions that are still open.

    A late event may extend or merge existing sessions. Only that visitor's sessions within ``gap``
    of the event are recombined, and only the partitions for their start dates are rewritten.
    """
    table = lake.table(
        "silver.web_sessions", partition_by="day", sort_by="session_start"
    )
    start_date = utc_date("session_start")
    gaps_micros = [
        micros_between(f"{a}.session_end", f"{b}.session_start")
        for a, b in permutations(("stored", "change"))
    ]

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals, "visitor_id", gap, ["events", "goal_completions"]
        ).withColumn("day", start_date)

    def process_batch(events: DataFrame, marks: Marks) -> None:
        intervals = events.select(
            "visitor_id",
            F.col("event_ts").alias("session_start"),
            F.col("event_ts").alias("session_end"),
            F.lit(1).alias("events"),
            is_goal().cast("int").alias("goal_completions"),
        )
        is_within_gap = F.greatest(*gaps_micros) <= to_micros(gap)
        merge(
            table,
            intervals.withColumn("day", start_date),
            ["visitor_id"],
            merge_sessions,
            moves=True,
            meets=is_within_gap,
            marks=marks,
        )

    stream = arrivals(lake, WEB, files_per_batch)
    columns = ["visitor_id", "event_ts", "event_type"]
    deduplicate_stream(lake, "session_events", stream, WEB, columns).fold_into(
        table, process_batch
    )
    return table.read().drop("day")


def track_lead_stages(lake: Lakehouse, files_per_batch: int | None = None) -> DataFrame:
    """Maintain one row per lead with its latest stage. A late-arriving change never overwrites a newer one."""
    table = lake.table("silver.lead_current_stage", partition_by="day")
    state_columns = [
        "stage",
        "stage_change_ts",
        "campaign_id",
        "deal_value_usd",
        "owner_region",
        *ARRIVAL_ORDER,
        "day",
    ]

    def get_latest_stages(leads: DataFrame) -> DataFrame:
        latest_state = F.max_by(
            F.struct(*state_columns),
            F.struct("stage_change_ts", stage_order(), *ARRIVAL_ORDER),
        )
        summary = leads.groupBy("lead_id").agg(
            latest_state.alias("newest"), F.min("first_seen_ts").alias("first_seen_ts")
        )
        return summary.select("lead_id", "newest.*", "first_seen_ts")

    def process_batch(changes: DataFrame, marks: Marks) -> None:
        leads = changes.drop(BATCH_COLUMN).withColumn(
            "first_seen_ts", F.col("stage_change_ts")
        )
        merge(table, leads, ["lead_id"], get_latest_stages, moves=True, marks=marks)

    complete, _ = NotNull(CRM.required).split(arrivals(lake, CRM, files_per_batch))
    changes = complete.filter(F.col("stage").isin(*LEAD_STAGES)).withColumn(
        "day", CRM.event_date()
    )
    run_available_now(
        lake, "lead_changes", changes.select("lead_id", *state_columns)
    ).fold_into(table, process_batch)
    return table.read().drop(*ARRIVAL_ORDER, "day")


def match_clicks_to_goals(
    lake: Lakehouse, files_per_batch: int | None = None, max_delay: timedelta = DAY
) -> DataFrame:
    """Join email clicks to the goals that follow them, regardless of arrival order or lateness."""
    sources = {
        "email_clicks": (EMAIL, "click", ["email_campaign_id"]),
        "web_goals": (WEB, "goal_completion", []),
    }

    def ingest_source(name: str) -> Table:
        feed, event_type, extra_columns = sources[name]
        columns = ["visitor_id", "event_ts", "event_type", *extra_columns]
        events = deduplicate_stream(
            lake,
            f"seen_for_{name}",
            arrivals(lake, feed, files_per_batch),
            feed,
            columns,
        )
        table = lake.table(f"silver.{name}", partition_by="event_date")
        append_events_by_date(events, table, F.col("event_type") == event_type)
        return table

    clicks, goals = run_concurrently(lake.spark, ingest_source, sources)
    target = lake.table("gold.clicks_to_goals", inputs=(clicks.name, goals.name))
    append_incremental_join(target, clicks, goals, max_delay)
    return target.read()
