"""Web session, retention and landing page reports. High-volume visitor IDs are not special-cased."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.enrichment import enrich_with_campaign
from campaignlake.feeds import WEB, is_goal
from campaignlake.functions.dates import week_start
from campaignlake.functions.text import page_path
from campaignlake.operators.dedup import top_n_per_key
from campaignlake.operators.graph import connected_components
from campaignlake.operators.joins import lookup_join
from campaignlake.operators.sessions import number_sessions
from campaignlake.storage.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(web: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events by inactivity gap, deriving missing session IDs from the visitor ID and session number."""
    events = materialize(web.select("event_id", "visitor_id", "event_ts", "session_id"))
    fallback_session_id = F.concat_ws("#", "visitor_id", "session_no")
    return number_sessions(events, "visitor_id", "event_ts", "event_id", gap).select(
        "event_id",
        "visitor_id",
        "event_ts",
        F.col("session_no").alias("visit_no"),
        F.col("session_start").alias("visit_start"),
        "event_no",
        F.when(F.col("session_id") != "", F.col("session_id"))
        .otherwise(fallback_session_id)
        .alias("session_id"),
    )


def get_session_entries(web: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first event's timestamp, ID and ``columns``, plus a ``converted`` flag, per non-empty session ID."""
    return (
        web.filter(F.col("session_id") != "")
        .groupBy("session_id")
        .agg(
            F.min(F.struct("event_ts", "event_id", *columns)).alias("first"),
            F.bool_or(is_goal()).alias("converted"),
        )
        .select("session_id", "first.*", "converted")
    )


def get_top_landing_pages(
    web: DataFrame, campaigns: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` landing pages by session count for each channel type, with their conversion rates."""
    sessions = get_session_entries(
        web.withColumn("page", page_path("page_url")), ["page", "utm_campaign_id"]
    )
    campaign_pages = (
        sessions.filter(F.col("page").isNotNull())
        .groupBy("utm_campaign_id", "page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("converted").alias("converted_sessions"),
        )
    )
    channel_pages = (
        enrich_with_campaign(campaign_pages, campaigns, "utm_campaign_id")
        .groupBy("channel_type", "page")
        .agg(*[F.sum(name).alias(name) for name in ("sessions", "converted_sessions")])
    )
    ranked = top_n_per_key(
        channel_pages,
        ["channel_type"],
        [F.desc("sessions"), F.asc("page")],
        top_n,
        "page_rank",
    )
    conversion_rate = (F.col("converted_sessions") / F.col("sessions")).alias(
        "conversion_rate"
    )
    return ranked.select(
        "channel_type",
        "page_rank",
        "page",
        "sessions",
        "converted_sessions",
        conversion_rate,
    )


def build_retention_cohorts(web: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute weekly visitor retention by acquisition week and channel type."""
    visitor_weeks = web.groupBy(
        "visitor_id", week_start(WEB.event_date()).alias("week")
    ).agg(
        F.min(F.struct("event_ts", "event_id", "utm_campaign_id"))[
            "utm_campaign_id"
        ].alias("utm_campaign_id")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("week")
    cohort_activity = visitor_weeks.select(
        "week",
        F.first("week").over(visitor_window).alias("cohort_week"),
        F.first("utm_campaign_id").over(visitor_window).alias("utm_campaign_id"),
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        enrich_with_campaign(
            cohort_activity.groupBy(
                "cohort_week", "utm_campaign_id", week_offset
            ).count(),
            campaigns,
            "utm_campaign_id",
        )
        .groupBy("cohort_week", "channel_type", "week_offset")
        .agg(F.sum("count").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(
                Window.partitionBy("cohort_week", "channel_type")
            ),
        )
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )


def resolve_visitor_identities(web: DataFrame) -> DataFrame:
    """Group visitor IDs into connected components by shared sessions, using each component's minimum ID as ``person_id``."""
    visitor_sessions = materialize(web.select("visitor_id", "session_id").distinct())
    # Link each visitor to the session's minimum visitor ID to avoid creating an edge for every pair.
    valid_sessions = visitor_sessions.filter(F.col("session_id") != "")
    shared_sessions = (
        valid_sessions.groupBy("session_id")
        .agg(F.min("visitor_id").alias("anchor"), F.count("*").alias("visitors"))
        .filter(F.col("visitors") > 1)
    )
    edges = lookup_join(
        valid_sessions, shared_sessions, ["session_id"], "inner"
    ).select("visitor_id", "anchor")
    components = connected_components(edges).toDF("visitor_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    identities = (
        visitor_sessions.select("visitor_id")
        .distinct()
        .join(components, "visitor_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "visitor_id"))
    )
    return (
        lookup_join(identities, component_sizes, ["person_id"])
        .fillna({"group_size": 1})
        .select(*identities.columns, "group_size")
    )
