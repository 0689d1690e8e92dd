"""Registry of marketing feeds with their schemas, required columns and natural keys."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlake.functions.dates import timestamp_in_days, date_in_days, utc_date
from campaignlake.operators.joins import stack
from campaignlake.schemas import DATE, DOUBLE, INT, TEXT, TIMESTAMP, build_schema

# Allowed values. Lead stages are listed in funnel order.
LEAD_STAGES = ("new", "mql", "sql", "opportunity", "closed_won", "closed_lost")
EMAIL_EVENT_TYPES = ("send", "open", "click", "unsubscribe", "bounce")

FUNNEL_STAGES = LEAD_STAGES[:5]
CLOSED_STAGES = LEAD_STAGES[4:]


class UnknownSourceError(ValueError):
    """Raised when a source has no registered schema, so its files cannot be read safely."""


@dataclass(frozen=True)
class Feed:
    """Schema and ingestion metadata for a source. If ``file_format`` is None, the control table must provide it."""

    name: str
    file_format: str | None
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...]
    event_time: str | None
    campaign_column: str | None

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()

    def event_date(self) -> Column:
        """Return a record's UTC event date, regardless of its arrival time."""
        if self.schema[self.event_time].dataType == DATE:
            return F.col(self.event_time)
        return utc_date(self.event_time)

    def happened_on(self, days: Sequence[date]) -> Column:
        """Return a filter for event dates in ``days`` that supports Parquet predicate pushdown."""
        if self.schema[self.event_time].dataType == DATE:
            return date_in_days(F.col(self.event_time), days)
        return timestamp_in_days(self.event_time, days)


ADS = Feed(
    name="ad_campaign_performance",
    file_format="json",
    schema=build_schema(
        campaign_id=TEXT,
        channel=TEXT,
        report_date=DATE,
        impressions=INT,
        clicks=INT,
        spend_usd=DOUBLE,
        conversions=INT,
        currency=TEXT,
    ),
    required=("campaign_id", "channel", "report_date"),
    key=("campaign_id", "channel", "report_date"),
    event_time="report_date",
    campaign_column="campaign_id",
)

WEB = Feed(
    name="web_analytics_events",
    file_format="json",
    schema=build_schema(
        event_id=TEXT,
        visitor_id=TEXT,
        session_id=TEXT,
        event_ts=TIMESTAMP,
        event_type=TEXT,
        page_url=TEXT,
        utm_campaign_id=TEXT,
        utm_channel=TEXT,
        country_code=TEXT,
    ),
    required=("event_id", "visitor_id", "event_ts"),
    key=("event_id",),
    event_time="event_ts",
    campaign_column="utm_campaign_id",
)

CRM = Feed(
    name="crm_leads_opportunities",
    file_format="json",
    schema=build_schema(
        lead_id=TEXT,
        opportunity_id=TEXT,
        campaign_id=TEXT,
        stage=TEXT,
        stage_change_ts=TIMESTAMP,
        deal_value_usd=DOUBLE,
        owner_region=TEXT,
    ),
    required=("lead_id", "stage", "stage_change_ts"),
    key=("lead_id", "stage", "stage_change_ts"),
    event_time="stage_change_ts",
    campaign_column="campaign_id",
)

EMAIL = Feed(
    name="email_campaign_engagement",
    file_format="csv",
    schema=build_schema(
        engagement_id=TEXT,
        email_campaign_id=TEXT,
        visitor_id=TEXT,
        event_type=TEXT,
        event_ts=TIMESTAMP,
        linked_ad_campaign_id=TEXT,
    ),
    required=("engagement_id", "email_campaign_id", "event_ts"),
    key=("engagement_id",),
    event_time="event_ts",
    campaign_column="linked_ad_campaign_id",
)

# Deals closed on the website share the CRM schema, but no mart reads them.
ONLINE_DEALS = replace(CRM, name="crm_online_deals")

FEEDS = (ADS, WEB, CRM, EMAIL)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def union_feed_reports(
    build_report: Callable[[Feed], DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Build a report for each feed and union the results, with the feed name in a leading ``source_name`` column."""
    return stack(
        build_report(feed).select(F.lit(feed.name).alias("source_name"), "*")
        for feed in feeds
    )


def is_goal() -> Column:
    """Return whether a web event is a goal completion. The result is never null."""
    return F.col("event_type").eqNullSafe("goal_completion")


def is_won() -> Column:
    """Return whether a record's stage is ``closed_won``."""
    return F.col("stage") == "closed_won"


def stage_order() -> Column:
    """Return the zero-based index of a record's stage in ``LEAD_STAGES``, or null for an unknown stage."""
    return F.coalesce(
        *[
            F.when(F.col("stage") == stage, index)
            for index, stage in enumerate(LEAD_STAGES)
        ]
    )
