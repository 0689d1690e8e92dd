"""Read input tables with explicit schemas from a folder that has one Parquet file or directory per table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlake.enrichment import enrich_with_campaign
from campaignlake.feeds import Feed
from campaignlake.functions.dates import Days, normalize_run_dates
from campaignlake.operators.dedup import keep_latest
from campaignlake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TEXT_LIST,
    TIMESTAMP,
    build_schema,
)

# Metadata columns delivered alongside a feed's registered fields, and the sort key for arrival order.
DELIVERY_METADATA_SCHEMA = build_schema(dt=DATE, landed_at=TIMESTAMP, arrival_no=LONG)
ARRIVAL_ORDER = ("dt", "arrival_no")

CAMPAIGNS_SCHEMA = build_schema(
    campaign_id=TEXT,
    campaign_name=TEXT,
    channel_type=TEXT,
    budget_usd=DOUBLE,
    start_date=TEXT,
    end_date=TEXT,
)
CAMPAIGN_CHANGES_SCHEMA = build_schema(
    build_schema(change_id=LONG), CAMPAIGNS_SCHEMA, changed_at=TIMESTAMP
)
LINES_SCHEMA = build_schema(
    source_name=TEXT, dt=DATE, file_name=TEXT, line_no=INT, line=TEXT
)
CONTROL_SCHEMA = build_schema(source_name=TEXT, file_format=TEXT, is_active=INT)
LEGACY_CRM_SCHEMA = build_schema(
    row_id=LONG,
    lead_id=TEXT,
    opportunity_id=TEXT,
    campaign_id=TEXT,
    stage_code=TEXT,
    stage_change_ts=TIMESTAMP,
    deal_value_usd=DOUBLE,
    owner_region=TEXT,
    contact_email=TEXT,
    notes=TEXT,
    cdc_flag=TEXT,
    last_updated_dt=TIMESTAMP,
)
AUDIT_EVENTS_SCHEMA = build_schema(
    event_ts=TEXT,
    job_name=TEXT,
    activity=TEXT,
    status=TEXT,
    row_count=LONG,
    details=TEXT,
    run_id=TEXT,
    source_name=TEXT,
    run_date=DATE,
)
COMMITS_SCHEMA = build_schema(
    table_name=TEXT,
    version=LONG,
    committed_at=TIMESTAMP,
    operation=TEXT,
    user_name=TEXT,
    rows_written=LONG,
    input_tables=TEXT_LIST,
)


def build_delivery_schema(feed: Feed) -> StructType:
    return build_schema(feed.schema, DELIVERY_METADATA_SCHEMA)


def collect_delivery_days(df: DataFrame) -> list[date]:
    """Return the distinct ``dt`` values in ascending order. Safe to collect, as there is only one row per day."""
    return sorted(day for (day,) in df.select("dt").distinct().collect())


def resolve_load_days(df: DataFrame, days: Days | None) -> list[date]:
    """Return the requested days, or all delivery dates in ``df`` if ``days`` is None."""
    return collect_delivery_days(df) if days is None else normalize_run_dates(days)


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``folder``, each stored as ``<table name>.parquet``."""

    spark: SparkSession
    folder: str

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return a feed's records as delivered, without validation or deduplication."""
        return self._read(feed.name, build_delivery_schema(feed))

    def complete(self, feed: Feed) -> DataFrame:
        """Return the delivered records whose required fields are all non-null."""
        return self.deliveries(feed).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in feed.required)
        )

    def current(self, feed: Feed) -> DataFrame:
        """Return the latest complete record per natural key, matching silver after all deliveries are merged."""
        return keep_latest(self.complete(feed), feed.key, ARRIVAL_ORDER)

    def enriched(self, feed: Feed) -> DataFrame:
        """Return the current records enriched with campaign name and channel type."""
        return enrich_with_campaign(
            self.current(feed), self.campaigns(), feed.campaign_column
        )

    def lines(self, feed: Feed | None = None) -> DataFrame:
        """Return the raw files that have not been landed yet, one row per line. Defaults to all sources."""
        lines_df = self._read("landing_lines", LINES_SCHEMA)
        return lines_df.filter(F.col("source_name") == feed.name) if feed else lines_df

    def campaigns(self) -> DataFrame:
        return self._read("dim_campaign", CAMPAIGNS_SCHEMA)

    def campaign_changes(self) -> DataFrame:
        return self._read("campaign_changes", CAMPAIGN_CHANGES_SCHEMA)

    def control(self) -> DataFrame:
        return self._read("active_sources", CONTROL_SCHEMA)

    def legacy_crm(self) -> DataFrame:
        return self._read("legacy_lead_opportunity", LEGACY_CRM_SCHEMA)

    def audit_events(self, table: str = "audit_log") -> DataFrame:
        return self._read(table, AUDIT_EVENTS_SCHEMA)

    def commits(self) -> DataFrame:
        return self._read("table_history", COMMITS_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
