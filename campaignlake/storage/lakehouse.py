"""Lakehouse table definitions: names, schemas and storage layout under a root folder."""

from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import SparkSession

from campaignlake.config import Config
from campaignlake.enrichment import CAMPAIGN_DEFAULTS
from campaignlake.feeds import Feed
from campaignlake.operators.joins import stack
from campaignlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from campaignlake.sources.inputs import AUDIT_EVENTS_SCHEMA, CAMPAIGNS_SCHEMA
from campaignlake.storage.files import list_subfolders
from campaignlake.storage.log import AppendOnlyLog
from campaignlake.storage.scratch import create_temp_folder
from campaignlake.storage.table import Table

LAYERS = ("bronze", "silver", "gold", "governance", "legacy")

# Ingestion metadata. ``_source_row`` is the record's position in ``_source_file``.
AUDIT_COLUMNS = build_schema(
    _ingest_ts=TIMESTAMP,
    _ingest_date=DATE,
    _source_file=TEXT,
    _source_row=LONG,
    _run_id=TEXT,
)

# Columns that identify a campaign's latest change, in order of precedence; null if unchanged since the initial load.
LAST_EDIT_SCHEMA = build_schema(changed_at=TIMESTAMP, change_id=LONG)

_RUN_METRICS_SCHEMA = build_schema(
    source_name=TEXT,
    dt=DATE,
    stage=TEXT,
    rows_in=LONG,
    rows_clean=LONG,
    rows_quarantined=LONG,
    rows_malformed=LONG,
    quarantine_ratio=DOUBLE,
    alert=BOOLEAN,
    portion=TEXT,
    logged_at=TIMESTAMP,
)
_ALERTS_SCHEMA = build_schema(
    kind=TEXT, source_name=TEXT, run_date=DATE, message=TEXT, logged_at=TIMESTAMP
)
_FINISHED_LOADS_SCHEMA = build_schema(
    source_name=TEXT, dt=DATE, finished_by=TEXT, logged_at=TIMESTAMP
)
_WITHDRAWALS_SCHEMA = build_schema(
    source_name=TEXT,
    dt=DATE,
    withdrawn_file=TEXT,
    withdrawn_row=LONG,
    old_event_date=DATE,
    action=TEXT,
    restored_file=TEXT,
    restored_row=LONG,
    restored_dt=DATE,
    new_event_date=DATE,
    logged_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Lakehouse:
    """The tables under a root folder accessible to all executors, plus the feed and rule config for their jobs."""

    spark: SparkSession
    root: str
    config: Config = field(default_factory=Config)

    @classmethod
    def scratch(cls, spark: SparkSession, config: Config | None = None) -> Self:
        """Create an empty lakehouse in the session's shared checkpoint folder, for the lifetime of the application."""
        return cls(spark, create_temp_folder(spark, "lakehouse"), config or Config())

    def table(self, name: str, **options) -> Table:
        return Table(self.spark, self.root, name, **options)

    def folder(self, *segments: str) -> str:
        return "/".join([self.root, *segments])

    def landing(self, feed: Feed) -> str:
        """Return the landing folder, whose ``dt=<date>`` subfolders hold the feed's raw files."""
        return self.folder("landing", feed.name)

    def bronze(self, feed: Feed) -> Table:
        """Return the bronze table: all complete records as delivered, including duplicates."""
        schema = build_schema(feed.schema, AUDIT_COLUMNS)
        return self.table(
            f"bronze.{feed.name}",
            schema=schema,
            partition_by="_ingest_date",
            sort_by=feed.event_time,
        )

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of records that are missing a required field or violate a quarantine rule."""
        schema = build_schema(
            feed.schema, AUDIT_COLUMNS, _quarantine_reason=TEXT, _missing_columns=TEXT
        )
        return self.table(
            f"bronze.{feed.name}_quarantine", schema=schema, sort_by="_ingest_date"
        )

    def bad_records(self, feed: Feed) -> Table:
        """Return the table of lines that failed to parse."""
        schema = build_schema(build_schema(line=TEXT, reason=TEXT), AUDIT_COLUMNS)
        return self.table(
            f"bronze.{feed.name}_bad_records", schema=schema, sort_by="_ingest_date"
        )

    def withdrawn(self, feed: Feed) -> Table:
        """Return the table of bronze records from faulty loads that were withdrawn (rolled back)."""
        return replace(self.bronze(feed), name=f"bronze.{feed.name}_withdrawn")

    def silver(self, feed: Feed) -> Table:
        """Return the table of latest records per natural key, with campaign attributes and violations in ``_flags``.

        It is partitioned by event date, so a mart reads only the days it rebuilds, and the partitions
        that a merge changes identify exactly which days are stale in the marts. Feeds without an event
        time are partitioned by ingest date, and feeds without a campaign column get no campaign attributes.
        """
        campaign_fields = (
            dict.fromkeys(CAMPAIGN_DEFAULTS, TEXT) if feed.campaign_column else {}
        )
        date_fields = {"event_date": DATE} if feed.event_time else {}
        return self.table(
            f"silver.{feed.name}",
            schema=build_schema(
                feed.schema,
                AUDIT_COLUMNS,
                _flags=TEXT,
                **campaign_fields,
                **date_fields,
            ),
            partition_by="event_date" if date_fields else "_ingest_date",
            sort_by=feed.event_time,
            inputs=(
                (self.bronze(feed).name, self.campaigns.name)
                if campaign_fields
                else (self.bronze(feed).name,)
            ),
        )

    @property
    def campaigns(self) -> Table:
        return self.table(
            "silver.dim_campaign",
            schema=build_schema(CAMPAIGNS_SCHEMA, LAST_EDIT_SCHEMA),
        )

    @property
    def audit_log(self) -> AppendOnlyLog:
        return AppendOnlyLog(
            self.spark, self.root, "governance.audit_log", AUDIT_EVENTS_SCHEMA
        )

    @property
    def run_metrics(self) -> AppendOnlyLog:
        """Row counts per load. A day may have several batches (``portion``); reloading one replaces its counts."""
        key = ("source_name", "dt", "stage", "portion")
        return AppendOnlyLog(
            self.spark, self.root, "governance.run_metrics", _RUN_METRICS_SCHEMA, key
        )

    @property
    def alerts(self) -> AppendOnlyLog:
        """The alert log, deduplicated across retries."""
        return AppendOnlyLog(
            self.spark,
            self.root,
            "governance.alerts",
            _ALERTS_SCHEMA,
            ("kind", "source_name", "run_date", "message"),
        )

    @property
    def finished_loads(self) -> AppendOnlyLog:
        """The backfill checkpoint: each source and day loaded into silver, and the run that loaded it."""
        return AppendOnlyLog(
            self.spark, self.root, "governance.finished_loads", _FINISHED_LOADS_SCHEMA
        )

    @property
    def withdrawals(self) -> AppendOnlyLog:
        """The log of actions taken on silver rows whose load was withdrawn."""
        key = ("source_name", "dt", "withdrawn_file", "withdrawn_row")
        return AppendOnlyLog(
            self.spark, self.root, "governance.withdrawals", _WITHDRAWALS_SCHEMA, key
        )

    def stored_tables(self) -> list[Table]:
        """Return all existing tables with their stored partitioning, sort order and input tables."""
        names = [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in list_subfolders(self.spark, self.folder(layer))
        ]
        table_versions = [(table, table.version()) for table in map(self.table, names)]
        return [
            replace(
                table,
                partition_by=version.partition_by,
                sort_by=version.sort_by,
                inputs=tuple(version.input_tables),
            )
            for table, version in table_versions
            if version.schema
        ]

    def create_views(self) -> None:
        """Register a temporary view ``<layer>_<name>`` per table and log, and ``table_history`` for all commits."""
        tables = self.stored_tables()
        for table in (
            *tables,
            self.audit_log,
            self.run_metrics,
            self.alerts,
            self.finished_loads,
            self.withdrawals,
        ):
            table.read().createOrReplaceTempView(table.name.replace(".", "_"))
        if tables:
            stack(table.history() for table in tables).createOrReplaceTempView(
                "table_history"
            )
