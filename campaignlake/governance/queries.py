"""Governance report queries that run on a folder of input tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.feeds import EMAIL, WEB, Feed, union_feed_reports
from campaignlake.governance import audit, history, lineage, privacy
from campaignlake.governance.report import build_daily_report
from campaignlake.quality.rules import NotNull
from campaignlake.sources.inputs import Inputs
from campaignlake.storage.lakehouse import Lakehouse

# This salt is public and offers no protection. Pass a secret salt for real data.
DEMO_SALT = "demo-salt:"
RUN_TIME = datetime(2025, 4, 7, tzinfo=UTC)


def audit_activity_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Append events to the audit log and return each activity's attempts, outcome and duration."""
    audit_log = Lakehouse.scratch(spark).audit_log
    audit_log.append(Inputs(spark, folder).audit_events())
    return audit.summarize_activity_outcomes(audit_log.read())


def activity_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly SLA metrics per activity: failures, retries, and breaches of retry and time limits."""
    return audit.compute_sla_metrics(Inputs(spark, folder).audit_events())


def backfill_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return SLA metrics for long-running manual backfills, using the same limits as regular runs."""
    return audit.compute_sla_metrics(
        Inputs(spark, folder).audit_events("backfill_audit_log")
    )


def backfill_pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feeds and dates that have data but no successful silver run, with the resume point for each."""
    inputs = Inputs(spark, folder)
    return audit.find_pending_loads(
        union_feed_reports(lambda feed: inputs.deliveries(feed).select("dt")),
        inputs.audit_events(),
    )


def retention_expired_versions(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the table versions that have expired under the retention policy. Nothing is deleted."""
    return history.find_expired_versions(Inputs(spark, folder).commits(), now)


def table_upkeep_backlog(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report each table's writes since its last compaction, flagging tables that missed weekly maintenance."""
    return history.compute_compaction_backlog(Inputs(spark, folder).commits(), now)


def table_history_export(
    spark: SparkSession, folder: str, day: date = date(2025, 4, 7)
) -> DataFrame:
    """Export each table's five latest commits as dated JSON and return the exported commits."""
    lake = Lakehouse.scratch(spark)
    history.export_history(lake, Inputs(spark, folder).commits(), day)
    return history.get_recent_commits(history.read_export(lake, day))


def lineage_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lineage note for each table, flagging tables with undocumented sources."""
    return lineage.notes(Inputs(spark, folder).commits())


def lineage_upstream_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's direct and transitive upstream dependencies."""
    return lineage.find_upstream_tables(Inputs(spark, folder).commits())


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lineage edge with its last run time and whether its input has changed since."""
    return lineage.edges(Inputs(spark, folder).commits())


def governance_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report load counts, job runs and table commits per feed and day."""
    inputs = Inputs(spark, folder)

    def build_load_counts(feed: Feed) -> DataFrame:
        is_incomplete = NotNull(feed.required).broken().cast("int")
        return inputs.deliveries(feed).select(
            "dt", F.lit(1).alias("rows_in"), is_incomplete.alias("rows_quarantined")
        )

    return build_daily_report(
        union_feed_reports(build_load_counts), inputs.audit_events(), inputs.commits()
    )


def pseudonymized_visitor_mart(
    spark: SparkSession, folder: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish daily web and email activity per visitor, with ids replaced by stable pseudonyms."""
    inputs = Inputs(spark, folder)
    mart = Lakehouse.scratch(spark).table(
        "gold.visitor_activity", sort_by="metric_date"
    )
    mart.replace(
        privacy.visitor_activity(inputs.current(WEB), inputs.current(EMAIL), salt)
    )
    return mart.read()


def masked_lead_contacts(
    spark: SparkSession, folder: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish masked and pseudonymised lead addresses, so contacts can be matched without exposing them."""
    contacts = Lakehouse.scratch(spark).table("gold.lead_contacts")
    contacts.replace(privacy.lead_contacts(Inputs(spark, folder).legacy_crm(), salt))
    return contacts.read()
