"""Load legacy CRM changes into the stage history, mirror and bronze tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.enrichment import enrich_with_campaign
from campaignlake.feeds import CRM, FUNNEL_STAGES, is_won
from campaignlake.functions.dates import (
    Days,
    timestamp_in_days,
    normalize_run_dates,
    utc_date,
    week_start,
)
from campaignlake.functions.numbers import total
from campaignlake.governance.audit import RowCounts, JobRun
from campaignlake.legacy import codes
from campaignlake.legacy.pull import pulled_changes
from campaignlake.operators.dedup import keep_latest
from campaignlake.operators.joins import stack
from campaignlake.plans import bronze, gold, silver
from campaignlake.storage.lakehouse import AUDIT_COLUMNS, Lakehouse
from campaignlake.storage.merge import merge, filter_new_rows
from campaignlake.storage.scratch import materialize
from campaignlake.storage.table import Table

SOURCE_NAME = "legacy_lead_opportunity"
WAREHOUSE_JOB = "warehouse_load"


def stage_history(lake: Lakehouse) -> Table:
    return lake.table(
        "legacy.stage_history",
        partition_by="stage_week",
        inputs=(SOURCE_NAME, lake.campaigns.name),
    )


def rejects(lake: Lakehouse) -> Table:
    return lake.table("legacy.rejects", inputs=(SOURCE_NAME,))


def load_log(lake: Lakehouse) -> Table:
    """Return the table that logs source, rejected and target row counts for each warehouse load."""
    return lake.table("legacy.load_log")


def load_warehouse(
    lake: Lakehouse,
    source: DataFrame,
    campaigns: DataFrame,
    until: datetime | None = None,
) -> None:
    """Extract changes, store rejected rows, and upsert valid inserts and updates into the stage history.

    Deletes are never applied. Every step is safe to retry and the high-water mark advances last,
    so after a failure the next run resumes from the last successful load.
    """
    with pulled_changes(lake, WAREHOUSE_JOB, source, until) as changes:
        accepted, rejected = codes.split_rejects(changes)
        store_rejects(lake, rejected)
        records = _with_week_partition(
            accepted.filter(codes.is_upsert()), F.trim("notes").alias("notes")
        )
        cleaned = records.withColumn("owner_region", F.trim("owner_region"))
        merge(
            stage_history(lake),
            enrich_with_campaign(cleaned, campaigns, "campaign_id"),
            codes.RECORD_KEY,
            _get_latest_changes,
        )
        _log_counts(
            lake,
            source_rows=changes,
            rejected_rows=rejected,
            target_rows=stage_history(lake).read(),
        )


def store_rejects(lake: Lakehouse, rejected: DataFrame) -> None:
    """Append rejected rows to the rejects table, skipping rows that are already stored."""
    table = rejects(lake)
    table.append(
        filter_new_rows(table.read(), rejected, ["row_id"], rejected.columns)
        if table.exists()
        else rejected
    )


def apply_cdc_changes(lake: Lakehouse, changes: DataFrame) -> None:
    """Apply a batch of inserts, updates and deletes to the mirror table.

    Deletes are stored as tombstones, so a replayed or late-arriving older change cannot restore a
    deleted record. Batches can be split at any point, replayed, or applied out of order.
    """
    supported_changes = changes.filter(
        codes.is_upsert() | (F.col("cdc_flag") == codes.DELETE)
    )
    valid_changes = supported_changes.dropna(
        subset=[*codes.RECORD_KEY, "last_updated_dt"]
    )
    merge(
        _mirror_table(lake),
        _with_week_partition(valid_changes, F.col("cdc_flag")),
        codes.RECORD_KEY,
        _get_latest_changes,
    )


def read_active_mirror_records(lake: Lakehouse) -> DataFrame:
    """Return the current stage records from the mirror table, excluding tombstones."""
    return (
        _mirror_table(lake)
        .read()
        .filter(codes.is_upsert())
        .drop("cdc_flag", "stage_week")
    )


def copy_to_bronze(lake: Lakehouse, source: DataFrame, days: Days) -> RowCounts:
    """Load rows changed on the given UTC dates into the bronze CRM table, alongside the CRM feed's rows.

    Rows go through the standard bronze load, with audit columns, quarantine and run metrics.
    Unknown stage codes pass through unchanged so that the allowed-values rule can flag them.
    """
    days = normalize_run_dates(days)
    changed_at = F.col("last_updated_dt")
    conformed = source.filter(timestamp_in_days("last_updated_dt", days)).withColumns(
        {
            "dt": utc_date(changed_at),
            "stage": F.coalesce(codes.map_stage_code(), "stage_code"),
        }
    )
    with_audit = bronze.with_audit_columns(
        conformed, SOURCE_NAME, F.lit(SOURCE_NAME), F.col("row_id"), changed_at
    )
    # Materialize so the live database is read only once; otherwise counts and tables could disagree.
    records = materialize(with_audit.select(*CRM.fields, *AUDIT_COLUMNS.names))
    return bronze.load(lake, CRM, records, days=days, portion=SOURCE_NAME)


def merge_crm_sources(lake: Lakehouse, days: Days) -> None:
    """Merge feed and legacy bronze rows for the given dates into silver, then refresh the funnel-by-origin mart.

    A change reported by both sources is deduplicated to one silver row. The later load takes
    precedence, and the feed is preferred if both were loaded on the same day.
    """
    run = JobRun(lake, "crm_coexistence", normalize_run_dates(days), CRM.name)
    run.perform("silver", lambda: silver.merge_bronze(lake, CRM, run.days))
    run.perform(
        "gold",
        lambda: {run.days[-1]: gold.refresh_stale_days(lake, [FUNNEL_BY_ORIGIN])},
    )


def funnel_by_origin(leads: DataFrame) -> DataFrame:
    """Aggregate silver records into a daily funnel with won revenue and record counts per source."""
    is_from_feed = silver.is_from_feed(CRM)
    return (
        leads.filter(F.col("stage").isin(*FUNNEL_STAGES))
        .groupBy(F.col("event_date").alias("metric_date"), "stage")
        .agg(
            F.count_distinct("lead_id").alias("lead_count"),
            F.count_if(is_from_feed).alias("from_feed"),
            F.count_if(~is_from_feed).alias("from_legacy"),
            total(F.when(is_won(), F.col("deal_value_usd"))).alias("revenue_usd"),
        )
    )


FUNNEL_BY_ORIGIN = gold.MartDefinition(
    "crm_funnel_by_origin", (CRM,), funnel_by_origin, "lead_count"
)


def _mirror_table(lake: Lakehouse) -> Table:
    return lake.table("legacy.mirror", partition_by="stage_week", inputs=(SOURCE_NAME,))


def _with_week_partition(changes: DataFrame, extra_column: Column) -> DataFrame:
    """Normalize changes to the stored schema and add the ``stage_week`` partition column.

    The partition is derived from the record key, so a merge reads only the affected weeks.
    """
    stage_week = week_start(utc_date("stage_change_ts")).alias("stage_week")
    normalized = changes.withColumn("stage_code", codes.standard_code())
    return normalized.select(
        *codes.RECORD_KEY,
        *codes.RECORD_VALUE_COLUMNS,
        extra_column,
        *codes.CDC_ORDER_COLUMNS,
        stage_week
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_latest(changes, codes.RECORD_KEY, codes.CDC_ORDER_COLUMNS)


def _log_counts(lake: Lakehouse, **dfs_by_metric: DataFrame) -> None:
    indicators = stack(
        df.select(F.lit(True).alias(name)) for name, df in dfs_by_metric.items()
    )
    counts = indicators.agg(*[F.count(name).alias(name) for name in dfs_by_metric])
    load_log(lake).append(counts.withColumn("logged_at", F.lit(datetime.now(UTC))))
