"""Reconciliation of the legacy CRM against the lakehouse's CRM feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.feeds import CRM, LEAD_STAGES
from campaignlake.functions.dates import week_start
from campaignlake.legacy import codes
from campaignlake.operators.changes import compare_by_key
from campaignlake.operators.dedup import keep_latest
from campaignlake.operators.joins import stack
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import Table

_STATUS_BY_CHANGE_TYPE = {
    "deleted": "only_legacy",
    "inserted": "only_lake",
    "unchanged": "same",
    "updated": "changed",
}


def reconcile_record_counts(legacy: DataFrame, leads: DataFrame) -> DataFrame:
    """Count distinct records per day and stage in each source. ``delta`` is the lakehouse minus the legacy count."""
    sources = {
        "legacy_records": _prepare_legacy_records(legacy),
        "lake_records": _prepare_lake_records(leads),
    }
    records = (
        stack(df.select(*CRM.key, F.lit(1).alias(name)) for name, df in sources.items())
        .groupBy(*CRM.key)
        .agg(*[F.max(name).alias(name) for name in sources])
    )
    counts = records.groupBy(CRM.event_date().alias("metric_date"), "stage").agg(
        *[F.count(name).alias(name) for name in sources]
    )
    return counts.withColumn("delta", F.col("lake_records") - F.col("legacy_records"))


def compare_records(legacy: DataFrame, leads: DataFrame) -> DataFrame:
    """Compare both sources by key, returning each record's ``status`` and any ``changed_columns``."""
    latest = keep_latest(
        _prepare_legacy_records(legacy), CRM.key, codes.CDC_ORDER_COLUMNS
    )
    cleaned = latest.withColumn("owner_region", F.trim("owner_region"))
    diff = compare_by_key(
        cleaned, _prepare_lake_records(leads), CRM.key, codes.RECORD_VALUE_COLUMNS
    )
    comparison = diff.select(
        *CRM.key, F.col("change").alias("status"), "changed_columns"
    )
    return comparison.replace(_STATUS_BY_CHANGE_TYPE, subset=["status"])


def assess_cutover_readiness(
    comparison: DataFrame, least_match: float, required_weeks: int = 2
) -> DataFrame:
    """Compute weekly match rates from the output of ``compare_records``.

    ``ready`` is true when the rate is at least ``least_match`` for ``required_weeks`` consecutive weeks.
    """
    status_counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in _STATUS_BY_CHANGE_TYPE.values()
    ]
    weekly_stats = (
        comparison.groupBy(week_start(CRM.event_date()).alias("week_start"))
        .agg(F.count("*").alias("records"), *status_counts)
        .withColumn("match_rate", F.col("same") / F.col("records"))
    )
    # An unpartitioned window is safe here because there is only one row per week.
    trailing_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7 * (required_weeks - 1), 0
    )
    return weekly_stats.withColumn(
        "ready",
        F.count_if(F.col("match_rate") >= least_match).over(trailing_window)
        == required_weeks,
    )


def sign_off_table(lake: Lakehouse) -> Table:
    return lake.table("governance.migration_sign_offs", inputs=("legacy.comparison",))


def record_sign_off(lake: Lakehouse, legacy: DataFrame, leads: DataFrame) -> DataFrame:
    """Persist and return the record comparison, and append its counts per status to the sign-off table."""
    comparison_table = lake.table("legacy.comparison")
    comparison_table.replace(compare_records(legacy, leads))
    counts = (
        comparison_table.read().groupBy("status").agg(F.count("*").alias("records"))
    )
    audit_columns = {
        "evidence_version": F.lit(comparison_table.version().version),
        "compared_at": F.lit(datetime.now(UTC)),
    }
    sign_off_table(lake).append(counts.withColumns(audit_columns))
    return comparison_table.read()


def _prepare_legacy_records(legacy: DataFrame) -> DataFrame:
    return (
        legacy.filter(codes.is_upsert())
        .withColumn("stage", codes.map_stage_code())
        .dropna(subset=list(CRM.key))
    )


def _prepare_lake_records(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("stage").isin(*LEAD_STAGES))
