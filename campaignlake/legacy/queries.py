"""Legacy CRM jobs that run on a folder of input tables, one of which simulates the source database."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.feeds import CRM
from campaignlake.functions.dates import Days, timestamp_literal, date_in_days, utc_date
from campaignlake.legacy import codes, loads, reconcile
from campaignlake.legacy.pull import (
    INITIAL_HIGH_WATER_MARK,
    HighWaterMark,
    pulled_changes,
)
from campaignlake.operators.joins import stack
from campaignlake.plans import bronze, dimension
from campaignlake.sources.inputs import Inputs, resolve_load_days
from campaignlake.storage.lakehouse import Lakehouse

# Changes before this timestamp go into the first run or batch; the rest go into the second.
BATCH_SPLIT_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def legacy_incremental_pull(
    spark: SparkSession,
    folder: str,
    since: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Return the unvalidated rows changed at or after ``since``, with the next high-water mark."""
    lake = Lakehouse.scratch(spark)
    high_water_mark = HighWaterMark(lake, "extract")
    high_water_mark.set(since)
    columns = [
        "row_id",
        *codes.RECORD_KEY,
        "deal_value_usd",
        "cdc_flag",
        "last_updated_dt",
    ]
    with pulled_changes(
        lake,
        high_water_mark.job_name,
        Inputs(spark, folder).legacy_crm().select(*columns),
    ) as changes:
        extract = changes
    return extract.withColumn("next_mark", timestamp_literal(high_water_mark.read()))


def legacy_reject_review(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return rejected rows so that new stage codes can be reviewed."""
    lake = Lakehouse.scratch(spark)
    _, rejected = codes.split_rejects(Inputs(spark, folder).legacy_crm())
    loads.store_rejects(lake, rejected)
    return (
        loads.rejects(lake)
        .read()
        .select("row_id", "lead_id", "stage_code", "standard_code", "reason")
    )


def legacy_crm_warehouse_load(
    spark: SparkSession, folder: str, split_at: datetime = BATCH_SPLIT_TIME
) -> DataFrame:
    """Load the stage history in two incremental runs, and return it."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    HighWaterMark(lake, loads.WAREHOUSE_JOB).set(INITIAL_HIGH_WATER_MARK)
    for until in (split_at, None):
        loads.load_warehouse(lake, inputs.legacy_crm(), inputs.campaigns(), until)
    return loads.stage_history(lake).read().drop("row_id", "stage_week")


def legacy_cdc_apply(
    spark: SparkSession, folder: str, split_at: datetime = BATCH_SPLIT_TIME
) -> DataFrame:
    """Replay inserts, updates and deletes in two batches, and return the active records."""
    changes = Inputs(spark, folder).legacy_crm()
    lake = Lakehouse.scratch(spark)
    is_first_batch = F.col("last_updated_dt") < timestamp_literal(split_at)
    for batch_filter in (is_first_batch, ~is_first_batch):
        loads.apply_cdc_changes(lake, changes.filter(batch_filter))
    return loads.read_active_mirror_records(lake)


def legacy_crm_to_bronze(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Load changes for ``days`` (default: all) and return each row with its route, bronze or quarantine."""
    source = Inputs(spark, folder).legacy_crm()
    lake = Lakehouse.scratch(spark)
    if load_days := resolve_load_days(
        source.select(utc_date("last_updated_dt").alias("dt")).dropna(), days
    ):
        loads.copy_to_bronze(lake, source, load_days)
    tables_by_route = {"bronze": lake.bronze(CRM), "quarantine": lake.quarantine(CRM)}
    row_id = F.col("_source_row").alias("row_id")
    return stack(
        table.read().select(
            row_id, *CRM.fields, "_ingest_date", F.lit(route).alias("route")
        )
        for route, table in tables_by_route.items()
    )


def crm_coexistence_run(
    spark: SparkSession, folder: str, days: Days | None = None
) -> DataFrame:
    """Merge the CRM feed and daily legacy CRM extracts into one history, and return the resulting funnel."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    deliveries = inputs.deliveries(CRM)
    source = inputs.legacy_crm()
    dimension.load_campaigns(lake, inputs.campaigns())
    if load_days := resolve_load_days(
        deliveries.select("dt")
        .union(source.select(utc_date("last_updated_dt")))
        .dropna(),
        days,
    ):
        records = bronze.stamp_deliveries(
            deliveries.filter(date_in_days(F.col("dt"), load_days)), CRM
        )
        bronze.load(lake, CRM, records, days=load_days)
        loads.copy_to_bronze(lake, source, load_days)
        loads.merge_crm_sources(lake, load_days)
    return loads.FUNNEL_BY_ORIGIN.read(lake)


def legacy_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy CRM and feed record counts per day and stage to locate missing rows."""
    inputs = Inputs(spark, folder)
    return reconcile.reconcile_record_counts(inputs.legacy_crm(), inputs.complete(CRM))


def legacy_migration_signoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the legacy CRM and the feed record by record, as evidence for decommissioning the legacy workflow."""
    inputs = Inputs(spark, folder)
    return reconcile.record_sign_off(
        Lakehouse.scratch(spark), inputs.legacy_crm(), inputs.current(CRM)
    )


def legacy_cutover_readiness(
    spark: SparkSession, folder: str, min_match_rate: float = 0.99
) -> DataFrame:
    """Return weekly match rates and whether they met the threshold for the two consecutive weeks a cutover needs."""
    inputs = Inputs(spark, folder)
    return reconcile.assess_cutover_readiness(
        reconcile.compare_records(inputs.legacy_crm(), inputs.current(CRM)),
        min_match_rate,
    )
