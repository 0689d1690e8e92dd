"""Silver layer: the latest complete record per natural key, enriched with campaign attributes."""

from collections.abc import Mapping
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.enrichment import CAMPAIGN_DEFAULTS, enrich_with_campaign
from campaignlake.feeds import Feed
from campaignlake.functions.dates import Days, normalize_run_dates
from campaignlake.governance.audit import RowCounts
from campaignlake.operators.dedup import keep_latest
from campaignlake.quality.catalog import CAMPAIGN_TABLE
from campaignlake.quality.checks import with_rule_violations
from campaignlake.quality.rules import FLAG, NotNull
from campaignlake.session import run_concurrently
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.merge import INCOMING_COLUMN, count_rows_by_partition, upsert


def merge_bronze(lake: Lakehouse, feed: Feed, days: Days) -> RowCounts:
    """Read and upsert only the given bronze ingest dates, and return the distinct key count per date."""
    days = normalize_run_dates(days)
    records = lake.bronze(feed).read(days)
    count_keys = (
        records.groupBy("_ingest_date").agg(F.count_distinct(*feed.key)).collect
    )
    tasks = [
        lambda: merge_records(lake, feed, records, lake.campaigns.read()),
        count_keys,
    ]
    return dict.fromkeys(days, 0) | dict(run_concurrently(lake.spark, call, tasks)[-1])


def merge_records(
    lake: Lakehouse,
    feed: Feed,
    records: DataFrame,
    campaigns: DataFrame,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Upsert records with ingestion metadata by natural key, creating the table on the first load.

    The ``latest`` record is kept, whether existing or incoming. The result is therefore the same
    whether loads are merged individually, in one batch, repeatedly or out of order.
    """
    valid_df, _ = NotNull(feed.required).split(records)
    upsert(
        lake.silver(feed),
        _with_event_date(valid_df, feed),
        feed.key,
        lambda df: enrich_records(lake, feed, df, campaigns),
        lambda df: latest(df, feed, INCOMING_COLUMN),
        # Unless the event time is part of the key, a correction can move a record to another date partition.
        moves=feed.event_time not in feed.key,
        marks=marks,
    )


def enrich_records(
    lake: Lakehouse, feed: Feed, records: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add the silver columns to ingested records: quality flags, campaign attributes and event date."""
    df = with_rule_violations(
        records, "_flags", lake.config.rules_to(FLAG, feed), {CAMPAIGN_TABLE: campaigns}
    )
    if feed.campaign_column:
        df = enrich_with_campaign(df, campaigns, feed.campaign_column)
    return _with_event_date(df, feed)


def latest(records: DataFrame, feed: Feed, *ties: str) -> DataFrame:
    """Deduplicate by key, keeping the most recently delivered record according to its ingestion metadata.

    Within an ingest date, the feed's own records (ordered by source file and row) take precedence over
    records replicated from another system (ordered by their change time in that system).
    """
    from_feed = is_from_feed(feed)
    source_change_ts = F.when(~from_feed, F.col("_ingest_ts"))
    order_by = [
        "_ingest_date",
        from_feed,
        source_change_ts,
        "_source_file",
        "_source_row",
        "_ingest_ts",
        *ties,
    ]
    return keep_latest(records, feed.key, order_by)


def is_from_feed(feed: Feed) -> Column:
    """Return a predicate matching records from the feed itself, whose run id is prefixed with the feed name."""
    return F.col("_run_id").startswith(f"{feed.name}-")


def reenrich(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Refresh stored campaign attributes from the dimension, rewriting only partitions with stale values.

    Returns the updated records: key, campaign id, and each attribute as ``old_<name>`` and ``new_<name>``.
    """
    table = lake.silver(feed)
    campaigns = lake.campaigns.read()
    base_version = table.version()
    old_names = {name: f"old_{name}" for name in CAMPAIGN_DEFAULTS}

    def refresh_attributes(df: DataFrame) -> DataFrame:
        return enrich_with_campaign(
            df.withColumnsRenamed(old_names), campaigns, feed.campaign_column
        )

    stale_df = refresh_attributes(table.read()).filter(
        F.array(*CAMPAIGN_DEFAULTS) != F.array(*old_names.values())
    )
    stale_partitions = count_rows_by_partition(table, stale_df)
    if stale_partitions:
        updated_df = refresh_attributes(table.read(stale_partitions)).drop(
            *old_names.values()
        )
        table.replace(
            updated_df, stale_partitions, operation="UPDATE", base=base_version
        )
    id_columns = dict.fromkeys([*feed.key, feed.campaign_column])
    comparison_columns = [
        column
        for name, old_name in old_names.items()
        for column in (old_name, F.col(name).alias(f"new_{name}"))
    ]
    return stale_df.select(*id_columns, *comparison_columns)


def _with_event_date(records: DataFrame, feed: Feed) -> DataFrame:
    return (
        records.withColumn("event_date", feed.event_date())
        if feed.event_time
        else records
    )
