"""Roll back a bad load, regardless of how many loads have run since."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import day_literal
from campaignlake.governance.audit import RowCounts, JobRun
from campaignlake.operators.bloom import build_bloom_filter
from campaignlake.operators.joins import stack
from campaignlake.plans import bronze, gold, silver
from campaignlake.session import run_concurrently
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.merge import count_rows_by_partition
from campaignlake.storage.scratch import materialize

JOB_NAME = "withdraw_load"


def withdraw_load(lake: Lakehouse, feeds: Sequence[Feed], day: date) -> DataFrame:
    """Roll back the feeds' loads for ``day``, leaving silver and the marts as if those loads had never run.

    The load is moved from bronze to the feed's withdrawn records table, so later merges cannot reintroduce
    it and corrected files can be loaded for the same day. Earlier versions of all tables remain
    readable. Every step is idempotent. Returns the incident report, which shows for each silver row
    from the load whether its key was ``restored`` to an earlier load's row or ``removed``.
    """

    def withdraw_feed(feed: Feed) -> None:
        run = JobRun(lake, JOB_NAME, [day], feed.name)
        run.perform("bronze", lambda: _withdraw_from_bronze(lake, feed, day))
        run.perform("silver", lambda: _rollback_silver(lake, feed, day))

    run_concurrently(lake.spark, withdraw_feed, feeds)
    JobRun(lake, JOB_NAME, [day]).perform(
        "gold", lambda: {day: gold.refresh_stale_days(lake)}
    )
    load_filter = F.col("source_name").isin([feed.name for feed in feeds]) & (
        F.col("dt") == day_literal(day)
    )
    return lake.withdrawals.read().filter(load_filter)


def _withdraw_from_bronze(lake: Lakehouse, feed: Feed, day: date) -> None:
    table = lake.bronze(feed)
    base_version = table.version()
    if day in table.partitions():
        bronze.append_idempotent(lake.withdrawn(feed), table.read([day]), [day])
        table.publish(base_version, base_version.folders_outside([day]), "DELETE")


def _rollback_silver(lake: Lakehouse, feed: Feed, day: date) -> RowCounts:
    """Remove the load's rows, restore each key's latest earlier record if any, and return the withdrawn row count."""
    table = lake.silver(feed)
    load_filter = F.col("_ingest_date") == day_literal(day)
    base_version = table.version()
    withdrawn_df = materialize(table.read().filter(load_filter))
    partition_counts = count_rows_by_partition(table, withdrawn_df)
    if row_count := sum(partition_counts.values()):
        earlier_df = lake.bronze(feed).read(
            [load_day for load_day in lake.bronze(feed).partitions() if load_day < day]
        )
        candidates_df = earlier_df.filter(
            build_bloom_filter(withdrawn_df, feed.key, row_count)
        )
        latest_df = silver.latest(candidates_df, feed).join(
            withdrawn_df, list(feed.key), "left_semi"
        )
        restored_df = materialize(
            silver.enrich_records(lake, feed, latest_df, lake.campaigns.read())
        )
        # Write the report first: after the rollback, silver no longer contains the rows needed to build it.
        lake.withdrawals.append(_build_rollback_report(feed, withdrawn_df, restored_df))
        table.swap(
            base_version,
            partition_counts,
            stack(
                [
                    table.read(partition_counts).filter(~load_filter),
                    table.balanced(restored_df),
                ]
            ),
            "RESTORE",
        )
    return {day: row_count}


def _build_rollback_report(
    feed: Feed, withdrawn_df: DataFrame, restored_df: DataFrame
) -> DataFrame:
    def select_report_columns(df: DataFrame, *aliases: str) -> DataFrame:
        event_date = feed.event_date() if feed.event_time else F.lit(None).cast("date")
        return df.select(
            F.struct(*feed.key), *bronze.POSITION_COLUMNS, event_date
        ).toDF("key", *aliases)

    old_df = select_report_columns(
        withdrawn_df, "dt", "withdrawn_file", "withdrawn_row", "old_event_date"
    )
    new_df = select_report_columns(
        restored_df, "restored_dt", "restored_file", "restored_row", "new_event_date"
    )
    action = F.when(F.col("restored_dt").isNull(), "removed").otherwise("restored")
    audit_columns = {
        "source_name": F.lit(feed.name),
        "action": action,
        "logged_at": F.lit(datetime.now(UTC)),
    }
    return old_df.join(new_df, "key", "left").withColumns(audit_columns)
