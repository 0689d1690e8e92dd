"""Recovery and maintenance drills that run on a scratch copy of a folder of input tables.

Each drill loads the unmodified rows to simulate a common operational scenario, runs the
production job against it, and returns that job's report.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.feeds import FEEDS, WEB, Feed
from campaignlake.functions.dates import EPOCH, WEEK, utc_midnight, week_start
from campaignlake.governance.audit import STARTED, JobRun
from campaignlake.plans import backfill, bronze, compaction, dimension, maintenance
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import Inputs, collect_delivery_days
from campaignlake.storage.lakehouse import Lakehouse

SMALL_FILES_PER_DAY = 3
MAINTENANCE_DELAY = timedelta(hours=3)


def daily_run_restart(
    spark: SparkSession, folder: str, failure_date: date = date(2025, 3, 10)
) -> DataFrame:
    """Simulate a backfill that fails right after writing bronze for ``failure_date``, then restart it.

    The report shows what is stored for each source and day, and which run completed the load.
    """
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    dimension.load_campaigns(lake, inputs.campaigns())
    deliveries = {feed: inputs.deliveries(feed) for feed in FEEDS}
    deliveries_before_failure = {
        feed: df.filter(F.col("dt") < failure_date) for feed, df in deliveries.items()
    }

    def simulate_partial_load(feed: Feed) -> None:
        JobRun(lake, backfill.JOB_NAME, [failure_date], feed.name, "first_run").log(
            "bronze", STARTED
        )
        bronze.load(
            lake,
            feed,
            bronze.stamp_deliveries(
                deliveries[feed].filter(F.col("dt") == failure_date), feed
            ),
        )

    backfill.backfill(lake, deliveries_before_failure, "first_run")
    run_concurrently(spark, simulate_partial_load, FEEDS)
    backfill.backfill(lake, deliveries, "restart")
    return backfill.get_backfill_progress(lake)


def compact_and_cluster_web_events(
    spark: SparkSession,
    folder: str,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the web deliveries as several small files per day with overlapping ranges, then compact them.

    The report shows each day's final row count and time range, and its file count before and after compaction.
    """
    events_df = Inputs(spark, folder).deliveries(WEB)
    table = Lakehouse.scratch(spark).table(
        f"bronze.{WEB.name}", partition_by="dt", sort_by="event_ts"
    )
    salt = F.pmod(F.xxhash64("arrival_no"), F.lit(SMALL_FILES_PER_DAY))
    num_partitions = SMALL_FILES_PER_DAY * spark.sparkContext.defaultParallelism
    table.append(
        events_df.repartitionByRange(num_partitions, salt, "dt", "arrival_no"),
        rebalance=False,
    )
    report_df = compaction.compact_and_report(table, "event_id", target_file_bytes)
    return report_df.withColumnRenamed("distinct_ids", "distinct_events")


def weekly_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Commit one version per feed and week, dated the next Monday, then run maintenance soon after the last commit.

    The report lists each version with its row count and whether it expired or was exported.
    """
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    tables = {feed: lake.table(feed.name, partition_by="dt") for feed in FEEDS}

    def append_weekly_batches(feed: Feed) -> list[date]:
        deliveries_df = inputs.deliveries(feed)
        mondays = collect_delivery_days(
            deliveries_df.select(week_start("dt").alias("dt"))
        )
        for monday in mondays:
            batch_df = deliveries_df.filter(
                (F.col("dt") >= monday) & (F.col("dt") < monday + WEEK)
            )
            tables[feed].append(
                batch_df, at=utc_midnight(monday + WEEK), rebalance=False
            )
        return mondays

    commit_times = [
        utc_midnight(monday + WEEK)
        for mondays in run_concurrently(spark, append_weekly_batches, FEEDS)
        for monday in mondays
    ]
    return maintenance.run_maintenance(
        lake,
        list(tables.values()),
        max(commit_times, default=EPOCH) + MAINTENANCE_DELAY,
    )
