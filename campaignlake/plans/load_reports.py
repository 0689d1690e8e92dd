"""Reports on how completed or pending loads affect the stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.feeds import Feed, union_feed_reports
from campaignlake.functions.numbers import fingerprint
from campaignlake.governance.audit import SUCCEEDED
from campaignlake.operators.joins import stack
from campaignlake.quality.catalog import CAMPAIGN_TABLE
from campaignlake.quality.rules import AllowedValues, Freshness, InRange, ForeignKey
from campaignlake.storage.lakehouse import Lakehouse


def count_stored_rows(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Return each table's current row count for every loaded ingest date.

    ``rows_unmatched`` counts the silver rows whose campaign is null or not in the dimension.
    """
    campaign_fk = ForeignKey(feed.campaign_column, CAMPAIGN_TABLE, key="campaign_id")
    silver_df = campaign_fk.flag(
        lake.silver(feed).read(), "orphan", {CAMPAIGN_TABLE: lake.campaigns.read()}
    )
    dfs_by_metric = {
        "rows_malformed": lake.bad_records(feed).read(),
        "rows_quarantined": lake.quarantine(feed).read(),
        "rows_bronze": lake.bronze(feed).read(),
    }
    ingest_date = F.col("_ingest_date").alias("dt")
    is_unmatched = F.col("orphan") | F.col(feed.campaign_column).isNull()
    indicator_dfs = [
        lake.run_metrics.read().filter(F.col("source_name") == feed.name).select("dt"),
        *[
            df.select(ingest_date, F.lit(True).alias(name))
            for name, df in dfs_by_metric.items()
        ],
        silver_df.select(
            ingest_date,
            F.lit(True).alias("rows_silver"),
            is_unmatched.alias("rows_unmatched"),
        ),
    ]
    count_exprs = [
        F.count_if(name).alias(name)
        for name in (*dfs_by_metric, "rows_silver", "rows_unmatched")
    ]
    return stack(indicator_dfs).groupBy("dt").agg(*count_exprs)


def summarise_rule_outcomes(lake: Lakehouse) -> DataFrame:
    """Summarise data quality results per source and load from run metrics, audit events, silver flags and alerts."""
    load_key_cols = ["source_name", F.col("run_date").alias("dt")]
    flag_rules = {
        "range_flags": InRange,
        "value_flags": AllowedValues,
        "reference_flags": ForeignKey,
    }
    alert_kinds = {
        "quarantine_alert": "quarantine_ratio",
        "freshness_alert": Freshness.name,
    }

    def read_flagged_rows(feed: Feed) -> DataFrame:
        return (
            lake.silver(feed)
            .read()
            .filter(F.col("_flags") != "")
            .select(F.col("_ingest_date").alias("dt"), "_flags")
        )

    merges_df = lake.audit_log.read().filter(
        (F.col("activity") == "silver") & (F.col("status") == SUCCEEDED)
    )
    input_dfs = [
        lake.run_metrics.read().select(
            "source_name", "dt", "rows_in", "rows_quarantined"
        ),
        merges_df.select(*load_key_cols, "row_count", "event_ts"),
        union_feed_reports(read_flagged_rows, lake.config.feeds.values()),
        lake.alerts.read().select(*load_key_cols, "kind"),
    ]
    outcomes_df = (
        stack(input_dfs)
        .groupBy("source_name", "dt")
        .agg(
            *[F.sum(name).alias(name) for name in ("rows_in", "rows_quarantined")],
            F.max_by("row_count", "event_ts").alias("rows_merged"),
            *[
                F.count_if(F.col("_flags").contains(f"{rule.name}:")).alias(name)
                for name, rule in flag_rules.items()
            ],
            *[
                F.bool_or(F.col("kind").eqNullSafe(kind)).alias(name)
                for name, kind in alert_kinds.items()
            ],
        )
    )
    return outcomes_df.filter(F.col("rows_in").isNotNull())


def count_merge_changes(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Count inserted, updated and unchanged keys, dropped duplicates and total table rows for each daily load."""
    current_hash = F.col("value")
    previous_hash = F.col("replaced")
    load_counts_df = (
        _get_latest_per_key_and_load(valid_df, feed, fingerprint(feed.fields))
        .groupBy("dt")
        .agg(
            F.count_if(previous_hash.isNull()).alias("inserted"),
            F.count_if(previous_hash != current_hash).alias("updated"),
            F.count_if(previous_hash == current_hash).alias("unchanged"),
            F.sum(F.col("copies") - 1).alias("dropped"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return load_counts_df.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("dt"))
    )


def find_affected_dates(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the event dates where each daily load writes or replaces rows, excluding the load date itself."""
    latest_df = _get_latest_per_key_and_load(valid_df, feed, feed.event_date())
    return (
        latest_df.select(
            "dt",
            F.posexplode(F.array("value", "replaced")).alias(
                "is_replaced", "metric_date"
            ),
        )
        .filter(F.col("metric_date") != F.col("dt"))
        .groupBy("dt", "metric_date")
        .agg(
            F.sum(1 - F.col("is_replaced")).alias("rows_written"),
            F.sum("is_replaced").alias("rows_replaced"),
        )
    )


def _get_latest_per_key_and_load(
    valid_df: DataFrame, feed: Feed, value_col: Column
) -> DataFrame:
    """Return the latest ``value``, the previous value (``replaced``) and the row count (``copies``) per key and load.

    Rows are deduplicated first, so the window processes at most one row per key and day.
    """
    latest_df = valid_df.groupBy(*feed.key, "dt").agg(
        F.max_by(value_col, "arrival_no").alias("value"), F.count("*").alias("copies")
    )
    return latest_df.withColumn(
        "replaced", F.lag("value").over(Window.partitionBy(*feed.key).orderBy("dt"))
    )
