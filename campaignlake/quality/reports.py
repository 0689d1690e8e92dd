"""Data-quality reports on invalid values, duplicate keys, freshness, schema drift and mistagged links."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import (
    HOUR,
    elapsed_time,
    floor_div,
    timestamp_literal,
    to_micros,
    micros_between,
)
from campaignlake.functions.numbers import fingerprint
from campaignlake.functions.text import ascii_lower
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.quality.rules import Freshness, NotNull
from campaignlake.sources.records import JSON_OBJECT_TYPE, with_json_object
from campaignlake.storage.scratch import materialize


def summarise_flagged_values(df: DataFrame, flag_column: str, column: str) -> DataFrame:
    """Return the row count and the first and last ``dt`` for each value of ``column`` among the flagged rows."""
    return (
        df.filter(flag_column)
        .groupBy(F.col(column).alias("bad_value"), F.lit(column).alias("column_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def find_duplicate_keys(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Find natural keys delivered more than once. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    key_stats_df = (
        deliveries.filter(~NotNull(feed.key).broken())
        .groupBy(*feed.key)
        .agg(
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
            F.count("*").alias("row_count"),
            F.count_distinct(fingerprint(feed.fields)).alias("versions"),
        )
    )
    return key_stats_df.filter(F.col("row_count") > 1).select(
        "first_arrival_no",
        F.col(feed.key[0]).alias("record_id"),
        "last_arrival_no",
        "row_count",
        "versions",
    )


def check_hourly_freshness(
    deliveries: DataFrame, rule: Freshness, first_check: datetime, last_check: datetime
) -> DataFrame:
    """Evaluate the freshness rule as of each hour, using only the records that had arrived by then."""
    num_checks = (last_check - first_check) // HOUR + 1
    first_visible_index = -floor_div(
        micros_between(rule.arrival_column, timestamp_literal(first_check)),
        to_micros(HOUR),
    )
    arrivals_df = deliveries.select(
        F.greatest(first_visible_index, F.lit(0)).alias("id"),
        rule.credible_time().alias("newest"),
    )
    hourly_max_df = (
        stack(
            [
                deliveries.sparkSession.range(num_checks).select("id"),
                arrivals_df.filter(F.col("id") < num_checks),
            ]
        )
        .groupBy("id")
        .agg(F.max("newest").alias("newest"))
    )
    # The unpartitioned window is safe: it holds one row per hourly check, regardless of feed size.
    timeline_df = hourly_max_df.select(
        F.timestamp_micros(
            F.unix_micros(timestamp_literal(first_check))
            + F.col("id") * to_micros(HOUR)
        ).alias("check_ts"),
        F.max("newest").over(Window.orderBy("id")).alias("newest_event_ts"),
    )
    lag_df = timeline_df.withColumn(
        "lag_hours", elapsed_time("newest_event_ts", "check_ts", HOUR)
    )
    return lag_df.withColumn("alert", rule.is_stale(F.col("lag_hours")))


def detect_schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report top-level JSON fields that are 'unknown' to the feed's schema or 'absent' from its lines, per ``dt``."""
    expected_fields = F.lit(feed.fields)
    parsed_df = with_json_object(lines, "object", JSON_OBJECT_TYPE).filter(
        F.col("object").isNotNull()
    )
    schema_counts_df = materialize(
        parsed_df.groupBy("dt", F.map_keys("object").alias("names")).agg(
            F.count("*").alias("lines")
        )
    )
    drifted_fields = F.concat(
        F.array_except("names", expected_fields),
        F.array_except(expected_fields, "names"),
    )
    drift_df = (
        schema_counts_df.select(
            "dt", "lines", F.explode(drifted_fields).alias("field_name")
        )
        .withColumn(
            "drift",
            F.when(F.col("field_name").isin(feed.fields), "absent").otherwise(
                "unknown"
            ),
        )
        .groupBy("dt", "field_name", "drift")
        .agg(F.sum("lines").alias("lines_affected"))
    )
    return lookup_join(
        drift_df,
        schema_counts_df.groupBy("dt").agg(F.sum("lines").alias("lines_checked")),
        ["dt"],
    )


def find_mistagged_links(web_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find ``utm_channel`` tags that differ from the campaign's channel type, with their share of its tagged events.

    ``case_only`` flags mismatches that differ only in ASCII letter case.
    """
    tag_counts_df = web_events.groupBy(
        F.col("utm_campaign_id").alias("campaign_id"), "utm_channel"
    ).agg(F.count("*").alias("events"))
    tag_counts_df = materialize(tag_counts_df.dropna())
    campaign_totals_df = tag_counts_df.groupBy("campaign_id").agg(
        F.sum("events").alias("tagged_events")
    )
    campaign_lookup_df = campaign_totals_df.join(
        campaigns.select("campaign_id", "channel_type"), "campaign_id"
    )
    share = (F.col("events") / F.col("tagged_events")).alias("share_of_tagged")
    return (
        lookup_join(tag_counts_df, campaign_lookup_df, ["campaign_id"], "inner")
        .filter(F.col("utm_channel") != F.col("channel_type"))
        .select("campaign_id", "channel_type", "utm_channel", "events", share)
        .withColumn(
            "case_only", ascii_lower("utm_channel") == ascii_lower("channel_type")
        )
    )
