"""Approximate aggregations that use fixed-size sketches to avoid shuffling every visitor or value."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.feeds import WEB, Feed
from campaignlake.functions.dates import SECOND, elapsed_time, week_start

# Base-2 logarithms of the sketch sizes, giving a standard error of 0.8% for reach and 0.4% for overlap.
REACH_LG_K = 14
OVERLAP_LG_K = 16

_MERGE_BUCKETS = 256


def daily_reach(web: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of visitors by day and channel type."""
    return web.groupBy(WEB.event_date().alias("metric_date"), "channel_type").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(_hash_visitor_id(), REACH_LG_K).alias("visitors"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_reach`` rows to daily, weekly and all-time event counts and distinct visitor estimates."""
    period_starts = {
        "day": F.col("metric_date"),
        "week": week_start("metric_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("channel_type", "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(
                "visitors_estimate"
            ),
        )
    )


def estimate_audience_overlap(web: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channel types.

    Each channel type is aggregated to a single theta sketch before the global window and self-join.
    """
    audiences = (
        web.groupBy("channel_type", _merge_bucket())
        .agg(F.theta_sketch_agg(_hash_visitor_id(), OVERLAP_LG_K).alias("audience"))
        .groupBy("channel_type")
        .agg(F.theta_union_agg("audience", OVERLAP_LG_K).alias("audience"))
        .withColumn("place", F.row_number().over(Window.orderBy("channel_type")))
    )
    left = audiences.toDF("channel_a", "a", "place")
    preceding_ranks = F.explode(F.sequence(F.lit(0), F.col("place") - 1))
    right = audiences.toDF("channel_b", "b", "place").withColumn(
        "place", preceding_ranks
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", OVERLAP_LG_K))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return left.join(right, "place").select(
        "channel_a",
        "channel_b",
        union_size.alias("union_estimate"),
        intersection_size.alias("shared_estimate"),
    )


def estimate_arrival_lag_quantiles(
    raw_records: DataFrame, feed: Feed, rank_error: float = 0.001
) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 event-to-arrival lag in seconds, by ingest date."""
    lags = raw_records.select(
        "dt", elapsed_time(feed.event_time, "landed_at", SECOND).alias("lag")
    ).dropna()
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    return lags.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.max("lag").alias("max_seconds"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find the most frequent values in each string column in a single scan, using a frequent-items sketch.

    ``support`` is a fraction of a column's non-null rows. Values with a frequency above it are always
    reported, and those below half of it never are. The sketch is sized to keep the frequency error
    under a quarter of ``support``.
    """
    max_items_tracked = ceil(20 / support)
    top_k = ceil(2 / support)
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_sketches = values.groupBy("column_name", _merge_bucket()).agg(
        F.count("*").alias("rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), F.lit(max_items_tracked)
        ).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
    )
    return (
        merged_sketches.select(
            "*",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
        )
        .filter(F.col("count") > F.col("total_rows") * support * 0.75)
        .select(
            "column_name",
            F.col("item").alias("heavy_value"),
            F.col("count").alias("rows_estimate"),
            "total_rows",
        )
    )


def _hash_visitor_id() -> Column:
    """Hash ``visitor_id`` because sketches skip empty strings, which are valid visitor IDs."""
    return F.xxhash64("visitor_id")


def _merge_bucket() -> Column:
    """Return a salt for two-stage aggregation, so low-cardinality keys do not send every partial sketch to one task."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("merge_group")
