"""Sales funnel reports. Duplicate and redelivered lead records do not affect the results."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.feeds import CLOSED_STAGES, FUNNEL_STAGES, LEAD_STAGES, stage_order
from campaignlake.functions.dates import (
    HOUR,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
    week_start,
)
from campaignlake.functions.numbers import total
from campaignlake.operators.dedup import keep_latest
from campaignlake.operators.quantiles import exact_quantiles
from campaignlake.operators.timeline import Timeline, running_max
from campaignlake.plans.marts import funnel_by_stage

_FUNNEL_STAGE_INDICES = range(len(FUNNEL_STAGES))


def compute_daily_conversion_rates(leads: DataFrame) -> DataFrame:
    """Compute daily conversion rates relative to the previous and first funnel stages, including empty stages.

    Rates compare same-day stage counts, so they can exceed 1. Use ``build_cohort_funnel`` to track a fixed set of leads.
    """
    stage_counts = [
        total(F.when(F.col("stage_order") == stage_index, F.col("lead_count")))
        for stage_index in _FUNNEL_STAGE_INDICES
    ]
    daily_counts = (
        funnel_by_stage(leads)
        .groupBy("metric_date")
        .agg(F.array(*stage_counts).alias("counts"))
    )
    return _explode_stage_counts(daily_counts, "lead_count").select(
        "metric_date",
        "stage",
        "stage_order",
        "lead_count",
        F.try_divide("lead_count", F.get("counts", F.col("stage_order") - 1)).alias(
            "step_rate"
        ),
        F.try_divide("lead_count", F.get("counts", 0)).alias("top_rate"),
    )


def build_cohort_funnel(leads: DataFrame) -> DataFrame:
    """Count the leads that reached each funnel stage, by week first seen. Skipped stages count as reached."""
    lead_progress = (
        leads.filter(F.col("stage").isin(*FUNNEL_STAGES))
        .groupBy("lead_id")
        .agg(
            week_start(utc_date(F.min("stage_change_ts"))).alias("cohort_week"),
            F.max(stage_order()).alias("depth"),
        )
    )
    stage_counts = [
        F.count_if(F.col("depth") >= stage_index)
        for stage_index in _FUNNEL_STAGE_INDICES
    ]
    cohorts = lead_progress.groupBy("cohort_week").agg(
        F.array(*stage_counts).alias("counts")
    )
    cohort_share = (F.col("leads_reached") / F.get("counts", 0)).alias(
        "share_of_cohort"
    )
    return _explode_stage_counts(cohorts, "leads_reached").select(
        "cohort_week", "stage", "stage_order", "leads_reached", cohort_share
    )


def compute_stage_durations(leads: DataFrame) -> DataFrame:
    """Compute the count and the mean, median and 90th percentile duration in hours for each stage transition."""
    stage_changes = (
        leads.filter(F.col("stage").isin(*LEAD_STAGES))
        .select("lead_id", "stage_change_ts", stage_order().alias("to_order"))
        .distinct()
    )
    with_previous_stage = Timeline.of(
        ["lead_id"], "stage_change_ts", ties=["to_order"]
    ).before(
        stage_changes, previous=running_max(F.struct("stage_change_ts", "to_order"))
    )
    transitions = with_previous_stage.select(
        F.col("previous.to_order").alias("from_order"),
        "to_order",
        micros_between("previous.stage_change_ts", "stage_change_ts").alias("duration"),
    )
    micros_per_hour = to_micros(HOUR)
    summary = exact_quantiles(
        transitions,
        ["from_order", "to_order"],
        "duration",
        {"median": 0.5, "p90": 0.9},
        micros_per_hour,
    )
    return summary.select(
        _stage_name("from_order").alias("from_stage"),
        _stage_name("to_order").alias("to_stage"),
        F.col("size").alias("moves"),
        *[
            (F.col(name) / micros_per_hour).alias(f"{name}_hours")
            for name in ("mean", "median", "p90")
        ],
    )


def snapshot_open_deals(
    leads: DataFrame, first_snapshot: date, num_snapshots: int
) -> DataFrame:
    """Build weekly snapshots of open lead counts and deal value as of 00:00 UTC, starting on ``first_snapshot``."""
    days_after_first = F.datediff(utc_date("stage_change_ts"), F.lit(first_snapshot))
    effective_snapshot_index = F.greatest(floor_div(days_after_first, 7) + 1, F.lit(0))
    stage_changes = (
        leads.filter(F.col("stage").isin(*LEAD_STAGES))
        .withColumn("since", effective_snapshot_index.cast("int"))
        .filter(F.col("since") < num_snapshots)
    )
    # Deduplicate to one state per lead and week so the number of snapshots bounds each window partition below.
    latest_states = keep_latest(
        stage_changes, ["lead_id", "since"], ["stage_change_ts", stage_order()]
    )
    next_change_index = F.lead("since", default=num_snapshots).over(
        Window.partitionBy("lead_id").orderBy("since")
    )
    return (
        latest_states.withColumn("until", next_change_index - 1)
        .filter(~F.col("stage").isin(*CLOSED_STAGES))
        .withColumn("snapshot", F.explode(F.sequence("since", "until")))
        .withColumn(
            "snapshot_date", F.date_add(F.lit(first_snapshot), F.col("snapshot") * 7)
        )
        .groupBy("snapshot_date", "stage", "owner_region")
        .agg(
            F.count("*").alias("open_leads"),
            total("deal_value_usd").alias("open_value_usd"),
        )
    )


def _stage_name(order_column: str) -> Column:
    return F.get(F.lit(list(LEAD_STAGES)), order_column)


def _explode_stage_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Explode the ``counts`` array, which must be in funnel order, into one row per stage."""
    exploded = df.select("*", F.posexplode("counts").alias("stage_order", count_column))
    return exploded.withColumn("stage", _stage_name("stage_order"))
