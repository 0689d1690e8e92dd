"""Weekly leadership review by channel type, built only from the silver tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import FEEDS, is_goal, is_won
from campaignlake.functions.dates import (
    DAY,
    WEEK,
    Days,
    day_range,
    normalize_run_dates,
    week_start,
)
from campaignlake.functions.numbers import per_unit, total
from campaignlake.governance.audit import RowCounts, JobRun
from campaignlake.operators.joins import stack
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.merge import count_rows_by_partition
from campaignlake.storage.table import Table

# Spend under half a cent is treated as zero, so ROAS is null.
MIN_SPEND_USD = 0.005

_REVIEW_KEY = ("week_start", "channel_type")


def publish_weekly_review(lake: Lakehouse, weeks: Days | None = None) -> Table:
    """Overwrite the review for the weeks containing the given dates (default: all weeks) and audit the row counts."""
    sources = [lake.silver(feed) for feed in FEEDS]
    table = lake.table(
        "gold.weekly_review",
        partition_by="week_start",
        inputs=tuple(source.name for source in sources),
    )
    partition_days = [
        day for stored_table in (*sources, table) for day in stored_table.partitions()
    ]
    week_starts = sorted(
        {
            _get_week_start(day)
            for day in (partition_days if weeks is None else normalize_run_dates(weeks))
        }
    )
    days = {
        day
        for start in week_starts
        for day in day_range(start, start + min(WEEK - DAY, date.max - start))
    }

    def publish() -> RowCounts:
        table.replace(
            weekly_review(*(source.read(days) for source in sources)), week_starts
        )
        return dict.fromkeys(week_starts, 0) | count_rows_by_partition(
            table, table.read(week_starts)
        )

    JobRun(lake, "weekly_review", week_starts).perform("gold", publish)
    return table


def weekly_review(
    ads: DataFrame, web: DataFrame, leads: DataFrame, email: DataFrame
) -> DataFrame:
    """Aggregate spend-to-revenue metrics for each week and channel type present in any of the silver inputs."""

    def aggregate_weekly(df: DataFrame, **measures: Column) -> DataFrame:
        grouped = df.withColumn("week_start", week_start("event_date")).groupBy(
            *_REVIEW_KEY
        )
        return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))

    metrics_df = stack(
        [
            aggregate_weekly(
                ads, spend_usd=F.sum("spend_usd"), conversions=F.sum("conversions")
            ),
            aggregate_weekly(
                web,
                visitors=F.count_distinct("visitor_id"),
                goal_completions=F.count_if(is_goal()),
            ),
            aggregate_weekly(
                email, email_clicks=F.count_if(F.col("event_type") == "click")
            ),
            aggregate_weekly(
                leads,
                new_leads=F.count_distinct(
                    F.when(F.col("stage") == "new", F.col("lead_id"))
                ),
                deals_won=F.count_if(is_won()),
                revenue_usd=F.sum(F.when(is_won(), F.col("deal_value_usd"))),
            ),
        ]
    )
    review_df = metrics_df.groupBy(*_REVIEW_KEY).agg(
        *(total(name).alias(name) for name in metrics_df.columns[len(_REVIEW_KEY) :])
    )
    roas = F.when(
        F.col("spend_usd") >= MIN_SPEND_USD, F.col("revenue_usd") / F.col("spend_usd")
    )
    return review_df.withColumns(
        {"roas": roas, "cpa_usd": per_unit("spend_usd", "conversions")}
    )


def _get_week_start(day: date) -> date:
    return day - day.weekday() * DAY
