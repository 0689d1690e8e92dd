"""Daily governance report for on-call engineers and auditors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import FEEDS_BY_NAME
from campaignlake.functions.dates import utc_date
from campaignlake.functions.numbers import total
from campaignlake.governance.audit import FAILED
from campaignlake.governance.metrics import exceeds_quarantine_threshold
from campaignlake.operators.joins import stack

_METRIC_COLUMNS = (
    "rows_in",
    "rows_quarantined",
    "runs",
    "runs_with_failure",
    "commits",
)
_FEED_TABLE_PATTERN = r"\.(?:bronze|silver)\.([^.]+)\z"


def build_daily_report(
    load_counts: DataFrame, events: DataFrame, commits: DataFrame
) -> DataFrame:
    """Aggregate row counts, job runs and table commits per feed and day.

    ``load_counts`` has columns (source_name, dt, rows_in, rows_quarantined), ``events`` is an audit
    log, and ``commits`` is a commit log with table names of the form unit.layer.table.
    """
    runs = (
        events.groupBy("source_name", F.col("run_date").alias("dt"), "run_id")
        .agg(
            F.bool_or(F.col("status") == FAILED).cast("int").alias("runs_with_failure")
        )
        .withColumn("runs", F.lit(1))
    )
    feed_commits = commits.select(
        F.regexp_extract("table_name", _FEED_TABLE_PATTERN, 1).alias("source_name"),
        utc_date("committed_at").alias("dt"),
        F.lit(1).alias("commits"),
    )
    return (
        stack([load_counts, runs, feed_commits])
        .filter(F.col("source_name").isin(*FEEDS_BY_NAME) & F.col("dt").isNotNull())
        .groupBy("source_name", F.col("dt").alias("report_day"))
        .agg(*[total(name).alias(name) for name in _METRIC_COLUMNS])
        .withColumn(
            "alert",
            exceeds_quarantine_threshold(F.col("rows_quarantined"), F.col("rows_in")),
        )
    )
