"""Audit logging for all jobs, and reports derived from the audit log."""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.dates import (
    SECOND,
    elapsed_time,
    parse_instant,
    utc_date,
    week_start,
)
from campaignlake.operators.timeline import Timeline, running_max
from campaignlake.storage.lakehouse import Lakehouse

STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

type RowCounts = Mapping[date, int]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum retries, retry delay and per-attempt time limit for an activity."""

    retries: int
    pause: timedelta
    time_limit: timedelta


# SLA retry and time limits for each step of the daily run.
RETRY_POLICIES = {
    "bronze": RetryPolicy(
        retries=2, pause=timedelta(seconds=60), time_limit=timedelta(hours=1)
    ),
    "silver": RetryPolicy(
        retries=1, pause=timedelta(seconds=60), time_limit=timedelta(hours=1)
    ),
    "gold": RetryPolicy(
        retries=1, pause=timedelta(seconds=120), time_limit=timedelta(hours=2)
    ),
}


@dataclass(frozen=True)
class JobRun:
    """A job run over one or more dates that logs the start and end of each activity."""

    lake: Lakehouse
    job_name: str
    days: Sequence[date]
    source_name: str | None = None
    name: str = field(default_factory=lambda: str(uuid.uuid4()))
    policies: Mapping[str, RetryPolicy] = field(default_factory=dict)

    def log(
        self,
        activity: str,
        status: str,
        row_counts: RowCounts | None = None,
        details: str | None = None,
    ) -> None:
        """Append one audit event per run date, with the same run id as a load of only that source and date."""
        now = datetime.now(UTC).isoformat()
        self.lake.audit_log.add(
            {
                "event_ts": now,
                "job_name": self.job_name,
                "activity": activity,
                "status": status,
                "row_count": (row_counts or {}).get(run_date),
                "details": details,
                "run_id": f"{self.name}/{self.source_name or 'all'}/{run_date}",
                "source_name": self.source_name,
                "run_date": run_date,
            }
            for run_date in self.days
        )

    def perform(self, activity: str, task: Callable[[], RowCounts | None]) -> None:
        """Run ``task`` under the activity's retry policy and log every attempt. ``task`` must be idempotent."""
        policy = self.policies.get(activity)
        for retries_left in range(policy.retries if policy else 0, -1, -1):
            self.log(activity, STARTED)
            try:
                row_counts = task()
            except Exception as error:
                self.log(activity, FAILED, details=f"{type(error).__name__}: {error}")
                if not retries_left:
                    raise
                time.sleep(policy.pause.total_seconds())
            else:
                self.log(activity, SUCCEEDED, row_counts)
                return


def summarize_activity_outcomes(events_df: DataFrame) -> DataFrame:
    """Summarize attempts, outcome and duration per run and activity.

    Events are deduplicated, and those without a valid timestamp are dropped. The latest event
    determines the outcome, with ties resolved in favor of success.
    """
    parsed_df = events_df.distinct().withColumn("at", parse_instant(F.col("event_ts")))
    status, event_time = F.col("status"), F.col("at")
    return (
        parsed_df.filter(event_time.isNotNull())
        .groupBy("run_id", "activity")
        .agg(
            F.count_if(status == STARTED).alias("attempts"),
            F.count_if(status == FAILED).alias("failures"),
            F.min(event_time).alias("first_ts"),
            F.max(event_time).alias("last_ts"),
            elapsed_time(F.min(event_time), F.max(event_time), SECOND).alias(
                "duration_seconds"
            ),
            _latest_outcome().alias("outcome"),
            F.max(F.when(status == SUCCEEDED, F.col("row_count"))).alias("row_count"),
        )
    )


def compute_sla_metrics(
    events_df: DataFrame, policies: Mapping[str, RetryPolicy] = RETRY_POLICIES
) -> DataFrame:
    """Count run outcomes and retry or time limit breaches per activity and start week.

    The time limit applies per attempt, measured from a start event to the end event directly after
    it. On equal timestamps, end events sort before start events because a retry may begin immediately.
    An attempt missing either event has no duration. Events are deduplicated after timestamp parsing,
    so duplicates with different timestamp formats count once.
    """

    def policy_limit(get_limit: Callable[[RetryPolicy], float]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("activity") == name, get_limit(policy))
                for name, policy in policies.items()
            ]
        )

    status = F.col("status")
    run_keys = ["run_id", "activity"]
    parsed_df = (
        events_df.select(
            *run_keys, status, parse_instant(F.col("event_ts")).alias("at")
        )
        .dropna()
        .distinct()
    )
    parsed_df = parsed_df.filter(status.isin(STARTED, SUCCEEDED, FAILED)).withColumn(
        "starts", status == STARTED
    )
    lagged_df = Timeline.of(run_keys, "at", ["starts", "status"]).before(
        parsed_df, last=running_max(F.struct("at", "starts"))
    )
    attempt_seconds = F.when(
        F.col("last.starts") & ~F.col("starts"), elapsed_time("last.at", "at", SECOND)
    )
    runs_df = lagged_df.groupBy(*run_keys).agg(
        week_start(utc_date(F.min("at"))).alias("week_start"),
        F.greatest(F.count_if("starts"), F.count_if(~F.col("starts"))).alias(
            "attempts"
        ),
        F.max(attempt_seconds).alias("longest"),
        _latest_outcome().alias("outcome"),
    )
    return runs_df.groupBy("activity", "week_start").agg(
        F.count("*").alias("runs"),
        *[
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("succeeded", "failed", "unfinished")
        ],
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(
            F.col("attempts") - 1 > policy_limit(lambda policy: policy.retries)
        ).alias("over_retry_limit"),
        F.count_if(
            F.col("longest") > policy_limit(lambda policy: policy.time_limit / SECOND)
        ).alias("over_time_limit"),
        F.max("longest").alias("longest_attempt_seconds"),
    )


def find_pending_loads(landed_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the landed (source_name, dt) partitions not yet loaded into silver, with the step to resume from."""

    def has_succeeded(activity: str) -> Column:
        return F.bool_or(
            (F.col("activity") == activity) & (F.col("status") == SUCCEEDED)
        ).alias(activity)

    events_by_load = events_df.groupBy("source_name", F.col("run_date").alias("dt"))
    progress_df = events_by_load.agg(has_succeeded("bronze"), has_succeeded("silver"))
    landed_counts_df = landed_df.groupBy("source_name", "dt").agg(
        F.count("*").alias("rows_waiting")
    )
    return (
        landed_counts_df.join(progress_df, ["source_name", "dt"], "left")
        .filter(~F.col("silver").eqNullSafe(True))
        .select(
            *landed_counts_df.columns,
            F.when(F.col("silver").isNull(), "never_run")
            .otherwise("unfinished")
            .alias("state"),
            F.when(F.col("bronze"), "silver").otherwise("bronze").alias("resume_from"),
        )
    )


def _latest_outcome() -> Column:
    """Return the outcome of a group's latest event by ``at``, resolving ties in favor of success."""

    def is_latest_status(status: str) -> Column:
        return F.max(F.when(F.col("status") == status, F.col("at"))) == F.max("at")

    return (
        F.when(is_latest_status(SUCCEEDED), "succeeded")
        .when(is_latest_status(FAILED), "failed")
        .otherwise("unfinished")
    )
