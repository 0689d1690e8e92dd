"""Backfill of historical deliveries in resumable batches."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed, union_feed_reports
from campaignlake.governance.audit import JobRun
from campaignlake.plans.ingest import ingest_deliveries
from campaignlake.plans.load_reports import count_stored_rows
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import collect_delivery_days
from campaignlake.storage.lakehouse import Lakehouse

JOB_NAME = "backfill"
DAYS_PER_STEP = 35


def backfill(
    lake: Lakehouse,
    deliveries: Mapping[Feed, DataFrame],
    run_name: str,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Load all pending days of the given feeds into bronze and silver, oldest first.

    Days are marked complete after each step, so an interrupted run loses at most one step, and
    retrying that step is idempotent. Smaller steps lose less work but rewrite silver more often.
    """

    def backfill_feed(feed: Feed) -> None:
        completed_days = collect_delivery_days(
            lake.finished_loads.read().filter(F.col("source_name") == feed.name)
        )
        pending_days = sorted(
            set(collect_delivery_days(deliveries[feed])) - set(completed_days)
        )
        for days in batched(pending_days, days_per_step):
            _load_step(lake, feed, deliveries[feed], days, run_name)

    run_concurrently(lake.spark, backfill_feed, deliveries)


def get_backfill_progress(lake: Lakehouse) -> DataFrame:
    """Return the stored row counts for each completed source and day, with the run that completed it."""
    progress = union_feed_reports(lambda feed: count_stored_rows(lake, feed)).join(
        lake.finished_loads.read(), ["source_name", "dt"]
    )
    return progress.select(
        "source_name",
        "dt",
        "rows_bronze",
        "rows_quarantined",
        "rows_silver",
        "finished_by",
    )


def _load_step(
    lake: Lakehouse,
    feed: Feed,
    deliveries: DataFrame,
    days: Sequence[date],
    run_name: str,
) -> None:
    ingest_deliveries(
        JobRun(lake, JOB_NAME, days, feed.name, run_name), feed, deliveries
    )
    completion_record = {
        "source_name": feed.name,
        "finished_by": run_name,
        "logged_at": datetime.now(UTC),
    }
    lake.finished_loads.add(completion_record | {"dt": day} for day in days)
