"""Incremental extraction from the legacy CRM using a persisted high-water mark."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.dates import timestamp_literal, get_time_range
from campaignlake.storage.files import StateLog
from campaignlake.storage.lakehouse import Lakehouse

# Extracting from this high-water mark performs a full load.
INITIAL_HIGH_WATER_MARK = datetime.min.replace(tzinfo=UTC)


class HighWaterMarkError(RuntimeError):
    """Raised when the high-water mark is missing or stale, which could silently reload or skip rows."""


class HighWaterMark:
    """The start timestamp of a job's next extraction. All previous values are retained in a state log."""

    def __init__(self, lake: Lakehouse, job_name: str):
        self.job_name = job_name
        self._log = StateLog(lake.spark, lake.folder("marks", job_name))

    def read(self) -> datetime:
        """Return the high-water mark. Raise if it is missing, empty, or earlier than the last successful run's."""
        state = self._log.latest() or {}
        if not state.get("mark"):
            raise HighWaterMarkError(
                f"{self.job_name} has no mark; set one before its first run"
            )
        high_water_mark = datetime.fromisoformat(state["mark"])
        if state["left_by_last_run"] and high_water_mark < datetime.fromisoformat(
            state["left_by_last_run"]
        ):
            raise HighWaterMarkError(
                f"the mark of {self.job_name} is stale: {high_water_mark} is before {state['left_by_last_run']}"
            )
        return high_water_mark

    def set(self, timestamp: datetime | None, rewind: bool = False) -> None:
        """Set the high-water mark manually.

        Pass ``rewind`` to move it before the last successful run's value; otherwise the next run fails.
        """
        last_run_mark = (
            None if rewind else (self._log.latest() or {}).get("left_by_last_run")
        )
        self._log.add(
            {
                "mark": timestamp and timestamp.isoformat(),
                "left_by_last_run": last_run_mark,
            }
        )

    def advance(self, timestamp: datetime) -> None:
        self._log.add(
            {"mark": timestamp.isoformat(), "left_by_last_run": timestamp.isoformat()}
        )


@contextmanager
def pulled_changes(
    lake: Lakehouse, job_name: str, source: DataFrame, until: datetime | None = None
) -> Iterator[DataFrame]:
    """Yield rows changed at or after the job's high-water mark, and advance it if the ``with`` block succeeds.

    The source is read once, into the staging table ``legacy.<job_name>_pulled``. Rows exactly at the
    high-water mark are extracted again on the next run, because more rows may have been written
    with the same timestamp.
    """
    high_water_mark = HighWaterMark(lake, job_name)
    since = high_water_mark.read()
    changed_at = F.col("last_updated_dt")
    changes = source.filter(changed_at >= timestamp_literal(since))
    staging = lake.table(f"legacy.{job_name}_pulled")
    staging.replace(
        changes.filter(changed_at < timestamp_literal(until)) if until else changes
    )
    staged_changes = staging.read()
    _, next_mark = get_time_range(staged_changes, "last_updated_dt") or (since, since)
    yield staged_changes
    high_water_mark.advance(next_mark)
