"""Per-load row counts and alerts, written to queryable logs for monitoring."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql import Column

from campaignlake.config import QUARANTINE_ALERT_PERCENT
from campaignlake.storage.lakehouse import Lakehouse

WHOLE_DAY = "whole day"


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for one source and date. ``rows_in`` excludes malformed lines, which could not be parsed."""

    source_name: str
    dt: date
    rows_in: int = 0
    rows_quarantined: int = 0
    rows_malformed: int = 0

    @property
    def rows_clean(self) -> int:
        return self.rows_in - self.rows_quarantined


def exceeds_quarantine_threshold(
    rows_quarantined: int | Column,
    rows_in: int | Column,
    threshold_pct: float = QUARANTINE_ALERT_PERCENT,
) -> bool | Column:
    """Return whether the quarantine rate strictly exceeds ``threshold_pct``, using exact integer arithmetic."""
    max_ratio = Fraction(str(threshold_pct)) / 100
    return rows_quarantined * max_ratio.denominator > rows_in * max_ratio.numerator


def log_run_metrics(
    lake: Lakehouse,
    stage: str,
    loads: Iterable[LoadCounts],
    batch_label: str = WHOLE_DAY,
) -> None:
    """Log row counts for a batch of each day's records, and alert on loads above the quarantine threshold."""
    now, metrics, alerts = datetime.now(UTC), [], []
    for load in loads:
        ratio = load.rows_quarantined / load.rows_in if load.rows_in else 0.0
        should_alert = exceeds_quarantine_threshold(
            load.rows_quarantined, load.rows_in, lake.config.quarantine_alert_percent
        )
        derived_metrics = {
            "rows_clean": load.rows_clean,
            "quarantine_ratio": ratio,
            "alert": should_alert,
        }
        metrics.append(
            asdict(load)
            | derived_metrics
            | {"stage": stage, "portion": batch_label, "logged_at": now}
        )
        if should_alert:
            message = f"{load.rows_quarantined} of {load.rows_in} rows were quarantined"
            alerts.append(
                _build_alert("quarantine_ratio", message, load.dt, load.source_name)
            )
    lake.run_metrics.add(metrics)
    if alerts:
        lake.alerts.add(alerts)


def log_alert(
    lake: Lakehouse,
    alert_type: str,
    message: str,
    run_dates: Sequence[date | None],
    source_name: str | None = None,
) -> None:
    """Log one alert per affected run date."""
    lake.alerts.add(
        _build_alert(alert_type, message, run_date, source_name)
        for run_date in run_dates
    )


def _build_alert(
    alert_type: str, message: str, run_date: date | None, source_name: str | None
) -> dict:
    alert = {
        "kind": alert_type,
        "source_name": source_name,
        "run_date": run_date,
        "message": message,
    }
    return alert | {"logged_at": datetime.now(UTC)}
