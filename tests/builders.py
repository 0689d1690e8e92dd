"""Helpers for building small, synthetic test inputs."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from campaignlake.feeds import EMAIL, Feed
from campaignlake.schemas import create_small_dataframe
from campaignlake.sources.inputs import build_delivery_schema
from campaignlake.storage.lakehouse import Lakehouse

EMAIL_HEADER = ",".join(EMAIL.fields)


class Interrupted(Exception):
    """Raised to simulate a crash."""


def day(day_of_month: int) -> date:
    """Return the date of the given day in March 2025."""
    return date(2025, 3, 1) + timedelta(days=day_of_month - 1)


def at(day_of_month: int, hours: float = 0, **offset: float) -> datetime:
    """Return a UTC timestamp offset from midnight on the given day in March 2025."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        days=day_of_month - 1, hours=hours, **offset
    )


def hit(
    event_id: str,
    event_ts: datetime | None = at(1),
    visitor_id: str | None = "v",
    **fields,
) -> dict:
    return {
        "event_id": event_id,
        "visitor_id": visitor_id,
        "event_ts": event_ts,
        **fields,
    }


def deliveries(
    spark: SparkSession, feed: Feed, rows: list[dict], dt: date = day(1)
) -> DataFrame:
    """Build a DataFrame of records delivered on ``dt`` in list order. Rows can override the delivery metadata."""
    defaults = {"dt": dt, "landed_at": at(dt.toordinal() - day(0).toordinal(), 23)}
    numbered_rows = [
        defaults | {"arrival_no": dt.toordinal() * 1000 + i} | row
        for i, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, numbered_rows, build_delivery_schema(feed))


def serialize_record(record: dict | str) -> str:
    def format_datetime(value: date) -> str:
        return value.strftime(
            "%Y-%m-%d %H:%M:%S" if isinstance(value, datetime) else "%Y-%m-%d"
        )

    return (
        record
        if isinstance(record, str)
        else json.dumps(record, default=format_datetime)
    )


def write_landing_file(
    lake: Lakehouse, feed: Feed, dt: date, file_name: str, records: list[dict | str]
) -> Path:
    """Write a text file to the landing zone, simulating a delivery from a source system."""
    path = Path(lake.landing(feed), f"dt={dt}", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{serialize_record(record)}\n" for record in records), encoding="utf-8"
    )
    return path


def interrupt(*_, **__):
    raise Interrupted
