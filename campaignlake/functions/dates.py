"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

type Days = date | str | Iterable[date | str]


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime, offset: timedelta = timedelta(0)) -> Column:
    """Build a timestamp literal from a timezone-aware datetime. ``offset`` may move it outside Python's year range."""
    return F.timestamp_micros(F.lit(to_micros(timestamp - EPOCH + offset)))


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this correctly handles the very old dates produced by unset clocks."""
    return F.expr(f"DATE '{day.isoformat()}'")


def date_in_days(day: Column, days: Iterable[date]) -> Column:
    return day.isin(list(map(day_literal, days)))


def timestamp_in_days(timestamp: str, days: Sequence[date]) -> Column:
    """Return whether a timestamp falls on one of the UTC ``days``. The range filter enables predicate pushdown."""
    start = timestamp_literal(utc_midnight(min(days)))
    end = timestamp_literal(datetime.combine(max(days), time.max, UTC))
    return F.col(timestamp).between(start, end) & date_in_days(
        utc_date(timestamp), days
    )


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def normalize_run_dates(days: Days) -> list[date]:
    """Normalize one or more run dates to a sorted, deduplicated list. Empty input or values raise ``ValueError``."""
    raw_dates = [days] if isinstance(days, date | str) else list(days)
    if not raw_dates or not all(raw_dates):
        raise ValueError("a run needs at least one date, and none may be empty")
    return sorted(
        {date.fromisoformat(day) if isinstance(day, str) else day for day in raw_dates}
    )


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of length ``interval`` that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(interval))


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    return F.timestamp_micros(period_number(timestamp, interval) * to_micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def get_time_range(df: DataFrame, timestamp: str) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column, or None if it has no non-null values."""
    min_us, max_us = df.agg(
        F.unix_micros(F.min(timestamp)), F.unix_micros(F.max(timestamp))
    ).first()
    return (
        None
        if min_us is None
        else (
            EPOCH + timedelta(microseconds=min_us),
            EPOCH + timedelta(microseconds=max_us),
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; null if invalid. A plain cast would also accept '2025' or trailing text."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or a UTC offset; null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a full date and time, assuming UTC when it has no offset; null if invalid."""
    is_naive = text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z")
    return F.when(is_naive, F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(
        parse_instant(text)
    )
