"""Helpers for naive UTC timestamps (TIMESTAMP_NTZ), independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(UTC))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def timestamp_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain `lit` would shift it by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(f"({column} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def period_number(column: str, seconds: int) -> Column:
    """Count the full periods of length `seconds` between the Unix epoch and the timestamp."""
    return F.expr(f"({column} - {_EPOCH}) DIV INTERVAL {seconds} SECONDS")


def period_start(column: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the minute or hour."""
    return from_epoch_seconds(period_number(column, seconds) * seconds)


def to_event_date(column: str) -> Column:
    """Cast a timestamp to a date aliased as `event_date`."""
    return F.expr(f"CAST({column} AS DATE) AS event_date")
