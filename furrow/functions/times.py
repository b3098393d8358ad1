"""UTC date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div, floor_to

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamps outside the years 2000 to 2099 indicate a faulty clock.
PLAUSIBLE_FROM = datetime(2000, 1, 1, tzinfo=UTC)
PLAUSIBLE_BEFORE = datetime(2100, 1, 1, tzinfo=UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - EPOCH
    return value // timedelta(microseconds=1)


def to_millis(value: timedelta | datetime) -> int:
    """Convert a duration to milliseconds, or a datetime to epoch milliseconds, rounding down."""
    return to_micros(value) // 1000


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `withWatermark` and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_lit(value: datetime) -> Column:
    """Create a timestamp literal. Unlike `lit`, this treats naive datetimes as UTC on every machine."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def is_plausible_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the plausible timestamp range."""
    return (epoch_ms >= to_millis(PLAUSIBLE_FROM)) & (
        epoch_ms < to_millis(PLAUSIBLE_BEFORE)
    )


def to_plausible_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null if outside the plausible range."""
    return F.when(is_plausible_ms(epoch_ms), F.timestamp_millis(epoch_ms))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(period)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def part_of_day(epoch_ms: Column | str, bucket_size: timedelta) -> Column:
    """Return the zero-based index of the time bucket containing `epoch_ms` within its UTC day."""
    return floor_div(
        F.pmod(epoch_ms, F.lit(to_millis(DAY))), to_millis(bucket_size)
    ).cast("int")
