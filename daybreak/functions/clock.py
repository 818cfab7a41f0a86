"""Date and time-of-day helpers for timestamps.

All values are derived from epoch time, so they are independent of the Spark session time zone.
"""

from datetime import UTC, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HALF_HOUR = 30 * SECONDS_PER_MINUTE
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(dt))


def seconds_since_midnight(time_of_day: time) -> int:
    """Convert a time of day to seconds since midnight."""
    return (
        time_of_day.hour * SECONDS_PER_HOUR
        + time_of_day.minute * SECONDS_PER_MINUTE
        + time_of_day.second
    )


def session_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the timestamp's calendar date in `zone`."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(timestamp, zone) / SECONDS_PER_DAY).cast("int")
    )


def second_of_day(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the time of day in `zone` as whole seconds since midnight."""
    return F.pmod(_local_epoch_seconds(timestamp, zone), SECONDS_PER_DAY).cast("int")


def interval_start(
    timestamp: Column | str, width_seconds: Column | int = SECONDS_PER_MINUTE
) -> Column:
    """Truncate a timestamp to the start of its interval. Intervals are aligned to UTC midnight."""
    return F.timestamp_seconds(
        F.unix_seconds(timestamp) - second_of_day(timestamp) % width_seconds
    )


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    parts = (
        seconds / SECONDS_PER_HOUR,
        seconds % SECONDS_PER_HOUR / SECONDS_PER_MINUTE,
        seconds % SECONDS_PER_MINUTE,
    )
    return F.concat_ws(
        ":", *(F.lpad(F.floor(part).cast("string"), 2, "0") for part in parts)
    )


def parse_time(text: Column | str) -> Column:
    """Parse HH:mm:ss into seconds since midnight. Return null if any component is missing or non-numeric."""
    hour, minute, second = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hour * SECONDS_PER_HOUR + minute * SECONDS_PER_MINUTE + second


def half_hour(timestamp: Column | str) -> Column:
    """Return the index of the half-hour bucket within the UTC day, from 0 to 47."""
    return F.floor(second_of_day(timestamp) / SECONDS_PER_HALF_HOUR)


def format_half_hour(bucket: Column) -> Column:
    """Format the start time of a half-hour bucket as HH:mm."""
    return F.substring(format_time(bucket * SECONDS_PER_HALF_HOUR), 1, 5)


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )
