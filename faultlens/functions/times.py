"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window``, ``withWatermark`` and ``trigger``."""
    return f"{to_micros(duration)} microseconds"


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp; negative before 1970."""
    return F.call_function(
        "div", F.unix_micros(floor_time(timestamp, period)), F.lit(to_micros(period))
    )


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def time_label(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to seconds, e.g. ``2025-03-03 07:08:09``."""
    second_of_day = F.pmod(
        period_number(timestamp, timedelta(seconds=1)), F.lit(86_400)
    )
    midnight = utc_date(timestamp).cast("timestamp_ntz")
    return (midnight + F.make_dt_interval(secs=second_of_day)).cast("string")
