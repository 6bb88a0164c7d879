"""Arithmetic on UTC timestamps stored without a time zone (`timestamp_ntz`).

`date_trunc` and `timestampdiff` convert through the session time zone and shift times that fall into a
daylight-saving gap. These helpers use intervals instead, so they give the same result in any time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TEN_MINUTES = timedelta(minutes=10)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that every write in a run gets the same timestamp."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains `timestamp`."""
    seconds = (timestamp - timestamp_literal(date.min)).cast("bigint")
    return F.call_function("div", seconds, F.lit(int(bucket_size.total_seconds())))


def floor_time(timestamp: Column, bucket_size: timedelta) -> Column:
    """Round `timestamp` down to the start of its bucket."""
    return timestamp_literal(date.min) + time_bucket_index(
        timestamp, bucket_size
    ) * F.lit(bucket_size)


def next_bucket_start(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the first bucket boundary strictly after `timestamp`."""
    return floor_time(timestamp, bucket_size) + F.lit(bucket_size)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def is_within_interval(start: Column, end: Column, max_interval: timedelta) -> Column:
    """Return whether `end` is at most `max_interval` after `start`. False if either is null."""
    return F.coalesce(end - start <= F.lit(max_interval), F.lit(False))
