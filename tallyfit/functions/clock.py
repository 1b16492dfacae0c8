"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, rounding down."""
    truncated = interval.cast("bigint")
    is_rounded_up = truncated * lit(timedelta(seconds=1)) > interval
    return truncated - is_rounded_up.cast("bigint")


def time_bucket_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the timestamp's epoch-aligned bucket index. ``duration`` must be whole seconds."""
    return floor(
        interval_to_seconds(timestamp - timestamp_ntz_lit(EPOCH))
        / duration.total_seconds()
    )


def time_bucket_start(bucket_index: Column, duration: timedelta) -> Column:
    """Return the start time of a bucket; the inverse of :func:`time_bucket_index`."""
    return timestamp_ntz_lit(EPOCH) + bucket_index * lit(duration)
