"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc`` and ``timestampdiff`` convert to the session time zone first, which shifts
results around daylight saving transitions. Interval arithmetic does not.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Aware datetimes are converted to UTC; naive ones are assumed UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, measured in whole seconds."""
    origin = utc_timestamp_literal(datetime.min)
    elapsed = seconds_between(origin, timestamp)
    return origin + lit(timedelta(seconds=1)) * (
        elapsed - elapsed % int(interval.total_seconds())
    )
