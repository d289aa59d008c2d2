"""Duration and size functions. Timestamps are timezone-naive, so results don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1024 * 1024


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded half-even to two decimal places."""
    return F.bround(seconds_between(start, end) / 60, 2)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp + F.make_dt_interval(secs=F.lit(seconds))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def mebibytes(n_bytes: Column) -> Column:
    """Convert a byte count to MiB, rounded half-even to two decimal places."""
    return F.bround(n_bytes / BYTES_PER_MIB, 2)
