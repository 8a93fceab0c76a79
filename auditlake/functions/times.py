"""Arithmetic on UTC ``timestamp_ntz`` values that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def utc_timestamp(text: str) -> Column:
    """Create a timestamp literal, such as ``utc_timestamp("2024-03-25")``."""
    return F.lit(text).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{int(seconds)}' SECOND")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(utc_timestamp("1970-01-01"), timestamp)


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    return floor_div(epoch_micros(timestamp), width_seconds * MICROS_PER_SECOND)


def time_bucket_start(bucket: Column, width_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return utc_timestamp("1970-01-01") + interval_seconds(width_seconds) * bucket


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def parse_event_time(text: Column) -> Column:
    """Read a real time written exactly like ``2024-04-01T09:30:00Z``; null for anything else."""
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    return F.when(is_well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
