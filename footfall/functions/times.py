"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert to the session time zone, which
shifts timestamps around DST transitions. These functions use interval arithmetic to avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_sub,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000

# yyyy-MM-dd HH:mm:ss, with an optional T separator, fractional seconds and trailing Z. Year 0 is rejected.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?Z?\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp. Return null if it does not match ``TIME_PATTERN`` or is not a valid datetime."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(MICROSECOND))


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counting periods of ``duration`` from the Unix epoch."""
    return floor_div(micros_between(_epoch(), timestamp), duration // MICROSECOND)


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``duration``."""
    return start_of_period(period_index(timestamp, duration), duration)


def start_of_period(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return _epoch() + index * lit(duration)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def local_to_instant(timezone: str, local_time: Column) -> Column:
    """Convert ``local_time`` in ``timezone`` to an instant. Times in a DST gap shift forward by an hour."""
    return timestamp_micros(
        micros_between(
            _epoch(), convert_timezone(lit(timezone), lit("UTC"), local_time)
        )
    )


def instant_to_local(timezone: str, instant: Column) -> Column:
    """Convert ``instant`` to local time in ``timezone``. Inverse of ``local_to_instant``."""
    return convert_timezone(
        lit("UTC"), lit(timezone), start_of_period(unix_micros(instant), MICROSECOND)
    )


def _epoch() -> Column:
    return expr("timestamp_ntz '1970-01-01 00:00:00'")
