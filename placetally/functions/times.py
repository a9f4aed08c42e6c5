"""UTC date and time helpers that use integer arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
NANOS_PER_MILLI = 1_000_000
NANOS_PER_HOUR = 1000 * MICROS_PER_HOUR
NANOS_PER_DAY = 1000 * MICROS_PER_DAY


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, since doubles cannot represent epoch nanoseconds exactly."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_nanos(timestamp: Column) -> Column:
    """Convert a timestamp to epoch nanoseconds, returning null on 64-bit overflow."""
    return try_multiply(unix_micros(timestamp), lit(1000))


def nanos_to_date(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return date_from_unix_date(floor_div(nanos, NANOS_PER_DAY).cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def format_utc_time(timestamp: Column) -> Column:
    """Format the UTC time of day as ``HHMMSS``, truncating fractional seconds."""
    second_of_day = pmod(unix_seconds(timestamp), lit(86400))
    return format_string(
        "%02d%02d%02d",
        floor(second_of_day / 3600),
        floor(second_of_day % 3600 / 60),
        second_of_day % 60,
    )


def utc_timestamp_at_hour(date: Column, hour: int) -> Column:
    """Return the timestamp at the start of the given UTC hour on ``date``."""
    return timestamp_micros(
        unix_date(date).cast("long") * MICROS_PER_DAY + hour * MICROS_PER_HOUR
    )


def readable_timestamp(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding half up to the nearest millisecond."""
    should_round_up = pmod(nanos, lit(NANOS_PER_MILLI)) >= NANOS_PER_MILLI // 2
    return timestamp_millis(
        floor_div(nanos, NANOS_PER_MILLI) + should_round_up.cast("long")
    )
