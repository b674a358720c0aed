"""UTC date and time functions, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def floor_to(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Compute ``floor(value / divisor)`` in integer arithmetic, exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), MICROS_PER_HOUR))


def hour_of_day(ts: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return floor_div(
        F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR
    ).cast("int")


def to_date(ts: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")
    )


def day_name(date: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(F.lit(_DAY_NAMES), F.weekday(date))


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, with fractional seconds if nonzero."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")


def from_timestamp_ntz(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to ``timestamp_ltz``, interpreting it as UTC."""
    return F.concat(ts_ntz.cast("string"), F.lit("Z")).try_cast("timestamp_ltz")
