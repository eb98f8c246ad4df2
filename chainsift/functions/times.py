"""UTC date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def floor_div(number: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    number = (col(number) if isinstance(number, str) else number).cast("bigint")
    return call_function("div", number - pmod(number, divisor), lit(divisor))


def day_of_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of_epoch(unix_seconds(instant))


def parse_clock(text: Column) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss[.ffffff]`` string to a timestamp, or null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_clock(instant: Column) -> Column:
    """Format a timestamp as a UTC ``yyyy-MM-dd HH:mm:ss.ffffff`` string."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return date_format(utc_timestamp, "yyyy-MM-dd HH:mm:ss.SSSSSS")
