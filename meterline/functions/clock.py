"""Wall-clock arithmetic that ignores the session time zone.

Meters record local time without a time zone. `date_trunc` and `timestampdiff` convert such values
through the session time zone and shift those that fall in a daylight-saving gap, so jobs use whole
wall-clock seconds since 1970-01-01 00:00 instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_second(column: str) -> Column:
    """Convert a timestamp column to whole epoch seconds, rounding down."""
    return expr(epoch_second_sql(column))


def epoch_second_sql(column: str) -> str:
    timestamp = f"CAST(`{column}` AS TIMESTAMP_NTZ)"
    # unix_timestamp truncates toward the epoch, which rounds fractional seconds up before 1970.
    is_rounded_up = (
        f"{timestamp} < {_EPOCH} AND extract(SECOND FROM {timestamp}) % 1 > 0"
    )
    return f"(unix_timestamp({timestamp}) - IF({is_rounded_up}, 1, 0))"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert an `epoch_second` value back to a timestamp."""
    return expr(_EPOCH) + seconds.cast("interval second")


def floor_to(seconds: Column, period: int) -> Column:
    """Round `seconds` down to a multiple of `period`."""
    return seconds - pmod(seconds, lit(period))


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `lit`, this handles dates from faulty clocks, such as year 1."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on the given date as a `timestamp_ntz`."""
    return date_literal(day).cast("timestamp_ntz")


def start_of_month(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(column.cast("date"), "month")
