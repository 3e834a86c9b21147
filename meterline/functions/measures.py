"""Columns derived from a single trip record: duration, price ratios and calendar fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    epoch_second,
    epoch_second_sql,
)
from meterline.functions.money import round_to_cents

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Wall-clock duration; can be zero or negative if the meter's clock was wrong.
DURATION_SECONDS = (
    f"({epoch_second_sql(DROPOFF_TIME)} - {epoch_second_sql(PICKUP_TIME)})"
)
DURATION_MINUTES = f"({DURATION_SECONDS} / {MINUTE})"
FARE_PER_MILE = "try_divide(double(fare_amount), trip_distance)"

# Sunday and Saturday, using `dayofweek` numbering (Sunday = 1, Saturday = 7).
WEEKEND_DAYS = (1, 7)

# Maps each measure name in the distribution reports to its source column.
MEASURE_COLUMNS = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
}

# 1970-01-01 was a Thursday.
_FIRST_SUNDAY = 3 * DAY


def pickup_second() -> Column:
    return epoch_second(PICKUP_TIME)


def dropoff_second() -> Column:
    return epoch_second(DROPOFF_TIME)


def pickup_date() -> Column:
    return expr(
        f"date_from_unix_date(int(floor({epoch_second_sql(PICKUP_TIME)} / {DAY})))"
    )


def duration_seconds() -> Column:
    return expr(DURATION_SECONDS)


def duration_minutes() -> Column:
    return expr(DURATION_MINUTES)


def price_ratios() -> dict[str, Column]:
    """Return fare per mile and per `trip_duration_minutes`, to the cent; null on a zero divisor."""
    return {
        "fare_per_mile": round_to_cents(FARE_PER_MILE),
        "fare_per_minute": round_to_cents(
            "try_divide(fare_amount, trip_duration_minutes)"
        ),
    }


def calendar_fields(timestamp_column: str = PICKUP_TIME) -> dict[str, Column]:
    """Return the hour, day of week and a non-null weekend flag.

    The results match `hour` and `dayofweek`, which allocate date objects for every row and would
    double the cost of a scan.
    """
    seconds = epoch_second_sql(timestamp_column)
    day_of_week = f"int(pmod({seconds} - {_FIRST_SUNDAY}, {WEEK}) div {DAY} + 1)"
    return {
        "pickup_hour": expr(f"int(pmod({seconds}, {DAY}) div {HOUR})"),
        "pickup_day_of_week": expr(day_of_week),
        "is_weekend": expr(f"IF({day_of_week} IN {WEEKEND_DAYS}, 1, 0)"),
    }
