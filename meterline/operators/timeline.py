"""Window over nearby events without putting a busy zone's entire history in one partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, isnotnull, lit, sequence, stack

from meterline.functions.clock import DAY
from meterline.functions.measures import dropoff_second, pickup_second


def trip_ends(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot trips into `(is_pickup, locationid, second)` events, dropping null zone ids."""
    pickup = (lit(True), col("pulocationid"), pickup_second())
    dropoff = (lit(False), col("dolocationid"), dropoff_second())
    events = stack(lit(2), *pickup, *dropoff).alias("is_pickup", "locationid", "second")
    return trips.select(*passthrough_columns, events).filter(isnotnull("locationid"))


def assign_time_blocks(
    events: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign events to overlapping day-long blocks based on their `second` column.

    Each row appears in its own `block`, with `at_home` set to true, and is replicated into any
    other block whose rows could reach it within `look_back` or `look_ahead` seconds. A window
    partitioned by block therefore gives exact results for the `at_home` rows. With one row per
    second, a block's size is bounded by its time span rather than by trip volume.
    """
    second = col("second")
    blocks = sequence(
        floor((second - look_ahead) / DAY), floor((second + look_back) / DAY)
    )
    exploded = events.withColumn("block", explode(blocks))
    return exploded.withColumn("at_home", col("block") == floor(second / DAY))
