"""Detect vendor feed outages: intervals with no records from one vendor while others were active.

Records are pre-aggregated by vendor and second, so downstream work scales with the time range, not
the trip volume. The record count for an interval is the difference of two running totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    last_day,
    lead,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from meterline.functions.clock import (
    DAY,
    MINUTE,
    floor_to,
    start_of_month,
    epoch_to_timestamp,
)
from meterline.functions.measures import pickup_second
from meterline.operators.running import with_running_totals
from meterline.operators.totals import sum_columns
from meterline.sources.tables import create_inline_table, read_table
from meterline.sources.workspace import materialize

MAX_PAUSE_SECONDS = 10 * MINUTE
MIN_OTHER_RECORDS = 20


def find_gaps(
    trips: DataFrame,
    max_pause_seconds: int = MAX_PAUSE_SECONDS,
    min_other_records: int = MIN_OTHER_RECORDS,
) -> DataFrame:
    """Return the gaps longer than `max_pause_seconds` in each vendor's feed.

    A gap is reported only if other vendors sent at least `min_other_records` records during it.
    Gaps are measured by pickup time over the range of file months. `expected_records` estimates the
    missing records from the vendor's overall share, and `still_silent` flags a gap that is still
    open at the end of the range.
    """
    start, end = _get_time_range(trips)
    records = trips.select("trip_id", "vendorid", pickup_second().alias("second"))
    in_range = records.filter(
        isnotnull("vendorid") & col("second").between(start, end - 1)
    )
    counts = (
        in_range.distinct()
        .groupBy("vendorid", "second")
        .agg(count("*").alias("records"))
    )
    counts = materialize(counts, "records-per-second")

    bounds = create_inline_table(
        trips.sparkSession, [(start, 0), (end, 0)], "second long, records long"
    )
    per_second = (
        counts.drop("vendorid")
        .union(bounds)
        .groupBy("second")
        .agg(*sum_columns("records"))
    )
    timeline = with_running_totals(
        per_second.withColumn("feed", lit(0)), ["feed"], ["second"], ["records"]
    )
    start_totals = timeline.selectExpr(
        "second AS gap_start", "records_so_far AS until_start"
    )
    end_totals = timeline.selectExpr(
        "second AS gap_end", "records_so_far - records AS before_end", "records_total"
    )
    other_count = col("before_end") - col("until_start")
    vendor_count = col("own_records")
    return (
        _find_inactive_intervals(counts, start, end, max_pause_seconds)
        .join(start_totals, "gap_start")
        .join(end_totals, "gap_end")
        .filter(other_count >= min_other_records)
        .select(
            "vendorid",
            epoch_to_timestamp(col("gap_start")).alias("gap_start"),
            epoch_to_timestamp(col("gap_end")).alias("gap_end"),
            (col("gap_end") - col("gap_start")).alias("gap_seconds"),
            other_count.alias("other_records"),
            (
                other_count
                * try_divide(vendor_count, col("records_total") - vendor_count)
            ).alias("expected_records"),
            (col("gap_end") == end).alias("still_silent"),
        )
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals with no records from a vendor while other vendors were active."""
    return find_gaps(read_table(spark, data_dir, "trips"))


def _get_time_range(trips: DataFrame) -> tuple[int, int]:
    """Return the half-open range [start, end) covering all file months, in epoch seconds."""
    start_date = start_of_month(F.min("file_month"))
    end_date = last_day(F.max("file_month")) + 1
    epoch_days = trips.agg(unix_date(start_date), unix_date(end_date)).first()
    return tuple((day or 0) * DAY for day in epoch_days)


def _find_inactive_intervals(
    counts: DataFrame, start: int, end: int, max_pause_seconds: int
) -> DataFrame:
    """Return each vendor's inactive intervals longer than `max_pause_seconds`.

    Time buckets are too short to contain such an interval, so only their endpoints need sorting.
    """
    buckets = counts.groupBy(
        "vendorid", floor_to(col("second"), max_pause_seconds + 1)
    ).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        *sum_columns("records"),
    )
    vendor_window = Window.partitionBy("vendorid")
    boundaries = buckets.withColumns(
        {
            "own_records": F.sum("records").over(vendor_window),
            "opening": when(
                row_number().over(vendor_window.orderBy("first")) == 1, col("first")
            ),
            "next": lead("first", default=end).over(vendor_window.orderBy("first")),
        }
    )
    stack_expr = f"stack(2, {start}L, opening, last, next) AS (gap_start, gap_end)"
    intervals = boundaries.selectExpr("vendorid", "own_records", stack_expr)
    return intervals.filter(col("gap_end") - col("gap_start") > max_pause_seconds)
