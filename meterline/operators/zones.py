"""Validate the zone lookup and join it to trips on their pickup and dropoff zone ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from meterline.errors import InputError
from meterline.operators.small import broadcast_if_small

ZONE_ID_COLUMN_BY_END = {"pickup": "pulocationid", "dropoff": "dolocationid"}
ROUTE_COLUMNS = tuple(ZONE_ID_COLUMN_BY_END.values())
ZONE_NAME_COLUMNS = tuple(
    f"{end}_{field}"
    for end in ZONE_ID_COLUMN_BY_END
    for field in ("zone_id", "borough", "zone")
)

_MAX_IDS_IN_ERROR = 100


def has_route() -> Column:
    """True when both zone ids are non-null, whether or not they exist in the lookup."""
    return col("pulocationid").isNotNull() & col("dolocationid").isNotNull()


def alias_zones(zones: DataFrame, prefix: str) -> DataFrame:
    """Alias the lookup for a join as `<prefix>_zone_id`, `<prefix>_borough` and `<prefix>_zone`."""
    lookup = zones.select("locationid", "borough", "zone")
    return broadcast_if_small(
        lookup.toDF(f"{prefix}_zone_id", f"{prefix}_borough", f"{prefix}_zone")
    )


def with_zone(df: DataFrame, zones: DataFrame, end: str) -> DataFrame:
    """Left join the `pickup` or `dropoff` zone. Unmatched rows get null zone columns."""
    join_condition = col(ZONE_ID_COLUMN_BY_END[end]) == col(f"{end}_zone_id")
    return df.join(alias_zones(zones, end), join_condition, "left")


def with_both_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone(with_zone(df, zones, "pickup"), zones, "dropoff")


def filter_known_zones(df: DataFrame, zones: DataFrame, *id_columns: str) -> DataFrame:
    """Keep rows where every column in `id_columns` matches a zone id in the lookup."""
    zone_ids = broadcast_if_small(zones.select("locationid"))
    for column in id_columns:
        df = df.join(zone_ids.toDF(column), column, "left_semi")
    return df


def count_unique_zones(zones: DataFrame) -> int:
    """Count the lookup's rows. Raise on duplicate ids, which would fan out trips in a join."""
    id_counts = zones.groupBy("locationid").count()
    is_duplicate = (col("count") > 1) & col("locationid").isNotNull()
    row_count, duplicate_count = id_counts.agg(
        F.sum("count"), count_if(is_duplicate)
    ).first()
    if duplicate_count:
        sample_rows = (
            id_counts.filter(is_duplicate).orderBy("locationid").take(_MAX_IDS_IN_ERROR)
        )
        sample_ids = ", ".join(str(row[0]) for row in sample_rows)
        raise InputError(
            f"the zone lookup repeats {duplicate_count} of its ids: {sample_ids}"
        )
    return row_count or 0
