"""Schemas and required columns for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns required by the batch job, mapped to their accepted type families.
REQUIRED_TRIP_COLUMNS = {
    "tpep_pickup_datetime": TimestampNTZType,
    "tpep_dropoff_datetime": TimestampNTZType,
    "passenger_count": IntegralType,
    "trip_distance": NumericType,
    "pulocationid": IntegralType,
    "dolocationid": IntegralType,
    "fare_amount": NumericType,
}
REQUIRED_ZONE_COLUMNS = {
    "locationid": IntegralType,
    "borough": StringType,
    "zone": StringType,
}

ZONE_COLUMNS = ("locationid", "borough", "zone", "service_zone")

# A full meter record: the columns of a monthly trip file, plus the id and month added at ingestion.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
        StructField("file_month", DateType()),
    ]
)

# A late, corrected or voided record. For a given trip, a higher update_id is newer.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("is_void", BooleanType()),
        *TRIP_SCHEMA.fields,
    ]
)

# The amounts that add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
