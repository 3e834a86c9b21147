"""Ingest archived CSV trip files into a table compatible with the batch job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, when

from meterline.functions import csv_text
from meterline.sources.sinks import replace_tables
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

# Regex pattern and data type of each typed field, in CSV order. A free-text remark follows them.
TYPED_FIELDS = {
    "tpep_pickup_datetime": (csv_text.DATE_TIME, "timestamp_ntz"),
    "tpep_dropoff_datetime": (csv_text.DATE_TIME, "timestamp_ntz"),
    "passenger_count": (csv_text.INTEGER, "long"),
    "trip_distance": (csv_text.DECIMAL, "double"),
    "pulocationid": (csv_text.INTEGER, "long"),
    "dolocationid": (csv_text.INTEGER, "long"),
    "fare_amount": (csv_text.DECIMAL, "double"),
}
FIELDS = (*TYPED_FIELDS, "remark")


def parse_archive_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into typed rows and quarantined raw lines with a `status`.

    The status is `bad_shape` if a line doesn't have eight well-formed fields, or `bad_value` if a
    field is invalid for its type. Empty lines and headers at any position are skipped.
    """
    line = col("line_text")
    data_lines = lines.filter(~line.isin("", "\r") & ~line.startswith(FIELDS[0]))
    is_well_formed = csv_text.has_fields(line, [csv_text.ANY_FIELD] * len(FIELDS))
    status = when(is_well_formed, "bad_value").otherwise("bad_shape").alias("status")
    field_patterns = [
        csv_text.field_pattern(pattern) for pattern, _ in TYPED_FIELDS.values()
    ]
    is_parsable = csv_text.has_fields(line, [*field_patterns, csv_text.ANY_FIELD])
    return (
        data_lines.filter(is_parsable).select("line_id", *_values(line)),
        data_lines.filter(~is_parsable).select(
            "line_id", "file_name", "line_no", line, status
        ),
    )


def ingest_archive(lines: DataFrame, output_dir: str) -> list[DataFrame]:
    """Write and return the tables `archive_trips` and `archive_quarantine`."""
    trips, quarantine = parse_archive_lines(lines)
    return replace_tables(
        output_dir, archive_trips=trips, archive_quarantine=quarantine
    )


def archive_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive and return every data line with its status and typed values."""
    lines = read_table(spark, data_dir, "archive_csv_lines")
    trips, quarantine = ingest_archive(lines, resolve_output_dir(spark, output_dir))
    accepted = trips.select("line_id", lit("ok").alias("status"), *FIELDS)
    return accepted.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def _values(valid_line: Column) -> list[Column]:
    """Parse a line into columns. Only the remark can contain commas, so a limited split is safe."""
    fields = split(valid_line, ",", len(FIELDS))
    typed_columns = [
        csv_text.unquote(fields[index]).try_cast(data_type).alias(name)
        for index, (name, (_, data_type)) in enumerate(TYPED_FIELDS.items())
    ]
    remark = csv_text.unquote(
        csv_text.strip_carriage_return(fields[len(typed_columns)])
    )
    return [*typed_columns, remark.alias("remark")]
