"""Load a new CSV edition of the zone lookup, and upsert it into the current lookup table."""

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    transform,
    when,
)

from meterline.errors import InputError
from meterline.functions import csv_text
from meterline.sources.schemas import ZONE_COLUMNS
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

_ATTRIBUTE_COLUMNS = ZONE_COLUMNS[1:]
_BYTE_ORDER_MARK = "\ufeff"


def check_zone_header(lines: DataFrame, strict: bool = False) -> bool:
    """Check that the header equals `ZONE_COLUMNS`, ignoring case. Warn if not, or raise if `strict`."""
    header_row = (
        lines.filter(col("line_no") == 1).select("line_text", _parse_fields()).first()
    )
    text, names = header_row or (None, None)
    actual_columns = tuple(
        (name or "").lstrip(_BYTE_ORDER_MARK).lower() for name in names or ()
    )
    if actual_columns == ZONE_COLUMNS:
        return True
    message = (
        f"the zone lookup should start with {','.join(ZONE_COLUMNS)}, not {text!r}"
    )
    if strict:
        raise InputError(message)
    log.warning(message)
    return False


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with the status `malformed`, `repeated_id` or `ok`."""
    data_lines = lines.filter((col("line_no") != 1) & ~col("line_text").isin("", "\r"))
    fields = col("fields")
    has_id = isnotnull("locationid")
    parsed = (
        data_lines.withColumn("fields", _parse_fields())
        .withColumn(
            "locationid", csv_text.parse_as(fields[0], csv_text.IDENTIFIER, "long")
        )
        .withColumns(
            {
                name: when(has_id, fields[i])
                for i, name in enumerate(_ATTRIBUTE_COLUMNS, 1)
            }
        )
    )
    lines_per_id = count("*").over(Window.partitionBy("locationid"))
    status = (
        when(~has_id, "malformed").when(lines_per_id > 1, "repeated_id").otherwise("ok")
    )
    return parsed.select("line_no", *ZONE_COLUMNS, status.alias("status"), "line_text")


def load_zone_edition(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Validate and parse an edition, and write the rejected lines to `unusable_lines`.

    An invalid header is reported there as line 1, with the status `wrong_header`. If `strict`, it
    raises an error instead, and nothing is written.
    """
    has_valid_header = check_zone_header(lines, strict)
    parsed = replace_table(
        parse_zone_lines(lines), posixpath.join(output_dir, "zone_edition")
    )
    rejected = parsed.filter(col("status") != "ok")
    report = rejected.select("line_no", "locationid", "status", "line_text")
    if not has_valid_header:
        header = lines.filter("line_no = 1")
        report = report.union(
            header.selectExpr("1L", "NULL", "'wrong_header'", "max(line_text)")
        )
    replace_table(report, posixpath.join(output_dir, "unusable_lines"))
    return parsed.drop("line_text")


def upsert_zones(zones: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert the edition's valid rows into the lookup, and label each id with its change type."""
    old, new = col("old"), col("new")
    valid_rows = edition.filter(col("status") == "ok")
    joined = zones.select("locationid", struct(*_ATTRIBUTE_COLUMNS).alias("old")).join(
        valid_rows.select("locationid", struct(*_ATTRIBUTE_COLUMNS).alias("new")),
        "locationid",
        "full",
    )
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "not_listed")
        .when(old == new, "same")
        .otherwise("updated")
    )
    return joined.select(
        "locationid",
        *[coalesce(new, old)[name].alias(name) for name in _ATTRIBUTE_COLUMNS],
        change_kind.alias("change_kind"),
        old["borough"].alias("old_borough"),
    )


def zone_lookup_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the new edition of the zone lookup as typed rows, each with its validation status."""
    lines = read_table(spark, data_dir, "zone_csv_lines")
    return load_zone_edition(lines, resolve_output_dir(spark, output_dir), strict)


def zone_lookup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the upserted lookup, and return each zone with its change type and pickup count."""
    output_dir = resolve_output_dir(spark, output_dir)
    edition = zone_lookup_load(spark, data_dir, output_dir, strict)
    changes = materialize(
        upsert_zones(read_table(spark, data_dir, "zones"), edition), "zones"
    )
    replace_table(changes.select(*ZONE_COLUMNS), posixpath.join(output_dir, "zones"))

    trips_per_zone = (
        read_table(spark, data_dir, "trips").groupBy("pulocationid").count()
    )
    pickup_counts = trips_per_zone.toDF("locationid", "pickup_rows")
    return changes.join(pickup_counts, "locationid", "left").fillna({"pickup_rows": 0})


def _parse_fields() -> Column:
    raw_fields = csv_text.split_fields(col("line_text"), len(ZONE_COLUMNS))
    return transform(raw_fields, csv_text.unquote)
