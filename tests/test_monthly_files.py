"""Tests for importing published monthly files with schema drift."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.errors import InputError
from meterline.plans.monthly_files import UNREADABLE_TRIPS, import_monthly_files
from meterline.sources.tables import read_table
from meterline.streaming.monitors import stream_quality_alerts
from tests.support import SCHEMAS, assert_same_rows, data_files, make_trip

JANUARY_IDS = 202401 * 10**12
FEBRUARY_IDS = 202402 * 10**12


def publish(path, records, older_layout=False):
    table = pa.Table.from_pylist(records, SCHEMAS["trips"]).drop_columns(
        ["trip_id", "file_month"]
    )
    if older_layout:
        types = {"passenger_count": pa.float64(), "pulocationid": pa.int32()}
        table = table.cast(
            pa.schema({f.name: types.get(f.name, f.type) for f in table.schema})
        )
        table = table.drop_columns("airport_fee").rename_columns(
            {"pulocationid": "PULocationID"}
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, row_group_size=2)


def test_import_aligns_schemas_assigns_ids_and_overwrites_by_month(
    spark, tmp_path, output_dir
):
    january = [make_trip(JANUARY_IDS + n, passenger_count=n or None) for n in range(5)]
    february = [
        make_trip(FEBRUARY_IDS + n, airport_fee=1.75 * n, file_month=date(2024, 2, 1))
        for n in range(7)
    ]
    publish(tmp_path / "all" / "cabs_2024-01.parquet", january, older_layout=True)
    publish(tmp_path / "all" / "cabs_2024-02.parquet" / "a.parquet", february[:3])
    publish(tmp_path / "all" / "cabs_2024-02.parquet" / "b.parquet", february[3:])
    publish(tmp_path / "all" / "not_a_month.parquet", january)
    imported = import_monthly_files(spark, str(tmp_path / "all"), output_dir)
    assert_same_rows(
        imported, pa.Table.from_pylist(january + february, SCHEMAS["trips"])
    )

    publish(tmp_path / "revised" / "cabs_2024-01.parquet", january[:2])
    imported = import_monthly_files(spark, str(tmp_path / "revised"), output_dir)
    assert_same_rows(
        imported, pa.Table.from_pylist(january[:2] + february, SCHEMAS["trips"])
    )
    assert stream_quality_alerts(spark, output_dir).first().row_count == 9


def test_trip_ids_do_not_overflow_for_extreme_months(spark, tmp_path, output_dir):
    for month in ("0001-01", "9999-12"):
        publish(tmp_path / "all" / f"cabs_{month}.parquet", [make_trip()])
    imported = import_monthly_files(spark, str(tmp_path / "all"), output_dir)
    assert sorted(imported.select("trip_id").collect()) == [
        (101 * 10**12,),
        (999912 * 10**12,),
    ]


def test_directory_without_monthly_files_raises(spark, tmp_path, output_dir):
    with pytest.raises(InputError, match="no files named"):
        import_monthly_files(spark, str(tmp_path), output_dir)


def test_records_with_lossy_casts_are_quarantined(spark, tmp_path, output_dir):
    values = [(6.5, "1"), (0.5, "2"), (2.0, "CRD"), (6.0, "01"), (math.nan, None)]
    records = [
        make_trip(passenger_count=count, payment_type=payment)
        for count, payment in values
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "cabs_2024-01.parquet")
    with pytest.raises(
        InputError, match="3 records .* passenger_count=6.5 in .*cabs_2024-01"
    ):
        import_monthly_files(spark, str(tmp_path), output_dir, strict=True)
    assert not data_files(output_dir)

    imported = import_monthly_files(spark, str(tmp_path), output_dir).orderBy("trip_id")
    assert imported.select("passenger_count", "payment_type").collect() == [
        (6, 1),
        (None, None),
    ]
    quarantined = (
        read_table(spark, output_dir, UNREADABLE_TRIPS).orderBy("trip_id").collect()
    )
    assert [row.misfits for row in quarantined] == [
        ["passenger_count=6.5"],
        ["passenger_count=0.5"],
        ["payment_type=CRD"],
    ]
