"""Building small data folders, and comparing results. All records are made up for the tests."""

import io
import math
import re
from collections.abc import Iterator
from contextlib import redirect_stdout, suppress
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.sources.files import Location
from meterline.sources.schemas import TRIP_SCHEMA, UPDATE_SCHEMA, ZONE_COLUMNS
from meterline.sql import with_shared_views

SCHEMAS = {
    "trips": to_arrow_schema(TRIP_SCHEMA),
    "trip_updates": to_arrow_schema(UPDATE_SCHEMA),
    "outer_trips": pa.schema(
        {
            "lpep_pickup_datetime": pa.timestamp("us"),
            "lpep_dropoff_datetime": pa.timestamp("us"),
            "pulocationid": pa.int64(),
            "dolocationid": pa.int64(),
            "passenger_count": pa.float64(),
            "trip_distance": pa.float64(),
            "fare_amount": pa.decimal128(9, 2),
            "tip_amount": pa.decimal128(9, 2),
            "trip_type": pa.int32(),
        }
    ),
    "archive_csv_lines": pa.schema(
        {
            "line_id": "int64",
            "file_name": "string",
            "line_no": "int64",
            "line_text": "string",
        }
    ),
    "zones": pa.schema(
        dict(zip(ZONE_COLUMNS, ["int64", "string", "string", "string"]))
    ),
    "zone_csv_lines": pa.schema({"line_no": "int64", "line_text": "string"}),
}

ZONES = [
    dict(zip(ZONE_COLUMNS, row))
    for row in [
        (1, "Harbour", "Old Quay", "Core"),
        (2, "Harbour", "Fish Market", "Core"),
        (3, "Harbour", "Fish Market", "Outer"),
        (4, "Évenholm", 'The "Mile", East', "Outer"),
        (5, "Évenholm", "North Field", "Airport"),
        (6, "Upland", "South Field", "Airport"),
        (7, "Unknown", "N/A", "N/A"),
        (8, "N/A", "Out of town", "N/A"),
        (9, None, None, None),
        (10, "Islet", "Nobody goes here", "Outer"),
    ]
]

SATURDAY_MORNING = datetime(2024, 1, 6, 10)


def make_trip(
    trip_id: int = 1,
    start: datetime = SATURDAY_MORNING,
    seconds: float = 600,
    **overrides,
):
    """Build a trip record from defaults that pass cleaning, applying any field overrides."""
    return {
        "trip_id": trip_id,
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 10.0,
        "file_month": date(2024, 1, 1),
        **overrides,
    }


def make_trips_varying(field: str, values: list) -> list[dict]:
    """Build one trip per value of a column or `make_trip` parameter, with IDs starting at 0."""
    return [
        make_trip(trip_id, **{field: value}) for trip_id, value in enumerate(values)
    ]


def update(
    update_id: int, record: dict, received_at: datetime = datetime(2024, 4, 1)
) -> dict:
    return {
        "update_id": update_id,
        "received_at": received_at,
        "is_void": False,
        **record,
    }


def void(
    update_id: int, trip_id: int, received_at: datetime = datetime(2024, 4, 1)
) -> dict:
    return {
        "update_id": update_id,
        "received_at": received_at,
        "is_void": True,
        "trip_id": trip_id,
    }


def write_records(path: Path, table_name: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table_name]), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    tables = {"zones": ZONES, **tables}
    for name in SCHEMAS:
        write_records(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def create_dataframe(spark, table_name: str, records: list[dict]) -> DataFrame:
    arrow_table = pa.Table.from_pylist(records, SCHEMAS[table_name])
    schema = {"trips": TRIP_SCHEMA, "trip_updates": UPDATE_SCHEMA}.get(table_name)
    return spark.createDataFrame(arrow_table, schema)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def query_with_views(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement that may reference the shared views, such as `kept`."""
    return run_sql(data_dir, with_shared_views(statement)).to_pandas()


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def fail_first_task_attempt(df: DataFrame, marker_path: Path) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting them."""

    @arrow_udf("boolean")
    def inject_failure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (pa.repeat(True, len(batch)) for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise ConnectionError("a failure made up for the test")

    return df.where(inject_failure(df.columns[0]))


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Make the table's next write fail after writing its files, just before the commit."""
    original_publish = Location.publish_text

    def publish_or_fail(location, text):
        if table_name not in location.path:
            return original_publish(location, text)
        monkeypatch.undo()
        raise ConnectionError

    monkeypatch.setattr(Location, "publish_text", publish_or_fail)


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total size in bytes of the shuffle files it writes."""

    def get_shuffle_file_sizes() -> dict[str, int]:
        sizes = {}
        for path in Path(spark.conf.get("spark.local.dir")).glob(
            "blockmgr-*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in sizes_before
    )


def assert_aggregated_in_parallel(spark, job, data_dir: str, times: int = 1) -> None:
    """Assert the job persists `times` results, each fully aggregated before its final shuffle."""
    df_class = type(spark.range(0))
    final_operators = []
    original_persist = df_class.persist

    def record_plan_and_persist(df: DataFrame) -> DataFrame:
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        final_operators.append(
            re.findall(r"^\(\d+\) (\w+)", plan.getvalue(), re.MULTILINE)[-3:-1]
        )
        return original_persist(df)

    with patch.object(df_class, "persist", record_plan_and_persist):
        job(spark, data_dir)
    assert final_operators == [["HashAggregate", "Exchange"]] * times, final_operators


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    fields_floats_last = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for left_row, right_row in zip(
        left.sort_by(sort_keys).to_pylist(), right.sort_by(sort_keys).to_pylist()
    ):
        assert left_row == right_row or all(
            map(_is_close, left_row.values(), right_row.values())
        ), (left_row, right_row)


def _is_close(one, other) -> bool:
    if not (isinstance(one, float) and isinstance(other, float)):
        return one == other
    both_nan = math.isnan(one) and math.isnan(other)
    return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
