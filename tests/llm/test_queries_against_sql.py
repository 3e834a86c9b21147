"""Check that queries with a reference SQL statement return the same rows as that statement."""

import duckdb
import pyarrow as pa
import pytest

from meterline.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.get_query_sql(query.__name__)))
    assert_same_rows(query(spark, sample_dir), expected)
