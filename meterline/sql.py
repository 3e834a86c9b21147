"""Reference SQL queries for each job's expected output, in DuckDB's dialect.

They favour clear correctness over performance, and the tests compare job results against them. Each
is stored in the `sql` directory of its job's package and may use the views in `shared_views.sql`.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load a complete query over the input tables, e.g. `load_sql("plans", "hourly_stats")`."""
    return with_shared_views(
        files("meterline").joinpath(package, "sql", f"{name}.sql").read_text()
    )


def with_shared_views(query: str) -> str:
    views = files("meterline").joinpath("shared_views.sql").read_text()
    return f"{views}SELECT * FROM (\n{query})"
