from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def run_sql():
    """Return a function that runs SQL in DuckDB against the corpus tables in a given directory."""

    def run_query(sql: str, data_dir: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in ("documents", "pages", "conversations"):
                connection.read_parquet(
                    str(Path(data_dir, f"{name}.parquet"))
                ).create_view(name)
            return connection.sql(sql).to_arrow_table()

    return run_query
