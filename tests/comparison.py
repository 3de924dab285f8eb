"""Helpers for comparing a job's result with the reference SQL query of the same name."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from certkeep import plain_sql
from certkeep.sources.schemas import INPUT_SPECS
from certkeep.sources.tables import get_table_path


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's tables registered as views."""
    conn = duckdb.connect()
    for name in INPUT_SPECS:
        path = Path(get_table_path(folder, name))
        if path.exists():
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            conn.read_parquet(file_glob).create_view(name)
    return conn


def get_expected_rows(name: str, folder: str, columns: str) -> list[tuple]:
    """Run the named reference query and return the selected columns as sorted rows."""
    with connect(folder) as conn:
        query = f"SELECT {columns} FROM ({plain_sql.load_sql(name)}) ORDER BY ALL"
        return conn.sql(query).fetchall()


def assert_matches_sql(result: DataFrame, name: str, folder: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the reference query.

    Row order is ignored, and doubles are compared to nine decimal places.
    """
    with connect(folder) as conn:
        conn.execute(f"CREATE TABLE expected AS {plain_sql.load_sql(name)}")
        conn.register("actual", result.toArrow())
        actual, expected = conn.sql("FROM actual"), conn.sql("FROM expected")
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        select_list = ", ".join(
            f"round({column} + 1e-13, 9)" if dtype == "DOUBLE" else f'"{column}"'
            for column, dtype in zip(actual.columns, actual.types)
        )
        diff_query = f"SELECT {select_list} FROM {{}} EXCEPT ALL SELECT {select_list} FROM {{}} LIMIT 3"
        unexpected = conn.sql(diff_query.format("actual", "expected")).fetchall()
        missing = conn.sql(diff_query.format("expected", "actual")).fetchall()
        assert (unexpected, missing) == (
            [],
            [],
        ), f"{folder}: surplus {unexpected}, missing {missing}"
