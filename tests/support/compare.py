"""Helpers for running DuckDB reference queries and comparing results regardless of row order."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poolspeed.plans.catalog import read_sql_file, with_shared_definitions


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            source_path = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source_path}'")
        return pa.table(conn.sql(sql))


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Return the rows of a query that may use shared SQL definitions such as ``live_pools``."""
    return run_sql(data_dir, with_shared_definitions(query)).to_pylist()


def query_exact_rows(data_dir: str, name: str) -> list[dict]:
    """Run the library's ``exact_<name>`` SQL file and return its rows."""
    return run_sql(data_dir, read_sql_file(f"exact_{name}")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_results_equal(
    actual_df: DataFrame,
    expected: DataFrame | pa.Table | Sequence[dict],
    atol: float = 1e-12,
) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles use rtol=1e-9; null is not NaN."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        assert all(set(row) <= set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(list(expected), actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    exact_columns = [
        f.name
        for f in actual.schema
        if not (f.type == pa.float64() or f.type.num_fields)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if name in exact_columns:
            assert left.equals(right) or left.to_pylist() == right.to_pylist(), name
            continue
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
            assert left.is_null().equals(
                right.is_null()
            ), f"null elements differ in {name}"
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=atol, err_msg=name)
