"""Test helpers for writing small tables, running DuckDB statements, and comparing rows."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ratewright.schema import TABLE_SCHEMAS
from ratewright.sources.tables import to_arrow_table


def parametrize_queries(*queries):
    """Run a test once per query, exposing the query's result through the ``rows`` fixture."""
    return pytest.mark.parametrize("query", queries)


def append_table_file(data_dir, table, rows, schema=None):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        to_arrow_table(rows, schema or TABLE_SCHEMAS[table]), table_dir / file_name
    )


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def _row_sort_key(row):
    non_float_values = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 4) for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        for column, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[column], float):
                is_match = math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_match = actual_row[column] == value
            assert is_match, f"{column} differs: {actual_row} instead of {expected_row}"
