"""Helpers for collecting results and comparing them with DuckDB output."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from tests.support.tables import SCHEMAS

# As-of timestamp that the reference SQL uses to measure freshness.
SQL_AS_OF = datetime(2025, 2, 9, tzinfo=UTC)


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_records(df, *order):
    """Collect a DataFrame as dicts with timezone-aware timestamps, sorted by the given columns."""
    return (df.orderBy(*order) if order else df).toArrow().to_pylist()


def values(df, *columns, order=None):
    """Collect columns as tuples (scalars for a single column), sorted by ``order`` or else by those columns."""
    rows = [
        tuple(row[name] for name in columns)
        for row in collect_records(df, *(order or columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_single_row(df):
    """Return the only row of a DataFrame."""
    (row,) = collect_records(df)
    return row


def assert_same_table(actual, expected):
    """Assert that two Arrow tables match in schema and rows, ignoring row order and floating-point error."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _schema_signature(table):
    def normalise_type(data_type):
        if pa.types.is_list(data_type):
            return f"list of {normalise_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_columns = [field.name for field in fields_floats_last]
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
    )


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
