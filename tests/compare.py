"""Result comparison helpers. Doubles are compared with a tolerance; all other types exactly."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from framewell.sources.snapshot import TABLE_SCHEMAS


def collect_rows(df, *columns):
    """Collect some or all columns as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_parquet_rows(folder, *columns):
    """Read the given columns from a Parquet folder as sorted tuples, without using Spark."""
    rows = pq.read_table(folder, columns=list(columns)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def run_duckdb_query(snapshot_dir, query, tables=tuple(TABLE_SCHEMAS)):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create(name)
        return connection.sql(query).to_arrow_table()


def _to_sort_key(value):
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _to_sorted_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*(map(_to_sort_key, column.to_pylist()) for column in columns), strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows, including duplicates, in any order."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    double_mask = [pa.types.is_float64(dtype) for dtype in actual.schema.types]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        for is_double, a, b in zip(double_mask, actual_row, expected_row, strict=True):
            is_close = (
                is_double
                and a[0] == b[0] == 1
                and math.isclose(a[1], b[1], rel_tol=1e-12)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
