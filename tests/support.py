"""Helpers for writing test input tables and comparing Spark results with DuckDB results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from itertools import zip_longest
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slotcast.sources.schemas import TABLES

# Allow for floating-point differences caused by summation order.
_TOLERANCE = 1e-9


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = to_arrow_schema(TABLES[table_name])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str, **results: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with views of the input tables and the named Spark results."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    for name, table in results.items():
        connection.register(name, table)
    return connection


def fetch_one_row(connection: duckdb.DuckDBPyConnection, sql: str) -> tuple:
    (row,) = connection.sql(sql).fetchall()
    return row


def assert_result_matches_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Assert that `result` has the same schema and rows as the query, ignoring row order."""
    actual = connection.table("result")
    expected = connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    _assert_same_relation(actual, expected)


def assert_no_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> None:
    rows = connection.sql(sql).limit(5).fetchall()
    assert not rows, rows


def assert_same_query_results(
    connection: duckdb.DuckDBPyConnection, actual_sql: str, expected_sql: str
) -> None:
    _assert_same_relation(connection.sql(actual_sql), connection.sql(expected_sql))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip_longest(actual, expected, fillvalue=()):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def read_part_files(output_dir: Path) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return b"".join(
        part_file.read_bytes() for part_file in sorted(output_dir.glob("part-*"))
    ).decode()


def read_csv_lines(output_dir: Path, header: str) -> list[str]:
    """Return the data lines of a directory's part files in filename order. Each file must start with the header."""
    lines = []
    for part_file in sorted(output_dir.glob("part-*")):
        first_line, *data_lines, trailing_text = (
            part_file.read_bytes().decode().split("\n")
        )
        assert (first_line, trailing_text) == (header, ""), (first_line, trailing_text)
        lines += data_lines
    return lines


def _assert_same_relation(
    actual: duckdb.DuckDBPyRelation, expected: duckdb.DuckDBPyRelation
) -> None:
    """Compare like `assert_same_rows`, but column by column so that large results stay fast."""
    for name, actual_col, expected_col in zip(
        actual.columns,
        _to_sorted_columns(actual),
        _to_sorted_columns(expected),
        strict=True,
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(),
            expected_col.is_null(),
            err_msg=f"rows and nulls of {name}",
        )
        if pa.types.is_list(actual_col.type):
            np.testing.assert_array_equal(
                pc.list_value_length(actual_col),
                pc.list_value_length(expected_col),
                err_msg=name,
            )
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        actual_col, expected_col = (
            actual_col.drop_null(),
            expected_col.drop_null().cast(actual_col.type),
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=_TOLERANCE, atol=_TOLERANCE, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _to_sorted_columns(relation: duckdb.DuckDBPyRelation) -> list[pa.ChunkedArray]:
    floats_last = sorted(
        enumerate(relation.types, 1), key=lambda column: "DOUBLE" in str(column[1])
    )
    return (
        relation.order(", ".join(f"#{position}" for position, _ in floats_last))
        .to_arrow_table()
        .columns
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=_TOLERANCE, abs_tol=_TOLERANCE
        )
    return actual == expected
