"""Helpers to run DuckDB SQL on a data directory and compare results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with doubles equal to nine significant digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by double columns last so that rounding errors do not change the row order.
    columns = sorted(table.columns, key=lambda column: "double" in str(column.type))
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return 1, value


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
