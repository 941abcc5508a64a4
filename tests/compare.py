"""Order-insensitive result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyarrow.types import is_floating, is_timestamp
from pyspark.sql import DataFrame, DataFrameWriter

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
PYTHON_OPERATORS = ("EvalPython", "InPandas", "InArrow")


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows, with arrays as tuples and timestamps as naive UTC datetimes."""
    return _table_to_tuples(df.toArrow())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(collect_rows(actual_df), key=_sort_key)
    expected = sorted(
        (_normalize_value(tuple(row)) for row in expected_rows), key=_sort_key
    )
    for left, right in zip(actual, expected):
        matches = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert (
            matches
        ), f"got {left}, expected {right} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` in the same format as :func:`collect_rows`."""
    return _table_to_tuples(run_sql(sql, data_dir))


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort by all columns, non-float columns first."""
    fields = [
        f.with_type(pa.timestamp("us")) if is_timestamp(f.type) else f
        for f in table.schema
    ]
    order_by = ", ".join(
        f'"{f.name}"' for f in sorted(fields, key=lambda f: is_floating(f.type))
    )
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(table.cast(pa.schema(fields)))
            .order(order_by)
            .to_arrow_table()
        )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a SQL query."""
    actual = _normalize_and_sort(actual_df.toArrow())
    expected = _normalize_and_sort(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_plan_excludes(df: DataFrame, operators: Sequence[str]) -> None:
    """Assert that the physical plan contains none of the given operators."""
    plan = get_physical_plan(df)
    assert not (
        found := [name for name in operators if name in plan]
    ), f"{found} in {plan}"


@contextmanager
def writes_without(operators: Sequence[str]) -> Iterator[None]:
    """Run :func:`assert_plan_excludes` on every write, as a result's plan omits earlier writes."""

    def with_plan_check(write):
        def wrapper(writer, *args, **kwargs):
            assert_plan_excludes(writer._df, operators)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text", "save"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield
