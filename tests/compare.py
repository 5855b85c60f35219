"""Compare a plan's output with the result of its reference SQL."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lodgelake.plans import all_plans


def get_plans_with_sql():
    """Return a mapping of name to (plan, SQL) for each plan that has reference SQL."""
    plans = {}
    for name, plan in all_plans().items():
        module = f"{plan.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            plans[name] = plan, sql
    return plans


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql, data_dir):
    """Return the result of `run_sql` as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    inexact = [pa.types.is_float64(field.type) for field in expected.schema]
    actual_rows = _sorted_rows(actual, inexact)
    expected_rows = _sorted_rows(expected, inexact)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row, inexact)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table, inexact):
    def normalize_float(value):
        return (
            ("NaN" if math.isnan(value) else value + 0.0)
            if isinstance(value, float)
            else value
        )

    def sort_key(row):
        return repr(
            [value for value, is_inexact in zip(row, inexact) if not is_inexact]
        ), repr(row)

    return sorted(
        zip(*(map(normalize_float, column.to_pylist()) for column in table.columns)),
        key=sort_key,
    )


def _values_match(got, wanted, inexact):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return got == wanted or (
        inexact and both_floats and math.isclose(got, wanted, rel_tol=1e-9)
    )
