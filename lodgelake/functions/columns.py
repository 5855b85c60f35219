"""Helpers for referencing columns by literal name, including names with dots or backticks."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote top-level column names for use in `select`, `groupBy` and similar methods."""
    return [quoted(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all the columns are non-null. Unlike `DataFrame.dropna`, this does not treat NaN as missing."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
