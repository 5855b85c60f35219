"""Entry points for every job and report. Each plan takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds exported tables (see the README) and is never modified. Plans that write use their own temporary
warehouse, so they act as a dry run of the job without touching real tables.

The `*_sql` modules contain equivalent DuckDB queries, which the tests use as the reference for each plan.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelake.plans import (
    analytics,
    estimates,
    ingest,
    learning,
    loads,
    quality,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (ingest, quality, loads, analytics, streams, estimates, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
