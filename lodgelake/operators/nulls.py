"""Count nulls per column in one pass. NaN, empty strings and empty arrays do not count as null."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from lodgelake.functions.columns import column, columns
from lodgelake.functions.numbers import exceeds_percent, percent
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.nested import unnested_count

log = logging.getLogger(__name__)

ABOVE, BELOW, NONE = "above", "below", "none"


@dataclass(frozen=True)
class NullCounts:
    """A table's row count and per-column null counts, in schema order. Thresholds are percentages."""

    rows: int
    nulls: dict[str, int]

    def percent(self, name: str) -> float | None:
        """Return the column's null percentage, or None for an empty table."""
        return percentage(self.nulls[name], self.rows)

    def bucket(self, name: str, threshold: float) -> str:
        """Classify a column as 'none' (no nulls), 'above' (over the threshold) or 'below' (at or under it)."""
        if not self.nulls[name]:
            return NONE
        return (
            ABOVE
            if 100 * self.nulls[name] > Fraction(str(threshold)) * self.rows
            else BELOW
        )

    def columns_in(self, bucket: str, threshold: float) -> list[str]:
        """Return the columns in `bucket`, in schema order."""
        return [name for name in self.nulls if self.bucket(name, threshold) == bucket]

    def describe(self, names: Sequence[str]) -> str:
        """Format the columns and their null percentages for logging."""
        return (
            ", ".join(f"{name} ({self.percent(name):.2f}%)" for name in names) or "none"
        )

    def report(self, label: str, threshold: float) -> None:
        """Log a warning for columns above the threshold, and list those below it at info level."""
        above = self.columns_in(ABOVE, threshold)
        below = self.columns_in(BELOW, threshold)
        level = logging.WARNING if above else logging.INFO
        log.log(
            level,
            "%s: columns over %s%% null: %s",
            label,
            threshold,
            self.describe(above),
        )
        if threshold:
            log.info(
                "%s: columns with nulls up to %s%%: %s",
                label,
                threshold,
                self.describe(below),
            )


def percentage(count: int, total: int) -> float | None:
    """Return `count` as a percentage of `total`, or None if `total` is zero."""
    return 100 * count / total if total else None


def count_nulls(df: DataFrame, observation: Observation | None = None) -> NullCounts:
    """Count rows and per-column nulls in one aggregation, or reuse the counts from an earlier `observation`."""
    counts = (
        list(observation.get.values())
        if observation
        else df.agg(*_count_aggs(df.columns)).first()
    )
    return _to_null_counts(df.columns, counts)


def nested_count_aggs(
    schema: StructType, path: Sequence[str], names: Sequence[str]
) -> list[Column]:
    """Build the aggregates to observe on nested rows for `count_nulls` of the columns `names` unnested along `path`."""
    totals = [F.sum(unnested_count(schema, path, name)) for name in (None, *names)]
    return [
        coalesce(total, lit(0)).alias(f"tally_{index}")
        for index, total in enumerate(totals)
    ]


def count_nulls_by(df: DataFrame, date_col: str) -> dict[date, NullCounts]:
    """Count rows and per-column nulls by date, collecting at most one result per calendar day."""
    names = [name for name in df.columns if name != date_col]
    daily_counts = df.groupBy(column(date_col)).agg(*_count_aggs(names)).collect()
    return {row[0]: _to_null_counts(names, row[1:]) for row in sorted(daily_counts)}


def null_profile(
    df: DataFrame, thresholds: Sequence[int], label: str = "table"
) -> DataFrame:
    """Return the null count and bucket for each threshold and column. Also logs the buckets."""
    counts = count_nulls(df)
    for threshold in thresholds:
        counts.report(label, threshold)
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                threshold,
                name,
                counts.rows,
                null_count,
                counts.percent(name),
                counts.bucket(name, threshold),
            )
            for threshold in thresholds
            for name, null_count in counts.nulls.items()
        ],
        "threshold int, column_name string, row_count bigint, null_count bigint, null_percent double, bucket string",
    )


def null_status(df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per bucket with its columns in schema order and the `status` a run would log for it."""
    counts = count_nulls(df)
    report = []
    for bucket, status in {ABOVE: "warning", BELOW: "info", NONE: "ok"}.items():
        names = counts.columns_in(bucket, threshold)
        max_null_percent = max(
            (counts.percent(name) or 0.0 for name in names), default=None
        )
        report.append(
            (
                bucket,
                len(names),
                ",".join(names),
                max_null_percent,
                status if names else "ok",
            )
        )
    schema = "bucket string, column_count int, column_names string, max_null_percent double, status string"
    return create_local_dataframe(df.sparkSession, report, schema)


def null_drift(df: DataFrame, date_col: str, threshold: float) -> DataFrame:
    """Return each column's null rate by date, and whether it crossed the threshold since the previous date."""
    names = [name for name in df.columns if name != date_col]
    null_aggs = [
        struct(
            lit(name).alias("column_name"),
            count_if(column(name).isNull()).alias("null_count"),
        )
        for name in names
    ]
    null_count = col("null_count")
    row_count = col("row_count")
    over_limit = col("over_limit")
    column_window = Window.partitionBy("column_name").orderBy(column(date_col))
    return (
        df.groupBy(column(date_col))
        .agg(F.count("*").alias("row_count"), array(*null_aggs).alias("nulls"))
        .select(column(date_col), "row_count", inline("nulls"))
        .withColumn("null_percent", percent(null_count, row_count))
        .withColumn("over_limit", exceeds_percent(null_count, row_count, threshold))
        .select(
            column(date_col),
            "column_name",
            "row_count",
            "null_count",
            "null_percent",
            lag("null_percent").over(column_window).alias("previous_percent"),
            "over_limit",
            coalesce(
                over_limit != lag(over_limit).over(column_window), lit(False)
            ).alias("crossed"),
        )
    )


def _count_aggs(names: Sequence[str]) -> list[Column]:
    return [F.count("*"), *map(F.count, columns(names))]


def _to_null_counts(names: Sequence[str], counts: Sequence[int]) -> NullCounts:
    total, *non_null_counts = counts
    return NullCounts(
        total,
        {
            name: total - count
            for name, count in zip(names, non_null_counts, strict=True)
        },
    )
