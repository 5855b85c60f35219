"""Measure daily drift in row counts and value levels against the preceding days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lead,
    lit,
    log,
    posexplode,
    when,
)

from lodgelake.functions.columns import column, columns
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.ordering import lower_median
from lodgelake.sources.scratch import materialize


def pair_with_previous_day(
    df: DataFrame, date_col: str, dates: Sequence[date]
) -> DataFrame:
    """Align rows for comparison between consecutive entries of the sorted `dates`.

    Each row appears under its own date with `is_later` true, and under the next date with it false.
    """
    date_pairs = [
        (day, later, day == later)
        for earlier, later in zip(dates, dates[1:])
        for day in (earlier, later)
    ]
    # Safe to broadcast: at most two rows per calendar day.
    comparisons = broadcast(
        create_local_dataframe(
            df.sparkSession, date_pairs, "_own date, _compared date, is_later boolean"
        )
    )
    paired = df.join(comparisons, column(date_col) == col("_own"))
    return paired.withColumn(date_col, col("_compared")).drop("_own", "_compared")


def volume_drift(
    df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    dates: Sequence[date],
    history: int,
) -> DataFrame:
    """Return `row_count` per key and date, with its moving average over the previous `history` days.

    Each key has a row for all `dates` from its first appearance onward. Gaps are filled with a count of zero.
    """
    key_window = Window.partitionBy(*columns(key_cols)).orderBy(column(date_col))

    def is_in_fill_range(candidate: Column) -> Column:
        return (candidate >= column(date_col)) & coalesce(
            candidate < col("_next_seen"), lit(True)
        )

    fill_dates = F.filter(lit(list(dates)).cast("array<date>"), is_in_fill_range)
    return (
        df.groupBy(*columns(key_cols), column(date_col))
        .agg(count("*").alias("row_count"))
        .withColumn("_next_seen", lead(column(date_col)).over(key_window))
        .select(
            *columns(key_cols),
            posexplode(fill_dates).alias("_step", date_col),
            "row_count"
        )
        .withColumn("row_count", when(col("_step") == 0, col("row_count")).otherwise(0))
        .withColumn(
            "usual_rows", avg("row_count").over(key_window.rowsBetween(-history, -1))
        )
        .drop("_step")
    )


def level_drift(
    df: DataFrame,
    key_cols: Sequence[str],
    item_cols: Sequence[str],
    date_col: str,
    dates: Sequence[date],
    value_col: str,
) -> DataFrame:
    """Return the day-over-day `median_ratio` of a positive value per key and date, over the `items` seen on both days.

    Ratios compare each item's own daily geometric means, so a change in item mix does not register as drift.
    A key and date with no items in common with the previous day is omitted.
    """
    is_later = col("is_later")
    log_mean = col("level")
    daily_log_means = df.groupBy(columns([*key_cols, date_col, *item_cols])).agg(
        avg(log(column(value_col))).alias("level")
    )
    ratios = (
        pair_with_previous_day(daily_log_means, date_col, dates)
        .groupBy(columns([*key_cols, date_col, *item_cols]))
        .agg(
            exp(
                F.max(when(is_later, log_mean)) - F.max(when(~is_later, log_mean))
            ).alias("ratio")
        )
        .where("ratio IS NOT NULL")
        .select(*columns([*key_cols, date_col]), "ratio")
    )
    medians = lower_median(
        materialize(ratios, "ratios"), [*key_cols, date_col], "ratio", "median_ratio"
    )
    return medians.select(
        *columns([*key_cols, date_col]),
        col("value_count").alias("items"),
        "median_ratio"
    )
