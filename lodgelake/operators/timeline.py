"""Time series operators that avoid processing a key's entire history in a single task.

Each operator splits time into slices and runs the order-dependent work per key and slice. Only one or two rows
per slice are then combined across slices, so that step scales with the time range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lodgelake.functions.columns import column, columns
from lodgelake.functions.dates import SECONDS_PER_DAY, time_bucket

# With second-precision timestamps, a key has at most 604,800 rows per slice.
SLICE_SECONDS = 7 * SECONDS_PER_DAY


def forward_fill(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    fill_cols: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Forward-fill nulls in `fill_cols` per key, and add the number of values filled in each row as `carried`.

    `df` must have one row per key and timestamp, and neither may be null.
    """
    partition_cols = [*key_cols, "_slice"]
    # Both sides of the join below reuse this shuffle, provided neither side gets its own null filter.
    slice_id = coalesce(time_bucket(column(time_col), slice_seconds), lit(0))
    sliced_df = df.withColumn("_slice", slice_id).repartition(*columns(partition_cols))
    running_window = (
        Window.partitionBy(*columns(partition_cols))
        .orderBy(column(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_slices_window = (
        Window.partitionBy(*columns(key_cols))
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def closing_value(name: str) -> Column:
        return max_by(
            column(name), when(column(name).isNotNull(), column(time_col))
        ).alias(name)

    def opening_value(name: str) -> Column:
        return (
            last(column(name), ignorenulls=True)
            .over(prior_slices_window)
            .alias(f"_opening_{name}")
        )

    def filled_value(name: str) -> Column:
        return coalesce(
            last(column(name), ignorenulls=True).over(running_window),
            column(f"_opening_{name}"),
        )

    def count_non_nulls() -> Column:
        return sum(column(name).isNotNull().cast("int") for name in fill_cols)

    opening_df = (
        sliced_df.groupBy(columns(partition_cols))
        .agg(*map(closing_value, fill_cols))
        .select(*columns(partition_cols), *map(opening_value, fill_cols))
    )
    return (
        sliced_df.join(opening_df, partition_cols)
        .withColumn("_own", count_non_nulls())
        .withColumns({name: filled_value(name) for name in fill_cols})
        .select(
            *columns(df.columns), (count_non_nulls() - col("_own")).alias("carried")
        )
    )


def min_per_timestamp(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return the minimum value per key and timestamp, partitioned by key and `slice`.

    Timestamps and values must not be null. Partial aggregation removes duplicates before the shuffle, so a
    timestamp with very many rows does not cause skew.
    """
    # Grouping by the timestamp would spread a slice across partitions. A session window has the same granularity but
    # is not part of the shuffle key. Spark merges adjacent sessions, so the offsets are doubled to keep them apart.
    scaled_offset = pmod(unix_micros(column(time_col)), slice_seconds * 1_000_000) * 2
    timestamp_window = session_window(timestamp_micros(scaled_offset), "1 microsecond")
    sliced_df = df.withColumn("slice", time_bucket(column(time_col), slice_seconds))
    # Spark computes the struct minimum while scanning the sorted sessions. Two scalar minimums would add a hash table.
    min_df = sliced_df.groupBy(*columns(key_cols), "slice", timestamp_window).agg(
        F.min(struct(columns([time_col, value_col]))).alias("_row")
    )
    return min_df.select(*columns(key_cols), "slice", "_row.*")


def build_value_periods(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    slice_seconds: int = SLICE_SECONDS,
    sliced_by: str | None = None,
) -> DataFrame:
    """Collapse each key's consecutive equal values into periods with `valid_from`, `valid_to` and an `instants` count.

    `df` must have one row per key and timestamp, and no null values. The last period's `valid_to` is null.
    If `df` is already partitioned by key and slice, pass the slice column as `sliced_by` to avoid a shuffle.
    """
    slice_id = (
        column(sliced_by) if sliced_by else time_bucket(column(time_col), slice_seconds)
    )
    initial_periods_df = df.select(
        *columns(key_cols),
        slice_id.alias("_lane"),
        column(time_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        column(value_col),
        lit(1).alias("instants"),
    )
    slice_periods_df = _merge_adjacent_periods(initial_periods_df, key_cols, value_col)
    # Only a slice's first and last periods can span slices. A null `_lane` puts them in one window partition per key.
    is_boundary = (col("_period") == 1) | col("valid_to").isNull()
    merged_df = _merge_adjacent_periods(
        slice_periods_df.withColumn("_lane", when(~is_boundary, col("_lane"))),
        key_cols,
        value_col,
    )
    return merged_df.drop("_lane", "_period")


def aggregate_activity_slots(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *count_exprs: Column,
) -> DataFrame:
    """Aggregate rows into slots of `gap_seconds`, so that no slot spans two sessions. Also supports streaming."""
    return df.groupBy(
        *columns(key_cols), time_bucket(column(time_col), gap_seconds).alias("slot")
    ).agg(
        F.min(column(time_col)).alias("first_seen"),
        F.max(column(time_col)).alias("last_seen"),
        *count_exprs,
    )


def sessionize(
    slots_df: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge the output of `aggregate_activity_slots` into sessions and sum the counts.

    A session ends after more than `gap_seconds` of inactivity. The input may include previously computed sessions,
    which may overlap the slots.
    """
    count_cols = [
        name
        for name in slots_df.columns
        if name not in (*key_cols, "slot", "first_seen", "last_seen")
    ]
    key_window = Window.partitionBy(*columns(key_cols)).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_seen") - unix_micros(previous_end)
    return (
        slots_df.withColumn("_starts", idle_micros > gap_seconds * 1_000_000)
        .withColumn("_session", count_if("_starts").over(key_window))
        .groupBy(*columns(key_cols), "_session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(F.sum(column(name)).alias(name) for name in count_cols),
        )
        .drop("_session")
    )


def extend_sessions(
    sessions_df: DataFrame,
    slots_df: DataFrame,
    key_cols: Sequence[str],
    gap_seconds: int,
) -> DataFrame:
    """Merge new slots from `aggregate_activity_slots` into the existing sessions and return all sessions.

    Only sessions within `gap_seconds` of a day's range of new activity are recomputed. `slots_df` is read three
    times. Keys must not be null.
    """
    start_micros = unix_micros("first_seen")
    end_micros = unix_micros("last_seen")
    gap_micros = gap_seconds * 1_000_000
    key_struct = struct(columns(key_cols))
    day = time_bucket(col("first_seen"), SECONDS_PER_DAY)
    daily_ranges_df = slots_df.groupBy(key_struct.alias("_owner"), day).agg(
        F.min(start_micros).alias("_from"), F.max(end_micros).alias("_until")
    )
    within_gap = (
        (key_struct == col("_owner"))
        & (end_micros + gap_micros >= col("_from"))
        & (start_micros - gap_micros <= col("_until"))
    )
    affected_df = sessions_df.join(
        daily_ranges_df, within_gap, "left_semi"
    ).unionByName(slots_df.drop("slot"))
    return sessions_df.join(daily_ranges_df, within_gap, "left_anti").unionByName(
        sessionize(affected_df, key_cols, gap_seconds)
    )


def _merge_adjacent_periods(
    periods_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Per key and `_lane`, close each open period at the start of the next, merging the two if their values match.

    Only the first row of each merged period is kept. Its end and count are derived from the next kept row, or from
    the end of the window partition, so all steps share one sort and no hash aggregation is needed.
    """
    ordered_window = Window.partitionBy(*columns(key_cols), "_lane").orderBy(
        "valid_from"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    continues_previous = lag("valid_to").over(ordered_window).isNull() & column(
        value_col
    ).eqNullSafe(lag(column(value_col)).over(ordered_window))
    flagged_df = periods_df.withColumns(
        {
            "_starts": ~continues_previous,
            "_previous_end": coalesce(
                lag("valid_to").over(ordered_window), "valid_from"
            ),
            "_lane_end": last("valid_to").over(full_window),
            "_before": F.sum("instants").over(running_window) - col("instants"),
            "_lane_total": F.sum("instants").over(full_window),
        }
    )
    return flagged_df.where("_starts").select(
        *columns(key_cols),
        "_lane",
        row_number().over(ordered_window).alias("_period"),
        "valid_from",
        coalesce(lead("_previous_end").over(ordered_window), "_lane_end").alias(
            "valid_to"
        ),
        column(value_col),
        (
            coalesce(lead("_before").over(ordered_window), "_lane_total")
            - col("_before")
        ).alias("instants"),
    )
