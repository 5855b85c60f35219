"""Approximate aggregates from mergeable sketches. Data is scanned once and only the sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lodgelake.functions.columns import all_not_null, column, columns

# 2**14 registers give a standard error of 0.8%, so an error of 5% is a six-sigma event.
_REGISTER_BITS = 14
# Table-wide sketches are first merged in this many groups, so no task receives a sketch from every input split.
_MERGE_GROUPS = 256


def distinct_sketch(*names: str) -> Column:
    """Aggregate a HyperLogLog sketch of the distinct combinations of columns, skipping those with a null."""
    return hll_sketch_agg(_hash(*names), _REGISTER_BITS)


def merged_estimate(sketch_col: str) -> Column:
    """Merge stored `distinct_sketch` results and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(column(sketch_col)))


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    names_by_alias = {f"value_{index}": name for index, name in enumerate(df.columns)}
    hashes = df.select(
        _merge_group(),
        *(_hash(name).alias(alias) for alias, name in names_by_alias.items()),
    )
    partial_aggs = hashes.groupBy("merge_group").agg(
        *(count(alias).alias(f"{alias}_count") for alias in names_by_alias),
        *(
            hll_sketch_agg(alias, _REGISTER_BITS).alias(alias)
            for alias in names_by_alias
        ),
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(f"{alias}_count"), lit(0)).alias("filled_values"),
            merged_estimate(alias).alias("distinct_estimate"),
        )
        for alias, name in names_by_alias.items()
    ]
    return partial_aggs.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def find_heavy_hitters(
    df: DataFrame, value_col: str, share: float, error: float
) -> DataFrame:
    """Return a column's most frequent values, with their count `estimate` and `total_rows`.

    Regardless of row order, every value in at least `share` of the rows is reported, and none below
    `share - error`. Estimates are off by at most `error / 2` times the row count.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between 0 and the share")
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the row count.
    num_counters = math.ceil(8 / error)
    num_candidates = min(num_counters, math.ceil(1 / (share - error)))
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    return (
        df.select(_merge_group(), column(value_col).alias("item"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so that an empty table, which has no sketch to estimate from, yields no row.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top"), "total_rows")
        .where(col("count") >= (share - error / 2) * col("total_rows"))
        .select(
            col("item").alias(value_col), col("count").alias("estimate"), "total_rows"
        )
    )


def _hash(*names: str) -> Column:
    return when(all_not_null(names), xxhash64(*columns(names)))


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
