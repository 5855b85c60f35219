"""Read-only data quality reports on nulls, duplicate rows and key uniqueness in stored tables."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lodgelake.functions.columns import all_not_null, column, columns, quoted
from lodgelake.functions.fingerprints import fingerprint
from lodgelake.functions.numbers import percent
from lodgelake.operators.frames import create_local_dataframe, union_by_name
from lodgelake.operators.nulls import NullCounts, percentage

log = logging.getLogger(__name__)

# Each row's null flags are packed into bitmasks for the shuffle, with this many bits per bigint.
_BITS_PER_MASK = 63

_TABLE_PROFILE_SCHEMA = (
    "layer string, table_name string, column_name string, row_count bigint, null_count bigint, "
    "null_percent double, has_nulls boolean, duplicate_rows bigint, duplicate_percent double"
)


def profile_tables(
    spark: SparkSession, layers: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Return one row per layer, table and column, with its null count and the table's duplicate row count.

    Each table is scanned once, all in a single action. Tables with nulls or duplicates are logged as warnings.
    """
    tables = [
        (layer, name, df)
        for layer, layer_tables in layers.items()
        for name, df in layer_tables.items()
    ]
    table_stats = [
        _compute_table_stats(df).withColumn("position", lit(position))
        for position, (_, _, df) in enumerate(tables)
    ]
    profile_rows = []
    for stats in union_by_name(table_stats).collect() if table_stats else []:
        layer, table, df = tables[stats.position]
        counts = NullCounts(
            stats.total, dict(zip(df.columns, stats.nulls, strict=True))
        )
        duplicate_count = stats.total - stats.different
        duplicate_percent = percentage(duplicate_count, counts.rows)
        counts.report(f"{layer}.{table}", threshold=0)
        log.log(
            logging.WARNING if duplicate_count else logging.INFO,
            "%s.%s: %d duplicate rows",
            layer,
            table,
            duplicate_count,
        )
        profile_rows += [
            (
                layer,
                table,
                name,
                counts.rows,
                null_count,
                counts.percent(name),
                null_count > 0,
                duplicate_count,
                duplicate_percent,
            )
            for name, null_count in counts.nulls.items()
        ]
    return create_local_dataframe(spark, profile_rows, _TABLE_PROFILE_SCHEMA)


def audit_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return one row of uniqueness metrics per named key (`key_kind`).

    A key value is repeated if it has multiple rows, and conflicting if those rows are not all identical.
    """
    row_hashes = fingerprint(df.schema)

    def build_key_fingerprint(kind: str, key_cols: Sequence[str]) -> Column:
        # All rows with a null in the key form one group, regardless of their other key columns.
        key_hashes = fingerprint([df.schema[name] for name in key_cols], "key")
        nullable_hashes = [
            when(all_not_null(key_cols), hash_expr).alias(name)
            for name, hash_expr in key_hashes.items()
        ]
        return struct(lit(kind).alias("key_kind"), *nullable_hashes)

    key_fingerprints = inline(
        array(
            *(build_key_fingerprint(kind, key_cols) for kind, key_cols in keys.items())
        )
    )
    rows_differ = greatest(
        *(F.min(hash_col) != F.max(hash_col) for hash_col in row_hashes)
    )
    key_stats = (
        df.select(
            *(hash_expr.alias(name) for name, hash_expr in row_hashes.items()),
            key_fingerprints,
        )
        .groupBy("key_kind", "key_high", "key_low")
        .agg(count("*").alias("size"), rows_differ.alias("conflicting"))
        .select(
            "key_kind",
            col("key_high").isNotNull().alias("filled"),
            "size",
            "conflicting",
        )
    )
    placeholders = create_local_dataframe(
        df.sparkSession, [(kind, False, 0, False) for kind in keys], key_stats.schema
    )
    has_key = col("filled")
    group_size = col("size")
    return (
        key_stats.unionByName(placeholders)
        .groupBy("key_kind")
        .agg(
            F.sum(group_size).alias("row_count"),
            F.sum(when(~has_key, group_size)).alias("null_key_rows"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (group_size > 1)).alias("repeated_keys"),
            count_if(has_key & col("conflicting")).alias("conflicting_keys"),
            F.max(when(has_key, group_size).otherwise(0)).alias("max_rows_per_key"),
        )
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of each named rule per group, in a single pass.

    A rule is a predicate that valid rows satisfy. Rows where it evaluates to null are not checked.
    """
    rule_aggs = [
        struct(
            lit(name).alias("rule"),
            count(is_valid).alias("checked_rows"),
            count_if(~is_valid).alias("violations"),
        )
        for name, is_valid in rules.items()
    ]
    return (
        df.groupBy(columns(group_cols))
        .agg(array(*rule_aggs).alias("outcomes"))
        .select(*columns(group_cols), inline("outcomes"))
        .withColumn(
            "violation_percent", percent(col("violations"), col("checked_rows"))
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's row count and the column's exact null and distinct counts."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column(name).isNull()).alias("null_count"),
            count_distinct(column(name)).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _compute_table_stats(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count, distinct row count and per-column null counts."""
    bits_by_mask, null_counts = defaultdict(list), []
    for index, name in enumerate(df.columns):
        mask, bit = divmod(index, _BITS_PER_MASK)
        bits_by_mask[f"nulls_{mask}"].append(
            f"if({quoted(name)} IS NULL, {1 << bit}L, 0L)"
        )
        null_counts.append(f"coalesce(sum(copies * getbit(nulls_{mask}, {bit})), 0)")
    group_exprs = fingerprint(df.schema) | {
        mask: expr(" | ".join(bits)) for mask, bits in bits_by_mask.items()
    }
    return (
        df.groupBy(*(value.alias(name) for name, value in group_exprs.items()))
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS total",
            "count(*) AS different",
            f"array({', '.join(null_counts)}) AS nulls",
        )
    )
