"""Key-based joins for loads and lookups. All are null-safe: a null key matches a null key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from lodgelake.functions.columns import columns, quoted


def anti_join(df: DataFrame, known: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `known`. Only the key columns of `known` are read.

    The null-safe condition also gives each side its own shuffle, which Spark needs to split a skewed key.
    """
    known_keys = _prefix_columns(
        known.select(columns(key_cols)).distinct(), key_cols, "known"
    )
    return df.join(
        known_keys, _null_safe_join_condition(key_cols, "known"), "left_anti"
    )


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `updates` plus the `target` rows whose key is not in `updates`."""
    return anti_join(target, updates, key_cols).unionByName(updates)


def merge(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    combine: Callable[..., DataFrame],
) -> DataFrame:
    """Return `combine(target rows matching a batch key, batch)` plus the unmatched target rows, unchanged.

    The unmatched rows are not shuffled as long as the batch's keys are few enough for Spark to broadcast.
    """
    matched = attach(
        target, batch.select(columns(key_cols)).distinct(), key_cols, "left_semi"
    )
    return anti_join(target, batch, key_cols).unionByName(combine(matched, batch))


def attach(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup` onto `df` by key."""
    value_cols = [name for name in lookup.columns if name not in key_cols]
    joined = df.join(
        _prefix_columns(lookup, key_cols, "attached"),
        _null_safe_join_condition(key_cols, "attached"),
        how,
    )
    return joined.select(columns([*df.columns, *value_cols]))


def skewed_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    weight: str,
    num_hot_keys: int = 1000,
) -> DataFrame:
    """Left-join like `attach` for a skewed `df`. `lookup` has one row per key, with its frequency in `weight`.

    The top `num_hot_keys` keys by weight are resolved by a broadcast join of bounded size. In the main
    join's shuffle their rows are salted with their source partition id, so no key overloads a single
    task. Every other key has less than 1 / `num_hot_keys` of the total weight; if it is still too
    large, or is missing from `lookup`, adaptive query execution splits it.
    """
    value_cols = [name for name in lookup.columns if name not in (*key_cols, weight)]
    hot_keys = lookup.orderBy(desc(quoted(weight)), *columns(key_cols)).limit(
        num_hot_keys
    )
    hot_lookup = _prefix_columns(hot_keys, lookup.columns, "heavy").withColumn(
        "_is_heavy", lit(True)
    )
    # The salt for all other rows must depend on the key: Spark would fold a constant out of the join keys.
    default_salt = xxhash64(*columns(key_cols))
    salted_lookup = _prefix_columns(
        lookup.withColumn("_salt", default_salt), [*lookup.columns, "_salt"], "light"
    )
    lookup_values = [
        coalesce(quoted(f"_heavy_{name}"), quoted(f"_light_{name}")).alias(name)
        for name in value_cols
    ]
    return (
        df.withColumn("_origin", spark_partition_id())
        .join(
            broadcast(hot_lookup), _null_safe_join_condition(key_cols, "heavy"), "left"
        )
        .withColumn(
            "_salt", when(col("_is_heavy"), col("_origin")).otherwise(default_salt)
        )
        .join(
            salted_lookup,
            _null_safe_join_condition([*key_cols, "_salt"], "light"),
            "left",
        )
        .select(*columns(df.columns), *lookup_values)
    )


def _prefix_columns(df: DataFrame, names: Sequence[str], prefix: str) -> DataFrame:
    return df.toDF(
        *(f"_{prefix}_{name}" if name in names else name for name in df.columns)
    )


def _null_safe_join_condition(key_cols: Sequence[str], prefix: str) -> Column:
    if not key_cols:
        raise ValueError("a join needs at least one key column")
    return expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(f'_{prefix}_{name}')}" for name in key_cols
        )
    )
