"""Aggregate at several named levels at once using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping_id, lit, map_from_arrays


def roll_up(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Return one row per group at each level, named in `level`. Dimensions outside a level are null.

    Spark replicates each input row once per level, so pre-aggregate the input to the finest grain.
    """
    dimensions = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def compute_grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in level
        )

    grouping_ids = lit([compute_grouping_id(level) for level in levels.values()]).cast(
        "array<bigint>"
    )
    level_name = map_from_arrays(grouping_ids, lit(list(levels)))[col("level")]
    grouped = df.groupingSets([list(level) for level in levels.values()], *dimensions)
    totals = grouped.agg(grouping_id().alias("level"), *measures)
    return totals.select(level_name.alias("level"), *totals.drop("level").columns)
