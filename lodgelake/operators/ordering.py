"""Compute exact ranks and medians without sorting a whole table or group in a single task.

Both bucket values into logarithmic bands. The row counts of the bands give each band's offset,
so only the distinct values within a band are sorted.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from lodgelake.functions.columns import column, columns
from lodgelake.functions.numbers import magnitude_band
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.joins import attach, skewed_left_join
from lodgelake.sources.scratch import materialize

# At this resolution, bigints span fewer than 2 * 64 * 256 = 32,768 bands.
_RANK_BANDS_PER_DOUBLING = 256
# At this resolution, a band holds fewer than 1.5 million distinct floats.
_MEDIAN_BANDS_PER_DOUBLING = 8


def rank_descending(df: DataFrame, value_col: str, alias: str) -> DataFrame:
    """Add a descending rank by an integer column, with nulls last. Ties share a rank and leave a gap."""
    banded = materialize(df, "rank").withColumn(
        "_band", magnitude_band(column(value_col), _RANK_BANDS_PER_DOUBLING)
    )
    band_counts = dict(banded.groupBy("_band").count().collect())
    bands = sorted(band_counts, key=lambda band: (band is None, -(band or 0)))
    preceding_counts = accumulate((band_counts[band] for band in bands), initial=0)
    offsets = create_local_dataframe(
        df.sparkSession, zip(bands, preceding_counts), "_band bigint, _above bigint"
    )

    band_window = _cumulative_window(
        Window.partitionBy("_band").orderBy(column(value_col).desc())
    )
    value_counts = banded.groupBy("_band", column(value_col)).agg(
        count("*").alias("_ties")
    )
    rank = col("_above") + F.sum("_ties").over(band_window) - col("_ties") + 1
    ranks = attach(value_counts, broadcast(offsets), ["_band"]).select(
        column(value_col), rank.alias(alias)
    )
    return attach(banded.drop("_band"), ranks, [value_col])


def lower_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Return the lower median and `value_count` of the finite values in `value_col` for each key.

    The first pass finds the band containing each key's median, and the second searches only that band.
    """
    band = magnitude_band(column(value_col), _MEDIAN_BANDS_PER_DOUBLING)
    key_window = Window.partitionBy(*columns(key_cols))
    median_bands = (
        df.groupBy(*columns(key_cols), band.alias("_band"))
        .agg(count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(_cumulative_window(key_window.orderBy("_band")))
            - col("_size"),
        )
        .withColumn("value_count", F.sum("_size").over(key_window))
        .withColumn("_position", expr("(value_count + 1) div 2 - _before"))
        .where(col("_position").between(1, col("_size")))
        .select(
            *columns(key_cols),
            "_band",
            "_position",
            "value_count",
            col("value_count").alias("_weight")
        )
    )
    return (
        skewed_left_join(
            df.select(columns([*key_cols, value_col])),
            materialize(median_bands, "middle-bands"),
            key_cols,
            weight="_weight",
        )
        .where(band == col("_band"))
        .groupBy(*columns([*key_cols, value_col]), "_position", "value_count")
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_reached",
            F.sum("_copies").over(
                _cumulative_window(key_window.orderBy(column(value_col)))
            ),
        )
        .where("_reached - _copies < _position AND _position <= _reached")
        .select(*columns(key_cols), column(value_col).alias(alias), "value_count")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
