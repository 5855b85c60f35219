import math
from functools import partial

from pyspark.sql.functions import lit

from lodgelake.functions.numbers import (
    exceeds_percent,
    finite,
    is_positive,
    magnitude_band,
    percent,
    rounded,
)
from tests.builders import evaluate_column_function

NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]


def test_rounds_half_away_from_zero(spark):
    assert evaluate_column_function(
        spark, rounded, [0.5, 2.5, -2.5, 2.4999, None], "double"
    ) == [1, 3, -3, 2, None]


def test_rounding_returns_null_on_overflow_or_non_finite_input(spark):
    assert (
        evaluate_column_function(
            spark, rounded, [2.0**63, -1e19, *NON_FINITE_VALUES], "double"
        )
        == [None] * 5
    )
    assert evaluate_column_function(
        spark, partial(rounded, to="int"), [2**31 - 0.6, 2**31 - 0.5], "double"
    ) == [2**31 - 1, None]


def test_finite_keeps_zero_and_negative_values(spark):
    assert evaluate_column_function(
        spark, finite, [0.0, -1.0, *NON_FINITE_VALUES], "float"
    ) == [0.0, -1.0, None, None, None]


def test_only_finite_values_above_zero_are_positive(spark):
    assert (
        evaluate_column_function(
            spark, is_positive, [1e-45, 0.0, -1.0, *NON_FINITE_VALUES], "float"
        )
        == [True] + [False] * 5
    )


def test_percent_returns_null_for_zero_denominator(spark):
    assert evaluate_column_function(
        spark, partial(percent, lit(1)), [8, 0], "bigint"
    ) == [12.5, None]


def test_exceeds_percent_is_false_at_threshold(spark):
    assert evaluate_column_function(
        spark, lambda count: exceeds_percent(count, lit(70), 10), [7, 8], "bigint"
    ) == [False, True]


def test_magnitude_bands_are_monotonic(spark):
    values = [-3e38, -2.0, -1.0, -1e-45, 0.0, 1e-45, 0.5, 1.0, 1.01, 2.0, 3e38]
    bands = evaluate_column_function(
        spark, partial(magnitude_band, per_doubling=8), values, "float"
    )
    assert bands == sorted(bands)
    assert bands[values.index(2.0)] - bands[values.index(1.0)] == 8
