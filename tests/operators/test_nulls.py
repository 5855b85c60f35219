import logging
import math

import pytest

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.nulls import (
    NullCounts,
    count_nulls,
    null_drift,
    null_profile,
    null_status,
)
from tests.builders import APRIL, FEBRUARY, MARCH, collect_sorted_rows


@pytest.fixture
def tenths(spark):
    rows = [(None if n < 2 else n, None if n < 1 else n, n) for n in range(10)]
    return create_local_dataframe(spark, rows, "sparse int, border int, full int")


def test_count_nulls_ignores_nan_and_empty_values_and_handles_special_column_names(
    spark,
):
    df = create_local_dataframe(
        spark,
        [(math.nan, "", []), (None, " ", [None])],
        "a float, b string, c array<int>",
    )
    counts = count_nulls(df.toDF("price.net", "the `name`", "count(*)"))
    assert counts == NullCounts(2, {"price.net": 1, "the `name`": 0, "count(*)": 0})


@pytest.mark.parametrize(
    ("nulls", "threshold", "bucket"),
    [
        (0, 0, "none"),
        (1, 0, "above"),
        (100, 10, "below"),
        (101, 10, "above"),
        (7, 0.7, "below"),
        (1000, 100, "below"),
    ],
)
def test_bucket_boundaries(nulls, threshold, bucket):
    assert NullCounts(1000, {"a": nulls}).bucket("a", threshold) == bucket


def test_null_profile_logs_warning_above_threshold_and_info_below(tenths, caplog):
    with caplog.at_level(logging.INFO, "lodgelake"):
        profile_df = null_profile(tenths, [10], "sales")
    assert collect_sorted_rows(profile_df, "column_name", "null_percent", "bucket") == [
        ("border", 10.0, "below"),
        ("full", 0.0, "none"),
        ("sparse", 20.0, "above"),
    ]
    assert [(record.levelname, record.message) for record in caplog.records] == [
        ("WARNING", "sales: columns over 10% null: sparse (20.00%)"),
        ("INFO", "sales: columns with nulls up to 10%: border (10.00%)"),
    ]


def test_null_percent_is_null_for_empty_table(tenths):
    assert set(
        collect_sorted_rows(
            null_profile(tenths.where("false"), [0]), "null_percent", "bucket"
        )
    ) == {(None, "none")}


def test_null_status_lists_columns_per_bucket(tenths):
    assert collect_sorted_rows(null_status(tenths, 0)) == [
        ("above", 2, "sparse,border", 20.0, "warning"),
        ("below", 0, "", None, "ok"),
        ("none", 1, "full", 0.0, "ok"),
    ]


def test_null_drift_flags_threshold_crossings(spark):
    df = create_local_dataframe(
        spark,
        [(FEBRUARY, None), (MARCH, None), (MARCH, 1), (APRIL, 1)],
        "day date, a int",
    )
    assert collect_sorted_rows(
        null_drift(df, "day", 10), "day", "null_percent", "previous_percent", "crossed"
    ) == [
        (FEBRUARY, 100.0, None, False),
        (MARCH, 50.0, 100.0, False),
        (APRIL, 0.0, 50.0, True),
    ]
