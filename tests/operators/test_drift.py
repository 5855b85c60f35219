import pytest

from lodgelake.operators.drift import level_drift, volume_drift
from lodgelake.operators.frames import create_local_dataframe
from tests.builders import APRIL, FEBRUARY, MARCH, collect_sorted_rows

DAYS = [FEBRUARY, MARCH, APRIL]


def test_missing_key_has_zero_volume_and_new_key_has_no_baseline(spark):
    rows = [("a", FEBRUARY)] * 4 + [("a", APRIL), ("b", MARCH)]
    volumes_df = volume_drift(
        create_local_dataframe(spark, rows, "site string, day date"),
        ["site"],
        "day",
        DAYS,
        history=2,
    )
    assert collect_sorted_rows(volumes_df) == [
        ("a", FEBRUARY, 4, None),
        ("a", MARCH, 0, 4.0),
        ("a", APRIL, 1, 2.0),
        ("b", MARCH, 1, None),
        ("b", APRIL, 0, 1.0),
    ]


def test_level_drift_detects_unit_change_and_ignores_new_items(spark):
    scales = {FEBRUARY: 1.0, MARCH: 1.0, APRIL: 100.0}
    rows = [
        ("a", item, day, item * scale)
        for day, scale in scales.items()
        for item in range(50, 150)
    ]
    expensive_new_items = [("a", item, MARCH, 9000.0) for item in range(1000, 1300)]
    schema = "site string, item int, day date, price double"
    prices_df = create_local_dataframe(
        spark, [*rows, *expensive_new_items, ("b", 1, APRIL, 1.0)], schema
    )
    assert collect_sorted_rows(
        level_drift(prices_df, ["site"], ["item"], "day", DAYS, "price")
    ) == [
        ("a", MARCH, 100, pytest.approx(1)),
        ("a", APRIL, 100, pytest.approx(100)),
    ]
