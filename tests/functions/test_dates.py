from datetime import date, datetime, timezone

from lodgelake.functions import dates
from tests.builders import evaluate_column_function, utc


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc(2019, 3, 1),
        utc(2019, 3, 1, 23, 59, 59),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    expected = [date(2019, 3, 1), date(2019, 3, 1), date(1969, 12, 31)]
    assert (
        evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp")
        == expected
    )


def test_naive_timestamps_are_interpreted_as_utc(spark):
    # The second value falls in a daylight saving time gap in the test session's time zone.
    naive_timestamps = [
        datetime(2019, 3, 1, 12, 0, 1, 7),
        datetime(2019, 9, 29, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    expected = [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    assert evaluate_column_function(
        spark, dates.as_utc_instant, [*naive_timestamps, None], "timestamp_ntz"
    ) == [*expected, None]


def test_quarter_label_maps_all_months_and_defaults_null_to_q4(spark):
    expected = ["Q1"] * 3 + ["Q2"] * 3 + ["Q3"] * 3 + ["Q4"] * 4
    assert (
        evaluate_column_function(
            spark, dates.quarter_label, [*range(1, 13), None], "int"
        )
        == expected
    )


def test_month_quarter_labels(spark):
    assert evaluate_column_function(
        spark, dates.month_quarter_label, [7, 12, None], "int"
    ) == ["07_Q3", "12_Q4", None]


def test_month_numbers_are_consecutive_across_years(spark):
    def next_month(day):
        return dates.month_start(dates.month_number(day) + 1)

    days = [date(2019, 12, 31), date(1969, 1, 15)]
    assert evaluate_column_function(spark, next_month, days, "date") == [
        date(2020, 1, 1),
        date(1969, 2, 1),
    ]
