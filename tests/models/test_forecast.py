import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from lodgelake.models.forecast import forecast_month
from lodgelake.plans.learning import demand_forecast
from lodgelake.plans.learning_sql import FORECAST_REFERENCE_BOOKINGS
from lodgelake.sources.datasets import read_table
from tests.builders import make_offer, offers, collect_sorted_rows, utc
from tests.compare import assert_same_table, run_sql


def test_forecast_beats_previous_month_baseline(spark, folders):
    result = demand_forecast(spark, folders["large"]).toArrow().to_pandas()
    actual = result.actual_bookings
    assert len(result) >= 1000
    assert (result.forecast - actual).abs().mean() <= 0.8 * (
        result.november_bookings - actual
    ).abs().mean()
    assert result.forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("kind", ["small", "awkward", "empty"])
def test_counts_match_sql_and_forecast_is_at_least_known_bookings(spark, folders, kind):
    result = demand_forecast(spark, folders[kind]).toArrow()
    assert_same_table(
        result.drop_columns("forecast"),
        run_sql(FORECAST_REFERENCE_BOOKINGS, folders[kind]),
    )
    assert all(
        row["known_bookings"] <= row["forecast"] < math.inf
        for row in result.to_pylist()
    )


def test_future_rows_do_not_leak_into_forecast(spark, folders):
    offers_df = read_table(spark, folders["medium"], "silver_offers")
    history_df = offers_df.where(col("crawled_date") < utc(2019, 12, 1))
    with_future_df, without_future_df = (
        forecast_month(df, date(2019, 12, 1)).rows for df in (offers_df, history_df)
    )
    assert collect_sorted_rows(
        with_future_df, "hotel_id", "forecast"
    ) == collect_sorted_rows(without_future_df, "hotel_id", "forecast")


def test_training_includes_old_months(spark):
    old_offers = [
        make_offer(checkin_date=date(2018, 3, 20), crawled_date=utc(2018, month, 5))
        for month in (2, 3, 3, 3)
    ]
    recent_offer = make_offer(
        hotel_id=2, checkin_date=date(2019, 12, 20), crawled_date=utc(2019, 11, 5)
    )
    forecast_df = forecast_month(
        offers(spark, *old_offers, recent_offer), date(2019, 12, 1)
    ).rows
    assert collect_sorted_rows(forecast_df, "hotel_id", "forecast") == [
        (1, 0),
        (2, pytest.approx(4)),
    ]
