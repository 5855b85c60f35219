import math
from datetime import date

import pytest

from lodgelake.offers import map_to_offers
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.reports.gold import DEMAND_REPORT, REVENUE_REPORT, ROOMS_REPORT
from tests.builders import make_offer, offers, collect_sorted_rows, utc


def test_revenue_skips_invalid_prices_and_can_exceed_int32(spark):
    prices_by_hotel = {
        1: [1.25, 1.25, math.nan, math.inf, None],
        2: [None],
        3: [3e9],
        4: [3e38],
        5: [-2.5],
    }
    rows = [
        make_offer(hotel_id=hotel_id, room_type_price=price)
        for hotel_id, prices in prices_by_hotel.items()
        for price in prices
    ]
    revenue = collect_sorted_rows(
        REVENUE_REPORT.of(offers(spark, *rows)), "hotel_id", "revenue"
    )
    assert revenue == [(1, 3), (2, None), (3, 3_000_000_000), (4, None), (5, -3)]


def test_demand_aggregates_across_years_and_compares_with_previous_booked_month(spark):
    checkin_dates = (
        [None]
        + [date(2019, 1, 5)] * 3
        + [date(2020, 1, 5)] * 2
        + [date(2019, 7, 1)] * 4
    )
    demand_df = DEMAND_REPORT.of(
        offers(spark, *(make_offer(checkin_date=day) for day in checkin_dates))
    )
    assert collect_sorted_rows(
        demand_df, "month", "quarter", "month_quarter", "bookings", "demand"
    ) == [
        (None, "Q4", None, 1, 1),
        (1, "Q1", "01_Q1", 5, 4),
        (7, "Q3", "07_Q3", 4, -1),
    ]


def test_demand_breaks_same_month_ties_by_hotel_name(spark):
    demand_df = DEMAND_REPORT.of(
        offers(
            spark, make_offer(hotel_name="alba"), *[make_offer(hotel_name="Zenit")] * 3
        )
    )
    assert collect_sorted_rows(demand_df, "hotel_name", "demand") == [
        ("Zenit", 3),
        ("alba", -2),
    ]


def test_room_averages_ignore_nulls_per_column(spark):
    offers_df = offers(
        spark,
        make_offer(
            room_type_price=100.0,
            room_type_occupancy=None,
            crawled_date=utc(2019, 1, 22, 23, 59),
        ),
        make_offer(
            room_type_price=101.0, room_type_occupancy=1, crawled_date=utc(2019, 1, 21)
        ),
        make_offer(room_type_price=math.nan, room_type_occupancy=2, crawled_date=None),
        make_offer(room_type_breakfast=None),
    )
    averages = collect_sorted_rows(
        ROOMS_REPORT.of(offers_df),
        "avg_price",
        "avg_num_persons",
        "bookings",
        "avg_days_dif",
    )
    assert averages == [(101, 2, 2, -2)]


def test_mapped_amounts_are_summed_without_floating_point_error(spark):
    # As doubles, these sum to just under 1.5.
    sales_df = create_local_dataframe(
        spark,
        [(1, "Ash", 0.7), (1, "Ash", 0.1), *[(1, "Ash", 0.35)] * 2],
        "a int, b string, c double",
    )
    column_mapping = {"hotel_id": "a", "hotel_name": "b", "room_type_price": "c"}
    assert collect_sorted_rows(
        REVENUE_REPORT.of(map_to_offers(sales_df, column_mapping))
    ) == [(1, "Ash", 2)]
    with pytest.raises(ValueError, match="not offer columns"):
        map_to_offers(sales_df, {"price": "c"})
