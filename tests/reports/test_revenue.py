import math
from datetime import date

from lodgelake.offers import map_to_offers
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.reports import revenue
from lodgelake.reports.gold import REVENUE_REPORT
from tests.builders import make_offer, offers, collect_sorted_rows


def test_revenue_is_rounded_independently_per_aggregation_level(spark):
    checkin_dates = [date(2019, 1, 5), date(2019, 4, 5), date(2020, 1, 5), None]
    offers_df = offers(
        spark,
        *(make_offer(checkin_date=day, room_type_price=10.25) for day in checkin_dates)
    )
    assert collect_sorted_rows(
        revenue.by_period(offers_df),
        "level",
        "checkin_year",
        "checkin_quarter",
        "bookings",
        "revenue",
    ) == [
        ("hotel_quarter", 2019, 1, 1, 10),
        ("hotel_quarter", 2019, 2, 1, 10),
        ("hotel_quarter", 2020, 1, 1, 10),
        ("hotel_year", 2019, None, 2, 21),
        ("hotel_year", 2020, None, 1, 10),
        ("total", None, None, 3, 31),
        ("year", 2019, None, 2, 21),
        ("year", 2020, None, 1, 10),
    ]


def test_top_rooms_break_ties_by_name_and_hotel_total_includes_all_rooms(spark):
    prices = [
        ("D", 30.0),
        ("D", 30.0),
        ("C", 50.0),
        ("B", 50.0),
        ("A", 50.0),
        ("E", math.nan),
        (None, 900.0),
    ]
    offers_df = offers(
        spark,
        *(
            make_offer(room_type_name=name, room_type_price=price)
            for name, price in prices
        )
    )
    top_rooms = collect_sorted_rows(revenue.top_rooms(offers_df).drop("hotel_id"))
    assert top_rooms == [
        (1, "D", 2, 60, 210),
        (2, "A", 1, 50, 210),
        (3, "B", 1, 50, 210),
    ]


def test_by_site_computes_monthly_booking_and_revenue_shares(spark):
    north_offers = (
        make_offer(),
        make_offer(hotel_id=2),
        make_offer(room_type_price=None),
    )
    offers_df = offers(
        spark, *north_offers, make_offer(ota="west", room_type_price=600)
    )
    assert collect_sorted_rows(revenue.by_site(offers_df).drop("month_start")) == [
        ("north", 2, 3, 200, 75.0, 25.0),
        ("west", 1, 1, 600, 25.0, 75.0),
    ]


def test_revenue_is_null_for_overflowing_amounts_of_opposite_sign(spark):
    sales_df = create_local_dataframe(
        spark, [(1, "A", 1e30), (1, "A", -2e30)], "id long, name string, amount double"
    )
    offers_df = map_to_offers(
        sales_df, {"hotel_id": "id", "hotel_name": "name", "room_type_price": "amount"}
    )
    assert collect_sorted_rows(REVENUE_REPORT.of(offers_df)) == [(1, "A", None)]
