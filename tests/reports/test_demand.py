from datetime import date

from lodgelake.reports import demand
from tests.builders import MARCH, make_offer, offers, page, pages, collect_sorted_rows


def test_calendar_demand_zero_fills_missing_months(spark):
    checkin_dates = [date(2019, 11, 30)] * 2 + [date(2020, 2, 1)]
    monthly_df = demand.by_calendar_month(
        offers(spark, *(make_offer(checkin_date=day) for day in checkin_dates))
    )
    assert collect_sorted_rows(
        monthly_df, "month_start", "bookings", "demand", "trailing_bookings"
    ) == [
        (date(2019, 11, 1), 2, 2, 2),
        (date(2019, 12, 1), 0, -2, 2),
        (date(2020, 1, 1), 0, 0, 2),
        (date(2020, 2, 1), 1, 1, 1),
    ]


def test_lead_weeks_round_down_and_shares_accumulate_towards_checkin(spark):
    offers_df = offers(
        spark, *(make_offer(checkin_date=date(2019, 1, day)) for day in (9, 10, 16, 17))
    )
    assert collect_sorted_rows(
        demand.by_lead_week(offers_df), "lead_week", "cumulative_share"
    ) == [(-1, 1.0), (0, 0.75), (1, 0.25)]


def test_night_is_sold_out_only_if_latest_crawl_has_no_rooms(spark):
    later_crawl = {"crawled_date": "2019-01-15 09:00:00 +0000"}
    sold_out_pages = [
        page(),
        page(room_type=[], **later_crawl),
        page(MARCH, room_type=[], **later_crawl),
    ]
    reopened_pages = [
        page(checkin_date="2019-01-21", room_type=None),
        page(checkin_date="2019-01-21", **later_crawl),
    ]
    assert collect_sorted_rows(
        demand.sold_out(pages(spark, *sold_out_pages, *reopened_pages))
    ) == [(1, date(2019, 1, 1), 2, 1, 4, 2, 50.0)]
