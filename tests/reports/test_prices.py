import math
from datetime import date

from lodgelake.reports import prices
from tests.builders import (
    make_offer,
    offers,
    page,
    pages,
    room,
    collect_sorted_rows,
    utc,
)


def test_site_parity_compares_lowest_daily_prices(spark):
    offers_df = offers(
        spark,
        make_offer(ota="east", room_type_price=100.0),
        make_offer(
            ota="east", room_type_price=80.0, crawled_date=utc(2019, 1, 10, 23, 59)
        ),
        make_offer(ota="west", room_type_price=120.0),
        make_offer(ota="west", room_type_price=10.0, crawled_date=utc(2019, 1, 11)),
        make_offer(ota="North", room_type_price=80.0),
        make_offer(ota="east", hotel_id=2),
        make_offer(ota="west", hotel_id=2, room_type_price=50.0),
        make_offer(ota=None),
    )
    assert collect_sorted_rows(prices.site_parity(offers_df)) == [
        ("North", "east", 1, 1, 0, 0, 1, 1.0),
        ("North", "west", 1, 1, 1, 0, 0, 1.5),
        ("east", "west", 2, 2, 1, 1, 0, 1.0),
    ]


def test_price_at_exactly_five_times_median_is_not_an_outlier(spark):
    amounts = [100.0] * 3 + [500.0, 501.0, 20.0, 19.5, 0.0, math.inf, None]
    offers_df = offers(
        spark, *(make_offer(room_type_price=amount) for amount in amounts)
    )
    assert collect_sorted_rows(
        prices.find_outliers(offers_df), "room_type_price", "median_price", "reason"
    ) == [
        (0.0, 100.0, "invalid"),
        (19.5, 100.0, "low"),
        (501.0, 100.0, "high"),
        (math.inf, 100.0, "invalid"),
    ]
    assert collect_sorted_rows(prices.outlier_impact(offers_df)) == [
        (1, 9, 4, 1341, 820)
    ]


def test_price_history_ignores_duplicates_higher_priced_retries_and_invalid_rows(spark):
    quotes = [
        (1, 100.0),
        (1, 100.0),
        (1, 130.0),
        (2, 100.0),
        (20, 100.0),
        (21, 0.0),
        (22, -0.0),
        (23, 100.0),
    ]
    quotes += [(2, -math.inf), (3, None), (4, math.nan)]
    rows = [
        make_offer(crawled_date=utc(2019, 1, day), room_type_price=price)
        for day, price in quotes
    ]
    offers_df = offers(
        spark,
        *rows,
        make_offer(ota=None),
        make_offer(crawled_date=None),
        make_offer(ota=""),
    )
    assert collect_sorted_rows(
        prices.history(offers_df), "ota", "valid_from", "valid_to", "price", "crawls"
    ) == [
        ("", utc(2019, 1, 10, 12), None, 100.0, 1),
        ("north", utc(2019, 1, 1), utc(2019, 1, 21), 100.0, 3),
        ("north", utc(2019, 1, 21), utc(2019, 1, 23), 0.0, 2),
        ("north", utc(2019, 1, 23), None, 100.0, 1),
    ]
    assert collect_sorted_rows(prices.history(offers(spark))) == []


def test_terms_premium_compares_only_otherwise_identical_offers(spark):
    offers_df = offers(
        spark,
        make_offer(),
        make_offer(room_type_cancellation="FREE CANCELLATION", room_type_price=125.0),
        make_offer(room_type_cancellation="Free cancellation", room_type_price=130.0),
        make_offer(
            room_type_cancellation="Free cancellation",
            room_type_price=1.0,
            room_type_name="Bunk",
        ),
    )
    premium_df = prices.terms_premium(
        offers_df,
        "room_type_cancellation",
        better="Free cancellation",
        basic="Non-refundable",
    )
    assert collect_sorted_rows(premium_df) == [(1, 1, 125.0, 100.0, 1.25)]


def test_outlier_impact_reports_null_revenue_for_hotel_without_prices(spark):
    offers_df = offers(
        spark, make_offer(), make_offer(hotel_id=2, room_type_price=None)
    )
    assert collect_sorted_rows(prices.outlier_impact(offers_df)) == [
        (1, 1, 0, 100, 100),
        (2, 0, 0, None, None),
    ]


def test_best_rate_uses_latest_crawl_per_site(spark):
    def make_crawled_page(ota, day, hour, *rates):
        return page(
            ota=ota,
            crawled_date=f"2019-01-{day} {hour}:00:00 +0000",
            room_type=[room(rate) for rate in rates],
        )

    crawled_pages = [
        make_crawled_page("west", 10, 10, "70"),
        make_crawled_page("west", 10, 11, "90", "0", "NaN"),
        make_crawled_page("west", 10, 11),
    ]
    crawled_pages += [
        make_crawled_page("east", 11, 10, "95"),
        make_crawled_page("east", 11, 10, "90"),
        make_crawled_page("east", 12, 10),
        make_crawled_page("west", 14, 10),
    ]
    assert collect_sorted_rows(
        prices.best_rates(pages(spark, *crawled_pages)).drop("hotel_id", "checkin_date")
    ) == [
        (date(2019, 1, 10), 1, 1, 90.0, "west"),
        (date(2019, 1, 11), 2, 2, 90.0, "east"),
        (date(2019, 1, 12), 2, 1, 90.0, "west"),
        (date(2019, 1, 14), 2, 0, None, None),
    ]
