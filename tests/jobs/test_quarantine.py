"""The unreadable values here are made up for the tests."""

from datetime import date

from lodgelake.jobs.quarantine import quarantine_invalid_rows, repair
from tests.builders import page, pages, room, collect_sorted_rows, utc


def test_each_room_is_either_accepted_or_quarantined(spark, warehouse):
    pages_df = pages(
        spark,
        page(uniq_id="a", room_type=[room("80"), room(None), room("on request")]),
        page(uniq_id="b", hotel_id="", room_type=[room("70"), room("n/a")]),
    )
    accepted, quarantined = quarantine_invalid_rows(pages_df, warehouse)
    assert collect_sorted_rows(accepted.read(), "uniq_id", "room_type_price") == [
        ("a", None),
        ("a", 80.0),
    ]
    assert collect_sorted_rows(
        quarantined.read(), "uniq_id", "room_type_price", "unreadable_values"
    ) == [
        ("a", "on request", [("room_type_price", "on request")]),
        ("b", "70", [("hotel_id", "")]),
        ("b", "n/a", [("hotel_id", ""), ("room_type_price", "n/a")]),
    ]


def test_repair_parses_only_unambiguous_prices(spark, warehouse):
    prices = [
        "1,200",
        "€1,200.50",
        "89,5 per night",
        "on request",
        "$90",
        "1,2,3",
        "0,500",
        "100",
    ]
    _, quarantined = quarantine_invalid_rows(
        pages(spark, page(room_type=[room(price) for price in prices])), warehouse
    )
    assert collect_sorted_rows(
        repair(quarantined.read(), warehouse).read(), "room_type_price"
    ) == [(89.5,), (1200.0,), (1200.5,)]


def test_repair_recovers_row_only_if_all_values_parse(spark, warehouse):
    repairable_values = {
        "hotel_id": "#7",
        "checkin_date": "03/02/2019",
        "crawled_date": "2019-01-03T01:59:27Z",
    }
    pages_df = pages(
        spark, page(**repairable_values), page(**repairable_values, rating_count="new")
    )
    _, quarantined = quarantine_invalid_rows(pages_df, warehouse)
    assert collect_sorted_rows(
        repair(quarantined.read(), warehouse).read(),
        *repairable_values,
        "repaired_columns"
    ) == [
        (
            7,
            date(2019, 2, 3),
            utc(2019, 1, 3, 1, 59, 27),
            "hotel_id,checkin_date,crawled_date",
        )
    ]
