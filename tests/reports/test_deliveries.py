from datetime import date

import pytest
from pyspark.sql.functions import desc, when

from lodgelake.reports import deliveries
from lodgelake.sources.datasets import read_table
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    make_offer,
    offers,
    page,
    pages,
    room,
    collect_sorted_rows,
)


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_price_drift_alerts_only_on_price_unit_change(spark, folders, kind):
    offers_df = read_table(spark, folders[kind], "offer_rows")
    site = offers_df.groupBy("ota").count().orderBy(desc("count")).first().ota
    change_date = date(2019, 8, 1)
    price_multiplier = when(
        (offers_df.ota == site) & (offers_df.delivered_on >= change_date), 100
    ).otherwise(1)
    drift_df = deliveries.price_drift(
        offers_df.withColumn(
            "room_type_price", offers_df.room_type_price * price_multiplier
        )
    )
    assert collect_sorted_rows(drift_df.where("alert"), "ota", "delivered_on") == [
        (site, change_date)
    ]


def test_price_drift_does_not_alert_on_small_sample(spark):
    offers_df = offers(
        spark, make_offer(), make_offer(delivered_on=MARCH, room_type_price=300.0)
    )
    assert collect_sorted_rows(deliveries.price_drift(offers_df)) == [
        ("north", MARCH, 1, pytest.approx(3), False)
    ]


def test_hotel_retention_zero_fills_inactive_cohorts(spark):
    offers_df = offers(
        spark,
        make_offer(),
        make_offer(hotel_id=2),
        make_offer(delivered_on=MARCH, hotel_id=3),
        make_offer(delivered_on=APRIL),
    )
    assert collect_sorted_rows(deliveries.hotel_retention(offers_df)) == [
        (FEBRUARY, FEBRUARY, 2, 2, 100.0),
        (FEBRUARY, MARCH, 0, 2, 0.0),
        (FEBRUARY, APRIL, 1, 2, 50.0),
        (MARCH, MARCH, 1, 1, 100.0),
        (MARCH, APRIL, 0, 1, 0.0),
    ]


def test_site_volumes_alert_above_double_or_below_half_of_baseline(spark):
    row_counts = {FEBRUARY: 2, MARCH: 4, APRIL: 1}
    offers_df = offers(
        spark,
        *(
            make_offer(delivered_on=day)
            for day, count in row_counts.items()
            for _ in range(count)
        )
    )
    assert collect_sorted_rows(deliveries.site_volumes(offers_df).drop("ota")) == [
        (FEBRUARY, 2, None, False),
        (MARCH, 4, 2.0, False),
        (APRIL, 1, 3.0, True),
    ]


def test_page_arrivals_counts_new_duplicate_redelivered_and_late_pages(spark):
    pages_df = pages(
        spark,
        page(),
        page(),
        page(uniq_id=None),
        page(MARCH),
        page(MARCH, uniq_id="b", crawled_date="?"),
    )
    arrivals = collect_sorted_rows(deliveries.page_arrivals(pages_df))
    assert arrivals == [(FEBRUARY, 3, 1, 1, 0, 1, 0, 22), (MARCH, 2, 0, 1, 1, 0, 1, 50)]


def test_roomless_pages_are_counted_by_cause(spark):
    pages_df = pages(
        spark,
        page(room_type=[room(), None]),
        page(),
        page(room_type=[]),
        page(room_type=None),
        {},
    )
    assert collect_sorted_rows(deliveries.roomless_pages(pages_df)) == [
        (FEBRUARY, None, 1, 1, 0, 0, 100.0, 0),
        (FEBRUARY, "north", 4, 0, 1, 1, 50.0, 3),
    ]


def test_offer_changes_compares_lowest_price_per_delivery(spark):
    previous_prices = {"gone": [1], "up": [5, 50], "down": [9], "same": [7]}
    current_prices = {"new": [1], "up": [6], "down": [8], "same": [7, 70]}
    rows = [
        make_offer(delivered_on=day, room_type_name=name, room_type_price=float(price))
        for day, prices_by_room in (
            (FEBRUARY, previous_prices),
            (APRIL, current_prices),
        )
        for name, prices in prices_by_room.items()
        for price in prices
    ]
    assert collect_sorted_rows(deliveries.offer_changes(offers(spark, *rows))) == [
        (APRIL, 1, 1, 1, 1, 1, 1)
    ]
