from pathlib import Path

import pytest

from lodgelake.jobs import incremental
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    make_offer,
    offers,
    collect_sorted_rows,
    utc,
)


def test_accumulate_rooms_averages_all_rows_and_merges_each_delivery_once(
    spark, warehouse
):
    february_offers = [make_offer(room_type_price=10.25)] * 3
    march_offers = [make_offer(delivered_on=MARCH, room_type_price=51.25)]
    for batch, expected_deliveries in [
        (february_offers, [FEBRUARY]),
        (february_offers + march_offers, [MARCH]),
        (march_offers, []),
    ]:
        table = warehouse.gold.table(incremental.ALL_TIME_ROOMS)
        assert (
            incremental.accumulate_rooms(offers(spark, *batch), table)
            == expected_deliveries
        )
    assert collect_sorted_rows(table.read(), "avg_price", "bookings", "deliveries") == [
        (21, 4, 2)
    ]
    assert incremental.get_merged_deliveries(table) == [FEBRUARY, MARCH]


@pytest.mark.parametrize(
    "order", [(FEBRUARY, MARCH, APRIL), (APRIL, MARCH, APRIL, FEBRUARY)]
)
def test_merge_keeps_latest_crawl_regardless_of_delivery_order(spark, warehouse, order):
    earlier_ts = utc(2019, 1, 2)
    later_ts = utc(2019, 1, 9)
    crawls = {
        FEBRUARY: [(later_ts, 90.0), (later_ts, 95.0)],
        MARCH: [(earlier_ts, 50.0)],
        APRIL: [(later_ts, 90.0)],
    }
    for delivery_date in order:
        table = incremental.get_current_offers_table(warehouse)
        batch = [
            make_offer(
                delivered_on=delivery_date, crawled_date=ts, room_type_price=price
            )
            for ts, price in crawls[delivery_date]
        ]
        incremental.merge_current_offers(offers(spark, *batch), table)
    rows = collect_sorted_rows(
        table.read(), "crawled_date", "room_type_price", "delivered_on", "first_crawled"
    )
    assert rows == [(later_ts, 90.0, FEBRUARY, earlier_ts)]


def test_late_row_rewrites_only_its_partition_and_removes_stale_files(spark, warehouse):
    table = incremental.get_current_offers_table(warehouse)
    incremental.merge_current_offers(
        offers(spark, make_offer(), make_offer(checkin_date=FEBRUARY)), table
    )
    february_files = table.read([FEBRUARY]).inputFiles()
    for delivery_date in (MARCH, APRIL):
        incremental.merge_current_offers(
            offers(
                spark,
                make_offer(delivered_on=delivery_date, crawled_date=utc(2019, 1, 2)),
            ),
            table,
        )
    assert table.read([FEBRUARY]).inputFiles() == february_files
    assert len(list(Path(table.location.removeprefix("file:")).rglob("*.parquet"))) == 2


def test_coverage_counts_distinct_hotels_across_delivery_sketches(spark, warehouse):
    sketches = incremental.get_coverage_table(warehouse)
    march_offers = [
        make_offer(delivered_on=MARCH, ota="south"),
        make_offer(delivered_on=MARCH, hotel_id=2),
    ]
    for batch in (
        [make_offer(), make_offer(checkin_date=APRIL)],
        march_offers,
        march_offers,
    ):
        incremental.sketch_coverage(offers(spark, *batch), sketches)
    total = incremental.estimate_coverage(sketches).where("level = 'total'")
    assert collect_sorted_rows(total, "row_count", "hotels", "hotel_nights") == [
        (4, 2, 3)
    ]
