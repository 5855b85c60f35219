"""Test each stream with late and duplicate input, restarts between micro-batches, and a replayed micro-batch."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lodgelake.jobs.silver import SILVER_TABLE, UNREADABLE_FILES
from lodgelake.offers import crawl_days, crawled_on
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.streaming import hotels, monitors, prices
from lodgelake.streaming.silver import INCOMPLETE_OFFERS, start_ingest
from lodgelake.streaming.watches import start_monitor
from tests.builders import (
    MARCH,
    write_landing_file,
    make_offer,
    offers,
    page,
    pages,
    room,
    collect_sorted_rows,
    utc,
)
from tests.odd_data import document


def test_ingest_appends_complete_rows_exactly_once_and_quarantines_invalid_input(
    warehouse, feed, tmp_path
):
    landing_dir = tmp_path / "landing"

    def run_ingest():
        start_ingest(str(landing_dir), warehouse, feed.options).awaitTermination()

    write_landing_file(landing_dir, "first.json", document(page(), page()))
    run_ingest()
    # The truncated file is synthetic test data.
    write_landing_file(landing_dir, "cut.json", document(page(hotel_id="3"))[:-4])
    run_ingest()
    write_landing_file(landing_dir, "other.json.tmp", document(page(hotel_id="4")))
    run_ingest()
    write_landing_file(
        landing_dir,
        "a_year_late.json",
        document(page(room_type=[room(), room("80"), room(None)])),
        -525_600,
    )
    run_ingest()
    feed.forget_last_commit()
    run_ingest()

    assert collect_sorted_rows(
        warehouse.silver.table(SILVER_TABLE).read(), "room_type_price"
    ) == [(80.0,), (100.0,)]
    assert collect_sorted_rows(
        warehouse.audit.table(UNREADABLE_FILES).read(), "file_path"
    ) == [("cut.json",)]
    assert collect_sorted_rows(
        warehouse.audit.table(INCOMPLETE_OFFERS).read(), "file_path"
    ) == [("a_year_late.json",)]


def test_ingest_quarantines_empty_file_from_parquet_landing(
    spark, warehouse, feed, tmp_path
):
    parquet_path = str(tmp_path / "landing.parquet")
    files = [
        ("empty.json", utc(2019, 6, 1), ""),
        ("sound.json", utc(2019, 6, 1), document(page())),
    ]
    create_local_dataframe(
        spark, files, "file_path string, modified_at timestamp, file_text string"
    ).write.parquet(parquet_path)
    start_ingest(parquet_path, warehouse, feed.options).awaitTermination()
    assert collect_sorted_rows(
        warehouse.audit.table(UNREADABLE_FILES).read(), "file_path"
    ) == [("empty.json",)]


def test_crawl_day_filter_matches_only_batch_days_even_when_non_contiguous(spark):
    timestamps = [
        utc(2019, 1, 1, 23, 59),
        utc(2019, 1, 2),
        utc(2019, 1, 3),
        utc(2019, 6, 1),
        utc(2019, 12, 1),
    ]
    existing_df = offers(
        spark, *(make_offer(crawled_date=timestamp) for timestamp in timestamps)
    )
    batch_timestamps = [timestamps[0], timestamps[1], timestamps[4]]
    batch_days = (
        existing_df.where(existing_df.crawled_date.isin(batch_timestamps))
        .agg(crawl_days())
        .first()[0]
    )
    assert collect_sorted_rows(
        existing_df.where(crawled_on(batch_days)), "crawled_date"
    ) == [(timestamp,) for timestamp in batch_timestamps]


def test_revenue_deduplicates_pages_and_rounds_only_the_total(
    spark, warehouse, feed, tmp_path
):
    revenue_table = warehouse.gold.table(hotels.LIVE_REVENUE)
    start_query = partial(hotels.start_revenue, revenue=revenue_table)
    rooms = [room("10.25"), None]

    feed.deliver(
        pages(
            spark, page(room_type=rooms), page(room_type=rooms), page(hotel_name=None)
        ),
        start_query,
    )
    assert collect_sorted_rows(revenue_table.read(), "bookings", "revenue") == [(2, 10)]
    feed.deliver(
        pages(
            spark, page(MARCH, room_type=rooms), page(uniq_id="other", room_type=rooms)
        ),
        start_query,
    )
    feed.forget_last_commit()
    feed.deliver(pages(spark, page(uniq_id="other", room_type=rooms)), start_query)
    assert collect_sorted_rows(revenue_table.read(), "bookings", "revenue") == [(4, 21)]

    feed.options = replace(feed.options, checkpoint=str(tmp_path / "fresh"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed.run(start_query)


def test_stream_with_trigger_interval_keeps_running_and_ingests_new_files(
    spark, warehouse, feed, tmp_path
):
    inbox = tmp_path / "pages"
    inbox.mkdir()
    query = start_monitor(
        "live_revenue",
        str(inbox),
        warehouse,
        replace(feed.options, interval="200 milliseconds"),
    )
    try:
        for index, (uniq_id, expected_revenue) in enumerate(
            [("first", 100), ("first", 100), ("second", 200)]
        ):
            pages(spark, page(uniq_id=uniq_id)).write.parquet(str(tmp_path / "upload"))
            (tmp_path / "upload").rename(inbox / f"drop-{index}")
            query.processAllAvailable()
            assert collect_sorted_rows(
                warehouse.gold.table(hotels.LIVE_REVENUE).read(), "revenue"
            ) == [(expected_revenue,)]
    finally:
        query.stop()


def test_hotel_is_registered_exactly_once(spark, warehouse, feed):
    new_hotels_table = warehouse.gold.table(hotels.NEW_HOTELS)
    start_query = partial(
        hotels.start_register,
        known=offers(spark, make_offer(), make_offer()),
        register=new_hotels_table,
    )
    feed.deliver(
        offers(
            spark,
            make_offer(),
            make_offer(hotel_id=2),
            make_offer(hotel_id=2),
            make_offer(hotel_id=None),
        ),
        start_query,
    )
    feed.deliver(
        offers(
            spark,
            make_offer(hotel_id=2),
            make_offer(hotel_id=2, hotel_name="B"),
            make_offer(hotel_name="B"),
        ),
        start_query,
    )
    feed.forget_last_commit()
    feed.run(start_query)
    assert collect_sorted_rows(new_hotels_table.read()) == [
        (1, "B", "new_name"),
        (2, "Alba", "new_hotel"),
        (2, "B", "new_hotel"),
    ]


def test_late_row_updates_its_sliding_windows(spark, warehouse, feed):
    windows_table = warehouse.audit.table(monitors.NULL_WINDOWS)
    start_query = partial(monitors.start_null_monitor, windows=windows_table)

    def collect_january_windows():
        return collect_sorted_rows(
            windows_table.read().where("month(window_start) = 1"),
            "window_start",
            "row_count",
            "alert",
        )

    feed.deliver(
        offers(
            spark,
            *[make_offer()] * 9,
            make_offer(uniq_id=None),
            make_offer(crawled_date=utc(2019, 12, 1)),
        ),
        start_query,
    )
    assert collect_january_windows() == [
        (date(2019, 1, day), 10, False) for day in range(4, 11)
    ]
    feed.deliver(
        offers(spark, make_offer(room_type_price=None), make_offer(crawled_date=None)),
        start_query,
    )
    feed.forget_last_commit()
    feed.run(start_query)
    assert collect_january_windows() == [
        (date(2019, 1, day), 11, True) for day in range(4, 11)
    ]
    assert windows_table.read().count() == 14


def test_late_row_merges_two_crawl_runs(spark, warehouse, feed):
    runs_table = warehouse.audit.table(monitors.CRAWL_RUNS)
    start_query = partial(monitors.start_run_tracker, runs=runs_table)
    first_ts, middle_ts, last_ts = (
        utc(2019, 1, 10, 23, 20) + timedelta(minutes=minutes) for minutes in (0, 30, 60)
    )

    feed.deliver(
        offers(
            spark, make_offer(crawled_date=first_ts), make_offer(crawled_date=last_ts)
        ),
        start_query,
    )
    assert collect_sorted_rows(runs_table.read()) == [
        ("north", first_ts, first_ts, 1, 1),
        ("north", last_ts, last_ts, 1, 1),
    ]
    feed.deliver(
        offers(spark, make_offer(crawled_date=middle_ts, room_type_price=None)),
        start_query,
    )
    feed.forget_last_commit()
    feed.run(start_query)
    assert collect_sorted_rows(runs_table.read()) == [
        ("north", first_ts, last_ts, 3, 2)
    ]


def test_late_prices_are_ordered_by_crawl_time(spark, warehouse, feed):
    latest_prices_table = prices.get_latest_prices_table(warehouse)
    start_query = partial(prices.start_price_tracker, latest_prices=latest_prices_table)

    def deliver_and_collect_changes(*crawls):
        rows = [
            make_offer(crawled_date=utc(2019, 1, day), room_type_price=price)
            for day, price in crawls
        ]
        feed.deliver(offers(spark, *rows), start_query)
        return collect_sorted_rows(
            prices.get_price_changes(latest_prices_table),
            "previous_price",
            "price",
            "direction",
        )

    assert deliver_and_collect_changes((9, 100.0), (9, 130.0)) == []
    assert deliver_and_collect_changes((1, 80.0)) == [(80.0, 100.0, "up")]
    feed.forget_last_commit()
    assert deliver_and_collect_changes((5, 120.0)) == [(120.0, 100.0, "down")]
    assert deliver_and_collect_changes((5, 100.0)) == []
