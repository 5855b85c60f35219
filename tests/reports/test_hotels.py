from datetime import date

from lodgelake.reports import hotels, revenue
from tests.builders import make_offer, offers, collect_sorted_rows, utc


def test_relisted_ids_are_linked_transitively_by_url_and_reported_as_one_hotel(spark):
    listings = [
        (9, "Alba", "a?x=1"),
        (5, "Alba Inn", "a?x=2"),
        (5, "Alba Inn", "b"),
        (7, "Alba", "b"),
    ]
    listings += [(7, "Alba", None), (1, "Bruma", "?x=1"), (2, "Cima", "?x=1")]
    offers_df = offers(
        spark,
        *(
            make_offer(hotel_id=hotel_id, hotel_name=name, pageurl=url)
            for hotel_id, name, url in listings
        )
    )
    assert collect_sorted_rows(
        hotels.identity_groups(offers_df), "hotel_id", "group_id"
    ) == [(1, 1), (2, 2), (5, 5), (7, 5), (9, 5)]
    assert collect_sorted_rows(
        revenue.by_hotel_group(offers_df).where("group_size > 1")
    ) == [(5, 3, "Alba", 5, 500)]


def test_preferred_name_breaks_frequency_ties_by_latest_crawl(spark):
    last_crawl_by_name = {
        "Alba": None,
        "Bruma": utc(2019, 1, 1),
        "Cima": utc(2019, 2, 1),
    }
    offers_df = offers(
        spark,
        *(
            make_offer(hotel_name=name, crawled_date=crawled_at)
            for name, crawled_at in last_crawl_by_name.items()
        )
    )
    assert (
        collect_sorted_rows(
            hotels.name_history(offers_df), "name_count", "preferred_name"
        )
        == [(3, "Cima")] * 3
    )


def test_crawl_gap_is_measured_to_next_crawl_or_latest_crawl_overall(spark):
    crawls = [
        (1, utc(2019, 1, 1)),
        (1, utc(2019, 1, 31)),
        (1, utc(2019, 3, 3)),
        (2, utc(2019, 1, 30)),
    ]
    offers_df = offers(
        spark,
        *(
            make_offer(hotel_id=hotel_id, crawled_date=crawled_at)
            for hotel_id, crawled_at in crawls
        )
    )
    assert collect_sorted_rows(hotels.find_crawl_gaps(offers_df)) == [
        (1, date(2019, 1, 31), date(2019, 3, 3), 31),
        (2, date(2019, 1, 30), None, 32),
    ]
