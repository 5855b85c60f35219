from datetime import date

from lodgelake.operators.cleaning import CleaningRules
from lodgelake.reports import audits
from lodgelake.reports.gold import GOLD_REPORTS
from lodgelake.schemas import OFFERS
from tests.builders import create_df, make_offer, offers, collect_sorted_rows


def gold(spark, **rows_by_report):
    return {
        report.name: create_df(
            spark,
            report.schema,
            [{"hotel_name": "Alba"} | row for row in rows_by_report[report.name]],
        )
        for report in GOLD_REPORTS
    }


def test_audit_counts_missed_and_duplicated_rows_per_load_key(spark):
    silver_df = offers(
        spark,
        make_offer(),
        make_offer(checkin_date=None),
        make_offer(hotel_name="Renamed"),
        make_offer(hotel_id=2),
    )
    twin_room = {
        "breakfast": "Room only",
        "cancelation": "Non-refundable",
        "room_name": "Twin",
    }
    gold_tables = gold(
        spark,
        revenue=[{"hotel_id": 1}] * 2,
        demand=[{"hotel_id": 1, "month": None}, {"hotel_id": 2, "month": 1}],
        rooms=[{"hotel_id": 2} | twin_room],
    )
    audit_df = audits.audit_load_keys(silver_df, gold_tables)
    assert collect_sorted_rows(
        audit_df, "report", "guard", "candidates", "inserted", "missed", "doubled"
    ) == [
        ("demand", "grain", 4, 2, 0, 0),
        ("demand", "hotel_id", 4, 0, 2, 0),
        ("demand", "hotel_pair", 4, 1, 1, 0),
        ("demand", "revenue_pair", 4, 2, 1, 1),
        ("revenue", "grain", 3, 2, 0, 0),
        ("revenue", "hotel_id", 3, 1, 1, 0),
        ("revenue", "hotel_pair", 3, 2, 0, 0),
        ("revenue", "revenue_pair", 3, 2, 0, 0),
        ("rooms", "grain", 3, 2, 0, 0),
        ("rooms", "hotel_id", 3, 2, 0, 0),
        ("rooms", "hotel_pair", 3, 2, 0, 0),
        ("rooms", "revenue_pair", 3, 2, 1, 1),
    ]


def test_reconcile_assigns_first_matching_status_per_hotel(spark):
    def make_booking_rows(**bookings):
        return [
            {"hotel_id": 1, "hotel_name": name, "bookings": count}
            for name, count in bookings.items()
        ]

    silver_df = offers(
        spark,
        *(
            make_offer(hotel_name=name)
            for name in ("new", "half", "twice", "uneven", "stale", "ok")
        )
    )
    loaded_bookings = {"twice": 1, "uneven": 1, "gone": 1, "stale": 5, "ok": 1}
    gold_tables = gold(
        spark,
        revenue=make_booking_rows(half=1, **loaded_bookings)
        + make_booking_rows(twice=1),
        demand=make_booking_rows(half=1, **loaded_bookings)
        + make_booking_rows(ok=None),
        rooms=make_booking_rows(**loaded_bookings) + make_booking_rows(uneven=2),
    )
    assert collect_sorted_rows(
        audits.reconcile(silver_df, gold_tables).drop("hotel_id")
    ) == [
        ("gone", 0, 1, 1, 1, 1, 1, "gone"),
        ("half", 1, 1, 1, 0, 1, 0, "half_loaded"),
        ("new", 1, 0, 0, 0, 0, 0, "not_loaded"),
        ("ok", 1, 1, 2, 1, 1, 1, "ok"),
        ("stale", 1, 1, 1, 1, 5, 5, "stale"),
        ("twice", 1, 2, 1, 1, 1, 1, "inconsistent"),
        ("uneven", 1, 1, 1, 2, 1, 3, "inconsistent"),
    ]


def test_lost_revenue_includes_null_rows_but_not_duplicates(spark):
    offers_df = offers(
        spark,
        *[make_offer()] * 3,
        *[make_offer(ota=None, room_type_price=40.25)] * 2,
        make_offer(hotel_id=2)
    )
    losses_df = audits.cleaning_loss(
        offers_df.select(OFFERS.names), CleaningRules(threshold=50)
    )
    assert collect_sorted_rows(losses_df) == [(1, 5, 2, 2, 1, 81), (2, 1, 0, 0, 1, 0)]


def test_implausible_value_violates_only_its_rule_and_nulls_are_ignored(spark):
    offers_df = offers(
        spark,
        make_offer(room_type_price=0.0),
        make_offer(room_type_price=None),
        make_offer(rating_count=10.5, hotel_name=" "),
        make_offer(checkin_date=date(2019, 1, 9)),
        make_offer(checkin_date=date(2019, 1, 10)),
    )
    violations_df = audits.count_implausible_values(offers_df).where("violations > 0")
    assert collect_sorted_rows(violations_df, "rule", "violations") == [
        ("checkin_not_before_crawl", 1),
        ("hotel_name_not_blank", 1),
        ("price_above_zero", 1),
        ("rating_from_0_to_10", 1),
    ]
