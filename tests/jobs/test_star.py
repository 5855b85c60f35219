from unittest.mock import patch

import pytest

from lodgelake.jobs.star import DIMENSIONS, FACTS, StarSchema
from lodgelake.plans.loads import deliveries_to_star_schema
from lodgelake.plans.loads_sql import FIRST_DELIVERY_OF_EACH_OFFER_ROW
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    make_offer,
    offers,
    collect_sorted_rows,
    utc,
)
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_one_fact_per_complete_row_and_one_surrogate_key_per_member(
    spark, folders, kind
):
    facts = deliveries_to_star_schema(spark, folders[kind]).toArrow()
    expected = run_sql(FIRST_DELIVERY_OF_EACH_OFFER_ROW, folders[kind])
    assert_same_table(facts.select(expected.column_names), expected)
    for dimension in DIMENSIONS:
        members = {
            (row[dimension.key], tuple(map(row.get, dimension.attributes)))
            for row in facts.to_pylist()
        }
        assert (
            len(members)
            == len(dict(members))
            == len({attributes for _, attributes in members})
        )


def test_retry_and_rerun_preserve_surrogate_keys_without_duplicating_facts(
    spark, warehouse
):
    offers_df = offers(
        spark,
        make_offer(),
        make_offer(delivered_on=MARCH),
        make_offer(delivered_on=MARCH, hotel_name="Alba Nova"),
    )
    interrupted_star = StarSchema(warehouse)
    with patch.object(
        interrupted_star.facts, "append", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        interrupted_star.add_deliveries(offers_df)
    [(alba_key,)] = collect_sorted_rows(
        interrupted_star.dimensions[DIMENSIONS[0]].read(), "hotel_key"
    )

    star = StarSchema(warehouse)
    for _ in range(2):
        star.add_deliveries(offers_df)
    first, second = collect_sorted_rows(
        star.read(), "hotel_name", "delivered_on", "hotel_key", "room_key"
    )
    assert first[:3] == ("Alba", FEBRUARY, alba_key) and second[:2] == (
        "Alba Nova",
        MARCH,
    )
    assert second[2] != alba_key and second[3] == first[3]


def test_load_does_not_scan_newly_appended_facts(spark, warehouse):
    star = StarSchema(warehouse)
    star.add_deliveries(offers(spark, make_offer()))
    existing_files = set(star.facts.read().inputFiles())
    original_append = star.facts.append
    scanned_files = []

    def spy_append(df):
        scanned_files.append({path for path in df.inputFiles() if FACTS.name in path})
        return original_append(df)

    with patch.object(star.facts, "append", spy_append):
        star.add_deliveries(
            offers(
                spark,
                *(
                    make_offer(delivered_on=day, uniq_id=str(day))
                    for day in (MARCH, APRIL)
                )
            )
        )
    assert existing_files and scanned_files == [existing_files, existing_files]


def test_deduplicates_facts_given_existing_duplicate_late_and_incomplete_rows(
    spark, warehouse
):
    star = StarSchema(warehouse)
    late_offer = make_offer(
        uniq_id="late", crawled_date=utc(1969, 12, 31, 23), room_type_price=float("nan")
    )
    star.add_deliveries(offers(spark, late_offer, make_offer(room_type_price=0.0)))
    star.add_deliveries(offers(spark))
    star.add_deliveries(offers(spark, make_offer(hotel_id=None)))
    february_offers = [
        make_offer(hotel_id=2),
        make_offer(hotel_id=2),
        make_offer(hotel_id=9, room_type_name=None),
    ]
    march_offers = [
        row | {"delivered_on": MARCH}
        for row in (
            late_offer,
            make_offer(room_type_price=-0.0),
            make_offer(hotel_id=2),
        )
    ]
    star.add_deliveries(
        offers(
            spark,
            *february_offers,
            *march_offers,
            make_offer(delivered_on=APRIL, hotel_id=3, hotel_name="")
        )
    )
    assert collect_sorted_rows(star.read(), "hotel_id", "uniq_id", "delivered_on") == [
        (1, "late", FEBRUARY),
        (1, "visit", FEBRUARY),
        (2, "visit", FEBRUARY),
        (3, "visit", APRIL),
    ]
    first, second, third = collect_sorted_rows(
        star.dimensions[DIMENSIONS[0]].read(), "hotel_id", "hotel_key"
    )
    assert first[1] < second[1] < third[1]
