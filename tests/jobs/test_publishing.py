from datetime import date

import pytest

from lodgelake.jobs.publishing import HELD_OFFERS, publish_deliveries
from lodgelake.jobs.silver import SILVER_TABLE
from lodgelake.schemas import DELIVERY
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    with_task_failure,
    make_offer,
    offers,
    collect_sorted_rows,
)

JANUARY, MAY = date(2019, 1, 1), date(2019, 5, 1)


def test_holds_invalid_deliveries_and_keeps_last_valid_snapshot(spark, warehouse):
    valid_offers = [
        make_offer(delivered_on=MARCH, hotel_id=hotel_id, price_rank=None)
        for hotel_id in (1, 1, 2)
    ]
    offers_df = offers(
        spark,
        make_offer(hotel_id=None),
        *valid_offers,
        make_offer(delivered_on=APRIL, room_type_price=None, ota=None)
    )
    expected = [
        (FEBRUARY, "no_rows", 1, 0, "", None, 0, 0),
        (MARCH, "published", 3, 2, "", MARCH, 2, 2),
        (APRIL, "columns_lost", 1, 1, "ota,room_type_price", MARCH, 2, 2),
    ]
    assert (
        collect_sorted_rows(publish_deliveries(offers_df, warehouse).read()) == expected
    )
    held_df = warehouse.audit.partitioned_table(HELD_OFFERS, DELIVERY).read()
    assert collect_sorted_rows(held_df, DELIVERY, "reason") == [
        (FEBRUARY, "no_rows"),
        (APRIL, "columns_lost"),
    ]

    with pytest.raises(Exception, match="made up"):
        publish_deliveries(
            with_task_failure(offers(spark, make_offer(delivered_on=MAY))), warehouse
        )
    with_late_delivery_df = offers_df.union(
        offers(spark, make_offer(delivered_on=JANUARY, hotel_id=9))
    )
    assert (
        collect_sorted_rows(
            publish_deliveries(with_late_delivery_df, warehouse).read()
        )[1:]
        == expected
    )
    assert collect_sorted_rows(
        warehouse.silver.table(SILVER_TABLE).read(), "hotel_id"
    ) == [(1,), (2,)]
