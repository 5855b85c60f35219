from datetime import date
from itertools import islice

import pytest

from lodgelake.jobs import gold
from lodgelake.reports.gold import (
    DEMAND_REPORT,
    GOLD_REPORTS,
    REVENUE_REPORT,
    ROOMS_REPORT,
)
from tests.builders import (
    with_task_failure,
    create_df,
    make_offer,
    offers,
    collect_sorted_rows,
)

ALBA = {"hotel_id": 1, "hotel_name": "Alba"}


def create_report_table(warehouse, report, *records):
    table = gold.get_gold_table(warehouse, report)
    table.append(create_df(warehouse.spark, report.schema, records))
    return table


def test_revenue_load_keeps_existing_rows_and_inserts_name_variants(spark, warehouse):
    table = create_report_table(warehouse, REVENUE_REPORT, ALBA | {"revenue": 5})
    silver = offers(
        spark,
        make_offer(),
        make_offer(hotel_name="ALBA"),
        make_offer(hotel_id=2),
        make_offer(hotel_id=2),
    )
    assert [
        gold.load_report(silver, REVENUE_REPORT, table).stored for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(table.read()) == [
        (1, "ALBA", 100),
        (1, "Alba", 5),
        (2, "Alba", 200),
    ]


def test_rooms_load_inserts_only_new_hotel_ids(spark, warehouse):
    table = create_report_table(warehouse, ROOMS_REPORT, ALBA)
    write_result = gold.load_report(
        offers(spark, make_offer(hotel_name="Renamed"), make_offer(hotel_id=2)),
        ROOMS_REPORT,
        table,
    )
    assert collect_sorted_rows(table.read_written(write_result)) == [
        (2, "Alba", "Room only", "Non-refundable", "Twin", 100, 2, 1, 10)
    ]


def test_load_rejects_rows_with_null_hotel_key(spark, warehouse):
    table = create_report_table(warehouse, REVENUE_REPORT)
    write_result = gold.load_report(
        offers(spark, make_offer(hotel_id=None), make_offer(hotel_name=None)),
        REVENUE_REPORT,
        table,
    )
    assert (write_result.stored, write_result.refused) == (0, 2)


def test_demand_for_new_month_uses_previous_month_even_if_already_loaded(
    spark, warehouse
):
    table = create_report_table(
        warehouse, DEMAND_REPORT, ALBA | {"month": 1}, ALBA | {"month": None}
    )
    silver = offers(
        spark,
        make_offer(checkin_date=None),
        *[make_offer()] * 3,
        make_offer(checkin_date=date(2019, 3, 1))
    )
    write_result = gold.insert_if_absent(
        DEMAND_REPORT.of(silver), table, DEMAND_REPORT.grain
    )
    assert collect_sorted_rows(
        table.read_written(write_result), "month", "bookings", "demand"
    ) == [(3, 1, -2)]


@pytest.mark.parametrize("finished", [1, 2, 3])
def test_restart_loads_only_remaining_reports(spark, warehouse, finished):
    silver = offers(spark, make_offer(), make_offer(hotel_id=2))
    assert (
        len(
            list(
                islice(
                    gold.iter_gold_loads(silver, gold.get_gold_tables(warehouse)),
                    finished,
                )
            )
        )
        == finished
    )

    tables = gold.get_gold_tables(warehouse)
    write_results = gold.load_all(silver, tables, attempt=2)
    assert [result.stored for result in write_results.values()] == [0] * finished + [
        2
    ] * (3 - finished)
    for report in GOLD_REPORTS:
        assert collect_sorted_rows(tables[report.name].read()) == collect_sorted_rows(
            report.of(silver)
        )


def test_refresh_removes_stale_rooms_and_preserves_other_hotels(spark, warehouse):
    other_hotel_room = {"hotel_id": 2, "hotel_name": "Bruma", "room_name": "Loft"}
    table = create_report_table(
        warehouse,
        ROOMS_REPORT,
        ALBA | {"room_name": "Withdrawn"},
        other_hotel_room,
        other_hotel_room,
    )
    for _ in range(2):
        gold.refresh_hotels(offers(spark, make_offer()), ROOMS_REPORT, table)
        assert collect_sorted_rows(table.read(), "hotel_id", "room_name") == [
            (1, "Twin"),
            (2, "Loft"),
            (2, "Loft"),
        ]


def test_merge_reports_changes_and_keeps_one_row_per_key(spark, warehouse):
    existing_rows = [
        ALBA | {"hotel_id": hotel_id, "revenue": revenue}
        for hotel_id, revenue in [(1, 5), (1, 7), (2, 100), (3, 9)]
    ]
    table = create_report_table(warehouse, REVENUE_REPORT, *existing_rows)
    silver = offers(spark, make_offer(), make_offer(hotel_id=2), make_offer(hotel_id=4))
    assert collect_sorted_rows(
        gold.merge_revenue(silver, table).drop("hotel_name")
    ) == [
        (1, 7, 100, "updated"),
        (2, 100, 100, "unchanged"),
        (3, 9, 9, "kept"),
        (4, None, 100, "inserted"),
    ]
    assert set(collect_sorted_rows(gold.merge_revenue(silver, table), "action")) == {
        ("unchanged",),
        ("kept",),
    }
    with pytest.raises(Exception, match="made up"):
        gold.merge_revenue(with_task_failure(silver), table)
    assert collect_sorted_rows(table.read(), "hotel_id", "revenue") == [
        (1, 100),
        (2, 100),
        (3, 9),
        (4, 100),
    ]
