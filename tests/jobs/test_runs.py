from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from lodgelake.jobs import gold, runs
from lodgelake.jobs.silver import write_cleaned_rows
from lodgelake.offers import OFFER_RULES, deliveries, parse_offers
from lodgelake.operators.cleaning import CleaningRun
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD
from lodgelake.sources.datasets import read_table
from lodgelake.sources.tables import SnapshotTable
from lodgelake.sources.warehouse import trial_warehouse
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    write_landing_file,
    page,
    pages,
    room,
    collect_sorted_rows,
)
from tests.odd_data import document


def get_appended_counts(run):
    return {name: result.stored for name, result in run.appended.items()}


def collect_warehouse_rows(warehouse):
    tables = runs.create_tables(warehouse)
    return {
        name: collect_sorted_rows(table.read(), *table.spec.schema.names)
        for name, table in tables.items()
    }


def test_silver_reflects_latest_file_and_gold_keeps_first_values(
    spark, warehouse, tmp_path
):
    write_landing_file(tmp_path, "monday.json", document(page()))
    assert get_appended_counts(runs.run_scheduled(str(tmp_path), warehouse)) == {
        "revenue": 1,
        "demand": 1,
        "rooms": 1,
    }
    assert get_appended_counts(runs.run_scheduled(str(tmp_path), warehouse)) == {
        "revenue": 0,
        "demand": 0,
        "rooms": 0,
    }

    repriced_rooms = [room("250")]
    write_landing_file(
        tmp_path,
        "tuesday.json",
        document(
            page(room_type=repriced_rooms), page(hotel_id="2", room_type=repriced_rooms)
        ),
        1,
    )
    run = runs.run_scheduled(str(tmp_path), warehouse)
    assert collect_sorted_rows(
        spark.table(f"{warehouse.silver.name}.offers"), "room_type_price"
    ) == [(250.0,), (250.0,)]
    assert collect_sorted_rows(spark.table(f"{warehouse.gold.name}.revenue")) == [
        (1, "Alba", 100),
        (2, "Alba", 250),
    ]
    assert set(
        collect_sorted_rows(
            run.findings,
            "layer",
            "table_name",
            "row_count",
            "has_nulls",
            "duplicate_rows",
        )
    ) == {
        ("silver", "offers", 2, False, 0),
        *(("gold", name, 2, False, 0) for name in ("revenue", "demand", "rooms")),
    }


def test_run_continues_when_price_column_is_dropped(warehouse, tmp_path):
    write_landing_file(
        tmp_path, "a.json", document(page(room_type=[room(None), room("80")]))
    )
    run = runs.run_scheduled(str(tmp_path), warehouse)
    assert run.cleaning.dropped_columns == ["room_type_price"]
    columns_with_nulls = collect_sorted_rows(
        run.findings.where("has_nulls"), "column_name"
    )
    assert columns_with_nulls == [("avg_price",), ("revenue",), ("room_type_price",)]


def test_run_without_input_file_writes_nothing(warehouse, tmp_path):
    assert runs.run_scheduled(str(tmp_path), warehouse) is None
    assert not any(collect_warehouse_rows(warehouse).values())


def test_full_refresh_replaces_existing_gold_rows(spark, warehouse):
    runs.run_full_refresh(pages(spark, page(), page(hotel_id="2")), warehouse)
    runs.run_full_refresh(
        pages(spark, page(room_type=[room("7")]), page(MARCH, room_type=[room("7")])),
        warehouse,
    )
    assert collect_warehouse_rows(warehouse)["revenue"] == [(1, "Alba", 7)]


def test_backfill_matches_one_run_per_delivery(spark, warehouse, folders):
    pages_df = read_table(spark, folders["awkward"], "crawl_pages")
    assert runs.backfill_deliveries(pages_df, warehouse) == deliveries(pages_df)
    with trial_warehouse(spark) as incremental_warehouse:
        tables = runs.create_tables(incremental_warehouse)
        for delivery_date in deliveries(pages_df):
            offers_df = parse_offers(
                pages_df.where(col(DELIVERY) == delivery_date).drop(DELIVERY)
            )
            write_cleaned_rows(CleaningRun(offers_df, OFFER_RULES), tables["silver"])
            gold.load_all(tables["silver"].read(), tables)
        assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(
            incremental_warehouse
        )


@pytest.mark.parametrize("stopped_at", ["demand", "finished_deliveries"])
def test_backfill_resumes_after_interruption(spark, warehouse, stopped_at):
    pages_df = pages(
        spark,
        page(FEBRUARY),
        page(APRIL, room_type=[room("7")]),
        page(APRIL, hotel_id="2"),
    )
    original_append = SnapshotTable.append

    def append_or_fail(table, df):
        if table.spec.name == stopped_at:
            raise InterruptedError
        return original_append(table, df)

    with patch.object(SnapshotTable, "append", append_or_fail), pytest.raises(
        InterruptedError
    ):
        runs.backfill_deliveries(pages_df, warehouse)
    assert runs.backfill_deliveries(pages_df, warehouse) == [FEBRUARY, APRIL]
    assert runs.backfill_deliveries(pages_df, warehouse) == []
    for table in gold.get_gold_tables(warehouse, DELIVERY_FIELD).values():
        assert collect_sorted_rows(table.read(), "hotel_id", DELIVERY) == [
            (1, FEBRUARY),
            (2, APRIL),
        ]


def test_late_delivery_adds_hotels_without_reverting_silver(spark, warehouse):
    runs.backfill_deliveries(pages(spark, page(APRIL)), warehouse)
    assert runs.backfill_deliveries(
        pages(spark, page(MARCH, hotel_id="2"), page(APRIL)), warehouse
    ) == [MARCH]
    tables = runs.create_tables(warehouse)
    assert collect_sorted_rows(tables["revenue"].read(), "hotel_id") == [(1,), (2,)]
    assert collect_sorted_rows(tables["silver"].read(), "hotel_id") == [(1,)]
