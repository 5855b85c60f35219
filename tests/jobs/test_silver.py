"""The broken files here are made up for the tests."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.types import ArrayType, StructType

from lodgelake.jobs import silver
from lodgelake.offers import OFFER_RULES
from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.cleaning import CleaningRules
from lodgelake.operators.frames import align_to_schema
from lodgelake.plans.ingest_sql import BACKFILL_FOLDER_TO_SILVER, LATEST_FILE_TO_SILVER
from lodgelake.schemas import OFFERS, SILVER
from lodgelake.sources.documents import DocumentLayout
from lodgelake.sources.tables import TableSpec
from tests.builders import (
    FEBRUARY,
    MARCH,
    write_landing_file,
    make_offer,
    offers,
    page,
    room,
    collect_sorted_rows,
    utc,
)
from tests.compare import assert_same_table, run_sql, fetch_sql_rows
from tests.counters import rows_scanned
from tests.odd_data import document

INVALID_FILES = {
    "empty": "",
    "cut_off": document(page(), page())[:-30],
    "one_object": json.dumps({"root": {"page": page()}}),
    "sold_out": document(page(room_type=[])),
}


@pytest.fixture
def snapshot(spark, warehouse):
    """Return the silver table seeded with one row to simulate an earlier run."""
    table = warehouse.silver.table(silver.SILVER_TABLE)
    table.append(offers(spark, make_offer(hotel_id=99)))
    return table


def test_latest_file_overwrites_snapshot(warehouse, snapshot, tmp_path):
    rooms = [room("80"), room(80), room("90.5", room_type_occupancy="3")]
    write_landing_file(tmp_path, "older.json", document(page(hotel_id="5")))
    write_landing_file(
        tmp_path,
        "newer.json",
        document(page(hotel_id=7, price_rank=None, room_type=rooms)),
        minute=1,
    )
    report = silver.load_newest_file(str(tmp_path), warehouse)
    assert (report.counts.rows, report.dropped_columns, report.clean_rows) == (
        3,
        ["price_rank"],
        2,
    )
    assert snapshot.schema.names == [
        *SILVER.names,
        "review_count",
        "rating_count",
        "default_rank",
    ]
    assert collect_sorted_rows(
        snapshot.read(),
        "hotel_id",
        "crawled_date",
        "room_type_occupancy",
        "room_type_price",
    ) == [
        (7, utc(2019, 1, 10, 12), 2, 80.0),
        (7, utc(2019, 1, 10, 12), 3, 90.5),
    ]


@pytest.mark.parametrize("kind", INVALID_FILES)
def test_invalid_latest_file_is_logged_without_fallback_to_older_file(
    warehouse, snapshot, tmp_path, caplog, kind
):
    write_landing_file(tmp_path, "older.json", document(page()))
    write_landing_file(tmp_path, "newer.json", INVALID_FILES[kind], minute=1)
    assert silver.load_newest_file(str(tmp_path), warehouse) is None
    assert "newer.json: Corrupted input" in caplog.text
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(99,)]


def test_new_room_field_is_logged_and_fails_only_in_strict_mode(
    warehouse, snapshot, tmp_path, caplog
):
    write_landing_file(
        tmp_path, "a.json", document(page(room_type=[room(smoking=False)]))
    )
    with pytest.raises(DataQualityError, match="17 columns, 16 expected"):
        silver.load_newest_file(
            str(tmp_path), warehouse, replace(OFFER_RULES, strict=True)
        )
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(99,)]

    silver.load_newest_file(str(tmp_path), warehouse)
    assert "Exceeded number of valid columns" in caplog.text
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(1,)]


@pytest.mark.parametrize(
    "stray", [7, "text", [page()], {"record": 7}, page(room_type=[7])]
)
def test_file_with_one_malformed_page_still_loads(
    warehouse, snapshot, tmp_path, caplog, stray
):
    write_landing_file(tmp_path, "a.json", document(stray, *[page(hotel_id="2")] * 10))
    silver.load_newest_file(str(tmp_path), warehouse)
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(2,)]
    assert "number of valid columns" not in caplog.text


def test_backfill_reads_all_files_and_records_unreadable_ones(
    warehouse, snapshot, tmp_path
):
    for kind, text in INVALID_FILES.items():
        write_landing_file(tmp_path, f"{kind}.json", text)
    write_landing_file(
        tmp_path, "a.json", document(page(hotel_id="2"), page(hotel_id="3"))
    )
    write_landing_file(tmp_path, "b.json", document(page(hotel_id="3")))
    write_landing_file(tmp_path, "archive/c.json", document(page(hotel_id="4")))
    silver.backfill(str(tmp_path), warehouse)
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(2,), (3,)]
    assert collect_sorted_rows(
        warehouse.audit.table(silver.UNREADABLE_FILES).read(), "file_path", "problem"
    ) == [
        ("cut_off.json", "unreadable"),
        ("empty.json", "unreadable"),
        ("one_object.json", "wrong_shape"),
    ]


def test_backfill_scans_files_and_pages_once(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path, "a.json", document(*[page(room_type=[room("80"), room("90")])] * 3)
    )
    with rows_scanned(spark) as scan_counts:
        silver.backfill(str(tmp_path), warehouse)
    assert scan_counts == [1, 3]


def test_backfill_counts_null_unparseable_and_duplicate_values_per_row(
    warehouse, tmp_path
):
    shop_schema = StructType.fromDDL(
        "id bigint, opened date, sales array<struct<amount: double>>"
    )
    shops = [
        {
            "id": "1",
            "opened": "soon",
            "sales": [{"amount": "2.5"}, {"amount": 2.5}, {"amount": "1,200"}, None],
        },
        {
            "id": "1",
            "opened": "2019-01-05",
            "sales": [{"amount": "2.50"}, {"amount": "3"}],
        },
        {"sales": [{"amount": "4"}]},
        {"id": "2", "sales": []},
        {"id": "3"},
        None,
    ]
    write_landing_file(tmp_path, "a.json", json.dumps({"shops": shops}))
    layout = DocumentLayout(("shops",), shop_schema, ("sales",))
    target = TableSpec("sales", StructType([shop_schema["id"]]))
    report = silver.backfill(
        str(tmp_path), warehouse, CleaningRules(threshold=50), layout, target
    )
    assert (report.counts.rows, report.counts.nulls) == (
        7,
        {"id": 1, "opened": 5, "amount": 2},
    )
    assert (report.dropped_columns, report.complete_rows, report.clean_rows) == (
        ["opened"],
        4,
        2,
    )
    assert collect_sorted_rows(warehouse.silver.table(target).read()) == [
        (1, 2.5),
        (1, 3.0),
    ]


def test_backfill_of_empty_folder_keeps_silver_and_clears_unreadable_files_table(
    warehouse, snapshot, tmp_path
):
    write_landing_file(tmp_path, "earlier/a.json", INVALID_FILES["cut_off"])
    for folder, expected_unreadable in [
        (tmp_path / "earlier", [("a.json",)]),
        (tmp_path, []),
    ]:
        assert silver.backfill(str(folder), warehouse) is None
        assert (
            collect_sorted_rows(
                warehouse.audit.table(silver.UNREADABLE_FILES).read(), "file_path"
            )
            == expected_unreadable
        )
    assert collect_sorted_rows(snapshot.read(), "hotel_id") == [(99,)]


def test_load_json_files_cleans_other_datasets(warehouse, tmp_path):
    sale = {"day": "2019-01-05", "amount": "2.5", "coupon": None}
    write_landing_file(
        tmp_path,
        "shop.json",
        json.dumps({"shop": {"city": "Oslo", "sales": [sale, sale]}}, indent=1),
    )
    column_types = StructType().add("day", "date").add("amount", "float")
    table = silver.load_json_files(
        str(tmp_path),
        ["shop", "sales"],
        column_types,
        warehouse,
        "sales",
        CleaningRules(),
    )
    assert table.schema.names == ["city", "amount", "day"]
    assert collect_sorted_rows(table.read()) == [("Oslo", 2.5, date(2019, 1, 5))]


def test_backfill_supports_custom_document_layout(warehouse, tmp_path):
    sale_schema = StructType().add("day", "date")
    shop_schema = (
        StructType().add("opened", "timestamp").add("sales", ArrayType(sale_schema))
    )
    layout = DocumentLayout(
        ("shops",),
        shop_schema,
        ("sales",),
        {"day": "dd/MM/yyyy", "opened": "yyyy-MM-dd'T'HH:mm:ssXXX"},
    )
    shops = [{"opened": "1995-03-07T02:00:00+02:00", "sales": [{"day": "07/03/1995"}]}]
    write_landing_file(tmp_path, "a.json", json.dumps({"shops": shops}))
    silver.backfill(
        str(tmp_path),
        warehouse,
        CleaningRules(),
        layout,
        TableSpec("sales", sale_schema),
    )
    assert collect_sorted_rows(
        warehouse.silver.table(TableSpec("sales", sale_schema)).read()
    ) == [(date(1995, 3, 7), utc(1995, 3, 7))]


def test_schema_evolution_adds_room_field_only_if_populated_in_its_file(
    warehouse, tmp_path
):
    write_landing_file(
        tmp_path,
        "a.json",
        document(page(room_type=[room(smoking=False, **{"bed.size": "king"})] * 2)),
    )
    write_landing_file(
        tmp_path, "b.json", document(page(room_type=[room("80", rare="x"), room("80")]))
    )
    write_landing_file(tmp_path, "c.json", document(page()))
    table = silver.load_with_schema_evolution(str(tmp_path), warehouse)
    assert (
        table.schema.names[-2:] == ["bed.size", "smoking"]
        and "rare" not in table.schema.names
    )
    assert collect_sorted_rows(
        table.read(), "file_path", "room_type_price", "`bed.size`", "smoking"
    ) == [
        ("a.json", 100.0, "king", "false"),
        ("b.json", 80.0, None, None),
        ("c.json", 100.0, None, None),
    ]
    schema_drift_df = warehouse.audit.table(silver.UNUSUAL_FILES).read()
    assert collect_sorted_rows(schema_drift_df, "file_path", "column_count") == [
        ("a.json", 18),
        ("b.json", 17),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (silver.load_newest_file, LATEST_FILE_TO_SILVER),
        (silver.backfill, BACKFILL_FOLDER_TO_SILVER),
    ],
    ids=["newest", "backfill"],
)
def test_folder_load_matches_reference_sql_on_landing_files_table(
    warehouse, folders, tmp_path, job, sql
):
    for name, modified_at, text in fetch_sql_rows(
        "FROM landing_files", folders["awkward"]
    ):
        write_landing_file(
            tmp_path, name, text, (modified_at - utc(2019, 6, 1)).total_seconds() / 60
        )
    job(str(tmp_path), warehouse)
    silver_df = align_to_schema(
        warehouse.silver.table(silver.SILVER_TABLE).read(), OFFERS
    )
    assert_same_table(silver_df.toArrow(), run_sql(sql, folders["awkward"]))


def test_reloading_delivery_overwrites_only_its_partition(spark, warehouse):
    history = silver.get_history_table(warehouse)
    silver.load_history(
        offers(
            spark, make_offer(price_rank=None), make_offer(delivered_on=MARCH, ota=None)
        ),
        history,
    )
    february_partition = history.partitions()[FEBRUARY]

    assert silver.load_history(
        offers(spark, make_offer(delivered_on=MARCH, hotel_id=2)), history
    ) == [MARCH]
    assert collect_sorted_rows(history.read(), "delivered_on", "hotel_id") == [
        (FEBRUARY, 1),
        (MARCH, 2),
    ]
    assert history.partitions()[FEBRUARY] == february_partition
    assert silver.get_dropped_columns_by_delivery(history) == {
        FEBRUARY: ["price_rank"],
        MARCH: [],
    }
