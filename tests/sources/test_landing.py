"""The broken files here are made up for the tests."""

import json
from unittest.mock import patch

import pytest

from lodgelake.offers import parse_offers
from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.nested import unnest
from lodgelake.reports.deliveries import audit_files
from lodgelake.sources.documents import DOCUMENT_SCHEMA, explode_pages, read_documents
from lodgelake.sources.landing import read_landing, read_latest_file
from lodgelake.sources.storage import Storage
from tests.builders import write_landing_file, page, room, collect_sorted_rows, utc
from tests.odd_data import document


def newest(spark, folder):
    if latest_file := read_latest_file(spark, str(folder)):
        path, file_df = latest_file
        assert collect_sorted_rows(file_df, "file_path", "file_text") == [
            (path, (folder / path).read_text())
        ]
        return path
    return None


def test_read_landing_returns_path_modification_time_and_text(spark, tmp_path):
    folder = tmp_path / "in box+1"
    write_landing_file(folder, "a b+%é.json", "größe", minute=1)
    write_landing_file(folder, "old/no thing.json", "", minute=2)
    assert collect_sorted_rows(read_landing(spark, str(folder))) == [
        ("a b+%é.json", utc(2019, 6, 1, 0, 1), "größe"),
        ("old/no thing.json", utc(2019, 6, 1, 0, 2), ""),
    ]


def test_latest_file_is_newest_top_level_json_with_ties_broken_by_greatest_name(
    spark, tmp_path
):
    modified_minutes = {
        "z.json": 0,
        "B.json": 1,
        "a.json": 1,
        "late.JSON": 2,
        "late.json.tmp": 2,
        "archive/late.json": 2,
    }
    for name, minute in modified_minutes.items():
        write_landing_file(tmp_path, name, "{}", minute)
    assert newest(spark, tmp_path) == "a.json"


def test_latest_file_can_be_empty(spark, tmp_path):
    write_landing_file(tmp_path, "full.json", document(page()))
    write_landing_file(tmp_path, "empty.json", "", minute=1)
    assert newest(spark, tmp_path) == "empty.json"


def test_latest_file_hidden_from_spark_raises_instead_of_falling_back(spark, tmp_path):
    write_landing_file(tmp_path, "old.json", "{}")
    write_landing_file(tmp_path, "_new.json", "{}", minute=1)
    with pytest.raises(DataQualityError, match="_new.json"):
        newest(spark, tmp_path)


def test_file_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    write_landing_file(tmp_path, "a1.json", "[]")
    write_landing_file(tmp_path, "a[1].json", "{}", minute=1)
    assert newest(spark, tmp_path) == "a[1].json"


def test_loads_do_not_list_archive_folder(spark, tmp_path):
    write_landing_file(tmp_path, "top.json", "{}")
    for index in range(2000):
        write_landing_file(tmp_path, f"archive/{index}.json", "{}", minute=1)
    with patch.object(
        Storage, "files", autospec=True, side_effect=Storage.files
    ) as listing_spy:
        assert newest(spark, tmp_path) == "top.json"
        assert (
            len(read_landing(spark, str(tmp_path), only_loadable=True).inputFiles())
            == 1
        )
    assert not any(
        call.args[1].endswith("/archive") for call in listing_spy.call_args_list
    )


@pytest.mark.parametrize("quote", ["", '"'], ids=["bare", "quoted"])
def test_quoted_and_unquoted_numbers_parse_identically(spark, tmp_path, quote):
    text = document(
        page(
            hotel_id="<1e3>",
            uniq_id="<12345678.0>",
            room_type=[room("<1E2>", room_type_name="<12.50>")],
        )
    )
    write_landing_file(
        tmp_path, "a.json", text.replace('"<', quote).replace('>"', quote)
    )
    offers_df = parse_offers(explode_pages(read_landing(spark, str(tmp_path))))
    parsed_rows = collect_sorted_rows(
        offers_df, "hotel_id", "uniq_id", "room_type_name", "room_type_price"
    )
    assert parsed_rows == [(None, "12345678.0", "12.50", 100.0)]


def test_latest_file_is_none_for_empty_folder(spark, tmp_path):
    assert newest(spark, tmp_path) is None


def test_audit_assigns_status_to_every_file(spark, tmp_path):
    valid_json = document(page(room_type=[room(), None]), page(room_type=None))
    texts = {
        "a_sound.json": valid_json,
        "b_copy.json": valid_json,
        "c_marked.json": "\N{BYTE ORDER MARK}" + valid_json,
        "d_cut.json": valid_json[:-9],
        "e_twice.json": valid_json + valid_json,
        "f_object.json": json.dumps({"root": {"page": page()}}),
        "g_bare.json": document(),
        "h_notes.txt": valid_json,
    }
    for name, text in texts.items():
        write_landing_file(tmp_path, name, text)
    assert collect_sorted_rows(audit_files(read_landing(spark, str(tmp_path)))) == [
        ("a_sound.json", "ok", 2, 2, False, None),
        ("b_copy.json", "ok", 2, 2, False, "a_sound.json"),
        ("c_marked.json", "ok", 2, 2, False, None),
        ("d_cut.json", "unreadable", None, None, False, None),
        ("e_twice.json", "unreadable", None, None, False, None),
        ("f_object.json", "wrong_shape", None, None, False, None),
        ("g_bare.json", "no_rooms", 0, 0, True, None),
        ("h_notes.txt", "ignored", None, None, False, None),
    ]


def test_type_mismatch_does_not_affect_other_pages(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "a.json",
        document(page(hotel_id=7), {"pageurl": "gone", "record": "withdrawn"}, page()),
    )
    pages_df = explode_pages(read_landing(spark, str(tmp_path)))
    assert collect_sorted_rows(pages_df, "problem", "record.hotel_id") == [
        (None, None),
        (None, "1"),
        (None, "7"),
    ]


@pytest.mark.parametrize(
    ("schema", "columns"),
    [(DOCUMENT_SCHEMA, 16), (None, 17)],
    ids=["declared", "inferred"],
)
def test_documents_flatten_to_rooms_and_only_inferred_schema_includes_new_field(
    spark, tmp_path, schema, columns
):
    write_landing_file(
        tmp_path,
        "a.json",
        document(page(room_type=[room("80"), room("90", smoking=True)]), page()),
    )
    documents_df = read_documents(spark, str(tmp_path / "a.json"), schema)
    rooms_df = unnest(documents_df, "root", "page", "record", "room_type")
    assert len(rooms_df.columns) == columns
    assert collect_sorted_rows(rooms_df, "room_type_price") == [
        ("100",),
        ("80",),
        ("90",),
    ]
