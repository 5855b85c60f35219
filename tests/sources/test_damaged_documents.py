"""Fuzz tests that check parsing of randomly corrupted synthetic landing files against Python's JSON parser."""

import json
import random
import re

import pytest

from lodgelake.offers import parse_offers
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.reports.deliveries import audit_files
from lodgelake.sources.documents import explode_pages
from tests.builders import page, room, collect_sorted_rows, utc

FUZZ_VALUES = [
    None,
    True,
    0,
    -3.5,
    10**18,
    10**45,
    "",
    " 8 ",
    "é\N{HOTEL}\0",
    [],
    [None],
    [[]],
    {},
    {"page": []},
]
FUZZ_TOKENS = [
    '"',
    "\\",
    ",",
    "]",
    "}",
    "{",
    "\n",
    "\t",
    "\0",
    "0",
    "-",
    ".",
    "'",
    "/**/",
    "NaN",
    "\\u12",
]


def generate_corrupt_document(rng):
    wrapper = {
        "whole": {
            "root": {"page": [page(room_type=[room(), room()]), page(hotel_id=7)]}
        }
    }
    for _ in range(rng.randrange(4)):
        parent, key = wrapper, "whole"
        while (
            isinstance(parent[key], dict | list) and parent[key] and rng.random() < 0.9
        ):
            parent = parent[key]
            keys = range(len(parent)) if isinstance(parent, list) else list(parent)
            key = rng.choice(
                [key for key in keys if key in ("hotel_id", "room_type")] or keys
            )
        parent[key] = json.loads(json.dumps(rng.choice(FUZZ_VALUES)))
    text = json.dumps(
        wrapper["whole"], indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.4:
        offset = rng.choice(
            [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
        )
        text = (
            text[:offset] + rng.choice(FUZZ_TOKENS) + text[offset + rng.randrange(2) :]
        )
    return text


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_integer(value):
    match = (
        re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", value, re.ASCII)
        if isinstance(value, str)
        else None
    )
    return int(match[1]) if match and abs(int(match[1])) < 2**63 else None


def parse_with_python(text):
    """Return the expected file status and a (hotel ID, occupancy) tuple for each room."""
    try:
        page_entries = get_nested_value(
            json.loads(text, parse_int=str, parse_float=str, parse_constant=int),
            "root",
            "page",
        )
    except ValueError:
        return "unreadable", []
    if not isinstance(page_entries, list):
        return "wrong_shape", []
    rooms = [
        (
            parse_integer(get_nested_value(page_entry, "record", "hotel_id")),
            parse_integer(get_nested_value(room_entry, "room_type_occupancy")),
        )
        for page_entry in page_entries
        if isinstance(get_nested_value(page_entry, "record", "room_type"), list)
        for room_entry in page_entry["record"]["room_type"]
    ]
    return "ok" if rooms else "no_rooms", rooms


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return {f"{index:04}.json": generate_corrupt_document(rng) for index in range(2000)}


@pytest.fixture(scope="module")
def files(spark, texts):
    rows = [(name, utc(2019, 6, 1), text) for name, text in texts.items()]
    return create_local_dataframe(
        spark, rows, "file_path string, modified_at timestamp, file_text string"
    ).repartition(4)


def test_file_statuses_match_python_parser(files, texts):
    status_by_file = dict(
        collect_sorted_rows(audit_files(files), "file_path", "status")
    )
    assert len(set(status_by_file.values())) == 4
    assert [
        (status_by_file[name], text)
        for name, text in texts.items()
        if status_by_file[name] != parse_with_python(text)[0]
    ] == []


def test_parsed_rooms_match_python_parser(files, texts):
    rooms_by_file = {name: [] for name in texts}
    for name, *values in collect_sorted_rows(
        parse_offers(explode_pages(files)),
        "file_path",
        "hotel_id",
        "room_type_occupancy",
    ):
        rooms_by_file[name].append(tuple(values))
    for name, text in texts.items():
        assert sorted(rooms_by_file[name], key=repr) == sorted(
            parse_with_python(text)[1], key=repr
        ), text
