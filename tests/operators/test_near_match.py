import random
import re
import unicodedata
from itertools import combinations
from os.path import commonprefix

import pytest

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.near_match import within_one_edit
from lodgelake.plans.analytics import similar_hotel_names
from lodgelake.sources.datasets import read_table
from tests.builders import collect_sorted_rows


def brute_force_pairs(records):
    distances = {}
    for (left_id, left_text), (right_id, right_text) in combinations(
        sorted({record for record in records if record[1]}), 2
    ):
        prefix_length = len(commonprefix([left_text, right_text]))
        a = left_text[prefix_length:]
        b = right_text[prefix_length:]
        if left_id != right_id and (a[1:] == b[1:] or a[1:] == b or a == b[1:]):
            distances[left_id, right_id] = min(
                distances.get((left_id, right_id), 1), int(a != b)
            )
    return sorted((*pair, distance) for pair, distance in distances.items())


@pytest.mark.parametrize("tile_size", [2, 256])
def test_finds_all_pairs_within_one_edit(spark, tile_size):
    rng = random.Random(5)
    records = [
        (rng.randrange(90), "".join(rng.choices("ab\N{HOTEL}", k=rng.randrange(6))))
        for _ in range(120)
    ]
    records += [(record_id, "one name for many") for record_id in range(80, 120)]
    long_name = "x" * 400
    records += [
        (200, long_name),
        (201, long_name + "y"),
        (202, "y" + long_name[1:]),
        (203, long_name[:200] + "yy" + long_name[202:]),
    ]
    records += [(204, None), (205, None)]
    pairs_df = within_one_edit(
        create_local_dataframe(spark, records, "id bigint, name string"),
        "id",
        "name",
        tile_size,
    )
    assert collect_sorted_rows(pairs_df) == brute_force_pairs(records)


@pytest.mark.parametrize("kind", ["medium", "awkward", "empty"])
def test_similar_hotel_names_matches_brute_force(spark, folders, kind):
    def normalize_name(name):
        return re.sub(
            r"[ \t\n\v\f\r]+", " ", unicodedata.normalize("NFKC", name).lower()
        ).strip(" ")

    hotels = set(
        collect_sorted_rows(
            read_table(spark, folders[kind], "silver_offers"), "hotel_id", "hotel_name"
        )
    )
    expected = brute_force_pairs(
        (hotel_id, normalize_name(name)) for hotel_id, name in hotels
    )
    assert collect_sorted_rows(similar_hotel_names(spark, folders[kind])) == expected
