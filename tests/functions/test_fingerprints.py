import math

import pytest
from pyspark.sql.functions import parse_json

from lodgelake.functions.fingerprints import fingerprint
from lodgelake.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_rows

DIFFERENT_ROWS = {
    "a string, b string": [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ],
    "a string": [("x" * 5000,), ("x" * 4999 + "y",), ("X" * 5000,)],
    "a int, b int": [(0, None), (None, 0), (0, 0), (1, 0), (0, 1)],
    "a array<float>": [
        (None,),
        ([],),
        ([None],),
        ([None, None],),
        ([1.0, None],),
        ([None, 1.0],),
        ([1.0],),
    ],
    "a array<int>, b array<int>": [([1], []), ([], [1]), ([1, 2], [3]), ([1], [2, 3])],
    "a struct<x: int, y: int>": [
        (None,),
        ({"x": None, "y": None},),
        ({"x": 1, "y": None},),
        ({"x": None, "y": 1},),
    ],
    "a map<string, int>": [
        (None,),
        ({},),
        ({"k": None},),
        ({"k": 1, "l": 2},),
        ({"k": 2, "l": 1},),
    ],
}
EQUAL_ROWS = {
    "a float, b double, c string": [(0.0, math.nan, None), (-0.0, -math.nan, None)],
    "a array<float>": [([0.0, math.nan],), ([-0.0, math.nan],)],
    "a map<string, int>": [({"k": 1, "l": 2},), ({"l": 2, "k": 1},)],
}


def collect_fingerprints(df):
    hash_columns = fingerprint(df.schema)
    return set(collect_sorted_rows(df.withColumns(hash_columns), *hash_columns))


@pytest.mark.parametrize("schema", DIFFERENT_ROWS)
def test_distinct_rows_differ_in_both_hash_columns(spark, schema):
    rows = DIFFERENT_ROWS[schema]
    hashes = {
        value
        for hash_pair in collect_fingerprints(
            create_local_dataframe(spark, rows, schema)
        )
        for value in hash_pair
    }
    assert len(hashes) == 2 * len(rows)


@pytest.mark.parametrize("schema", EQUAL_ROWS)
def test_equal_rows_share_a_fingerprint(spark, schema):
    assert (
        len(
            collect_fingerprints(
                create_local_dataframe(spark, EQUAL_ROWS[schema], schema)
            )
        )
        == 1
    )


def test_variants_are_compared_by_content(spark):
    json_df = create_local_dataframe(
        spark, [('{"a": 1, "b": 2}',), ('{"b":2,"a":1}',), ('{"a": 2}',)], "text string"
    )
    assert (
        len(collect_fingerprints(json_df.select(parse_json("text").alias("value"))))
        == 2
    )
