from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.json_fields import profile_json_fields
from tests.builders import collect_sorted_rows, utc

EARLY, LATE = utc(2019, 1, 1), utc(2019, 2, 1)


def profile_fields(spark, *documents):
    return profile_json_fields(
        create_local_dataframe(spark, documents, "body string, at timestamp"),
        "body",
        "at",
    )


def test_counts_values_by_path_and_type(spark):
    profile_df = profile_fields(
        spark,
        ('{"a": [[1, 2.5], null], "B": {"c": "1"}}', EARLY),
        ('{"a": [true]}', LATE),
    )
    assert collect_sorted_rows(profile_df) == [
        ("B", "object", 1, 1, EARLY, EARLY),
        ("B.c", "string", 1, 1, EARLY, EARLY),
        ("a", "array", 2, 2, EARLY, LATE),
        ("a[]", "array", 1, 1, EARLY, EARLY),
        ("a[]", "boolean", 1, 1, LATE, LATE),
        ("a[]", "null", 1, 1, EARLY, EARLY),
        ("a[][]", "number", 2, 1, EARLY, EARLY),
    ]


def test_ignores_malformed_and_non_object_json(spark):
    # These invalid documents are synthetic test data.
    texts = ['{"a": 1', '[{"a": 1}]', '{"a": NaN}', '{"a": 1} x', "", None]
    assert profile_fields(spark, *((text, EARLY) for text in texts)).count() == 0


def test_profiles_values_nested_beyond_first_pass_depth(spark):
    profile_df = profile_fields(
        spark, ('{"a":' * 13 + "[1, 1, null]" + "}" * 13, EARLY)
    )
    deepest_path = ".".join("a" * 13)
    assert collect_sorted_rows(
        profile_df, "field_path", "json_type", "occurrences", "files"
    )[12:] == [
        (deepest_path, "array", 1, 1),
        (f"{deepest_path}[]", "null", 1, 1),
        (f"{deepest_path}[]", "number", 2, 1),
    ]
