from pyspark.sql.types import StructType

from lodgelake.functions.json_text import (
    is_valid_json,
    parse_json_strict,
    quote_numbers,
    with_string_leaves,
)
from tests.builders import evaluate_column_function

SCHEMA = StructType().add("k", "long")

# Synthetic test inputs: truncated JSON, trailing content and invalid syntax.
MALFORMED_JSON = [
    "",
    " ",
    '{"k": 1',
    '{"k": 1} x',
    '{"k": 1}{"k": 2}',
    '{"k": 1},{"k": 2}',
    "{'k': 1}",
    '{"k": NaN}',
]
MALFORMED_JSON += [
    '{"k": 1}],"closed":true} garbage',
    '{"k": 1}],"seal":0} garbage',
    '{"k": 01}',
    '{"k": 1.}',
    "{1: 2}",
]


def test_any_single_json_value_is_valid(spark):
    assert all(
        evaluate_column_function(
            spark, is_valid_json, ['{"k": 1}', " [1, 2]\n", "12", '"text"', "null"]
        )
    )


def test_malformed_json_is_rejected_without_partial_parsing(spark):
    assert not any(evaluate_column_function(spark, is_valid_json, MALFORMED_JSON))
    assert evaluate_column_function(
        spark, lambda text: parse_json_strict(text, SCHEMA), MALFORMED_JSON
    ) == [None] * len(MALFORMED_JSON)


def test_unquoted_numbers_preserve_precision(spark):
    def parse_as_string(text):
        return parse_json_strict(quote_numbers(text), with_string_leaves(SCHEMA))["k"]

    documents = ['{"k": 12345678.5}', '{"k": 9007199254740993}', '{"k": "7"}', "{}"]
    assert evaluate_column_function(spark, parse_as_string, documents) == [
        "12345678.5",
        "9007199254740993",
        "7",
        None,
    ]


def test_quote_numbers_preserves_strings_and_does_not_repair_malformed_json(spark):
    repeated_strings = '"\\"1,", ' * 200_000
    documents = ['{"a 1,": [-0.50, 1e3 ], "b\\\\": 2}', f"[{repeated_strings}3]"]
    assert evaluate_column_function(spark, quote_numbers, documents) == [
        '{"a 1,": ["-0.50", "1e3" ], "b\\\\": "2"}',
        f'[{repeated_strings}"3"]',
    ]
    assert not any(
        evaluate_column_function(
            spark, lambda text: is_valid_json(quote_numbers(text)), MALFORMED_JSON
        )
    )
