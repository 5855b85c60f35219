"""The unreadable texts here are made up for the tests."""

import math
from datetime import date
from functools import partial

import pytest

from lodgelake.functions.parsing import (
    parse_date,
    parse_instant,
    parse_real,
    parse_whole,
)
from lodgelake.session import configured
from tests.builders import evaluate_column_function, utc

INTEGER_CASES = {
    "12": 12,
    " 7\t": 7,
    "+4": 4,
    "007": 7,
    "12.5": 12,
    "-3.9": -3,
    "5.": 5,
    str(2**63 - 1): 2**63 - 1,
}
FLOAT_CASES = {
    "8.5": 8.5,
    " 213 ": 213.0,
    "1.5e2": 150.0,
    ".5": 0.5,
    "-Infinity": -math.inf,
}
DATE_CASES = {"2019-01-05": date(2019, 1, 5), "2020-02-29": date(2020, 2, 29)}
TIMESTAMP_CASES = {
    "2019-08-26 06:03:12 +0200": utc(2019, 8, 26, 4, 3, 12),
    "2019-01-01 00:30:00 +0530": utc(2018, 12, 31, 19),
    "2019-01-01 23:00:00 -0500": utc(2019, 1, 2, 4),
}

CASES = {
    "whole": (
        parse_whole,
        INTEGER_CASES,
        ["1e3", "1,200", "12d", "1 2", "٣", str(2**63)],
    ),
    "real": (parse_real, FLOAT_CASES, ["1,200", "€90", "0x10", "1e", "8.5/10"]),
    "date": (
        parse_date,
        DATE_CASES,
        ["2019-1-5", "05/01/2019", "2019-02-30", "2019-01-05 ", "2019-01-05T00"],
    ),
    "instant": (
        parse_instant,
        TIMESTAMP_CASES,
        ["2019-01-05 14:37:56", "2019-01-05T14:37:56Z", "2019-01-05 24:00:00 +0000"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, kind, ansi):
    parse, valid_cases, invalid_inputs = CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", "n/a", None])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, evaluate_column_function(spark, parse, expected)))
            == expected
        )


def test_integer_overflow_returns_null(spark):
    assert evaluate_column_function(
        spark, partial(parse_whole, to="int"), ["2147483647", "2147483648"]
    ) == [2147483647, None]


def test_parse_real_accepts_nan(spark):
    assert math.isnan(*evaluate_column_function(spark, parse_real, ["NaN"]))


@pytest.mark.parametrize(
    ("pattern", "text"), [("dd/MM/yyyy", "05/01/2019"), ("d MMM yyyy", "5 Jan 2019")]
)
def test_parse_date_supports_custom_patterns(spark, pattern, text):
    assert evaluate_column_function(
        spark, partial(parse_date, pattern=pattern), [text, "2019-01-05"]
    ) == [date(2019, 1, 5), None]
