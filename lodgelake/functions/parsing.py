"""Parse numbers, dates and timestamps from crawled text. Unparseable values become null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DataType

# Formats the crawler uses for check-in dates and crawl timestamps.
DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss Z"

_INTEGER_REGEX = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_FLOAT_REGEX = (
    r"\A\s*([+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN)\s*\z"
)

# Regex for each fixed-width field of a datetime pattern.
_DATETIME_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "Z": r"[+-]\d{4}",
}


def parse_whole(text: Column, to: DataType | str = "bigint") -> Column:
    """Parse a signed integer, trimming whitespace and truncating decimals. Returns null for '1e3' or on overflow."""
    return regexp_extract(text, _INTEGER_REGEX, 1).try_cast(to)


def parse_real(text: Column, to: DataType | str = "float") -> Column:
    """Parse a number in decimal or scientific notation, 'NaN' or 'Infinity'. Returns null for '1,200'."""
    return regexp_extract(text, _FLOAT_REGEX, 1).try_cast(to)


def parse_date(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Parse a valid date that exactly matches `pattern`."""
    return try_to_date(_null_if_malformed(text, pattern), pattern)


def parse_instant(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a valid timestamp that exactly matches `pattern`."""
    return try_to_timestamp(_null_if_malformed(text, pattern), lit(pattern))


def _null_if_malformed(text: Column, pattern: str) -> Column:
    """Replace malformed text with null, since Spark's legacy parser policies would accept it or raise an error."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", pattern)
    if (
        any(
            token.isalpha() and token not in _DATETIME_FIELD_REGEXES for token in tokens
        )
        or "'" in tokens
    ):
        return text
    regex = "".join(
        _DATETIME_FIELD_REGEXES.get(token, re.escape(token)) for token in tokens
    )
    return when(text.rlike(rf"\A{regex}\z"), text)
