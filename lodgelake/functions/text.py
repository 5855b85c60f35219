"""Text normalisation for hotel and room names."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
)

# Common hotel industry abbreviations.
ABBREVIATIONS = {
    "apt": "apartment",
    "dbl": "double",
    "dlx": "deluxe",
    "rm": "room",
    "sgl": "single",
    "std": "standard",
    "ste": "suite",
    "twn": "twin",
    "w/": "with",
    "w/o": "without",
}

# Words that do not help distinguish room types.
STOP_WORDS = ("a", "an", "and", "room", "the", "with")

_DESCRIPTION_LINE = r"[\r\n][ \t]*[-*\N{BULLET}] [^\r\n]*"
# Numbers and negations that modify the next word.
_QUALIFIER = r"(?<![^ ])(\d+|one|two|three|four|no|non|without) "
_WORD = r"\bw/(?:o\b)?|[\p{L}\p{M}\p{N}]+"

# Translation tables that map accented Latin letters to their base letters and drop combining marks.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if c.islower() and not unicodedata.is_normalized("NFD", c)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def normal_name(name: Column) -> Column:
    """Normalise a name to Unicode NFKC, lowercase it and collapse whitespace, preserving accents and punctuation.

    Spark has no built-in Unicode normalisation, so this uses a Python UDF. Apply it to distinct names.
    """

    @arrow_udf("string")
    def normalise(names: pa.Array) -> pa.Array:
        def normalise_text(text: str) -> str:
            return re.sub(
                r"\s+", " ", unicodedata.normalize("NFKC", text).lower(), flags=re.ASCII
            ).strip(" ")

        return pa.array(
            [text and normalise_text(text) for text in names.to_pylist()], pa.string()
        )

    return normalise(name)


def room_title(name: Column) -> Column:
    """Strip the bulleted description lines and extra whitespace that sites add to room names."""
    return trim(
        regexp_replace(regexp_replace(name, _DESCRIPTION_LINE, ""), r"(?U)\s+", " ")
    )


def room_words(name: Column) -> Column:
    """Tokenize a room title into lowercase words, stripping accents and expanding common abbreviations."""
    normalised_title = translate(
        lower(room_title(name)), _ACCENTED + _COMBINING_MARKS, _UNACCENTED
    )
    abbreviation_map = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    words = regexp_extract_all(coalesce(normalised_title, lit("")), lit(_WORD), 0)
    return transform(words, lambda word: coalesce(abbreviation_map[word], word))


def extract_keywords(words: Column) -> Column:
    """Remove stop words and duplicates, then sort so that word order does not affect matching."""
    return sort_array(array_except(words, lit(list(STOP_WORDS))))


def room_features(words: Column) -> Column:
    """Join each number or negation to the next word ('2_bedroom', 'without_view'), then apply `extract_keywords`."""
    filtered_text = array_join(
        F.filter(words, lambda word: ~word.isin(*STOP_WORDS)), " "
    )
    return extract_keywords(
        split(regexp_replace(filtered_text, _QUALIFIER, "$1_"), " ")
    )
