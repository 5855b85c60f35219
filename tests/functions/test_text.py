from lodgelake.functions.text import (
    normal_name,
    room_title,
    room_words,
    extract_keywords,
)
from tests.builders import evaluate_column_function


def test_normalizes_case_whitespace_and_unicode_but_preserves_accents(spark):
    names = [
        "  GRAND \t Hôtel ",
        "Grand Ho\N{COMBINING CIRCUMFLEX ACCENT}tel",
        "Ｉｎｎ, №1",
        " ",
        None,
    ]
    assert evaluate_column_function(spark, normal_name, names) == [
        "grand hôtel",
        "grand hôtel",
        "inn, no1",
        "",
        None,
    ]


def test_room_title_excludes_description_lines(spark):
    names = ["Twin  Room - Sea View\n - desk\n * kettle", " Loft\nwith terrace "]
    assert evaluate_column_function(spark, room_title, names) == [
        "Twin Room - Sea View",
        "Loft with terrace",
    ]


def test_room_name_variants_have_same_keywords(spark):
    names = [
        "Standard Double Room – Café Side",
        "STD DBL RM w/ cafe side",
        "double, standard (café side)",
    ]
    keywords = evaluate_column_function(
        spark, lambda name: extract_keywords(room_words(name)), [*names, None]
    )
    assert keywords == [["cafe", "double", "side", "standard"]] * 3 + [[]]
