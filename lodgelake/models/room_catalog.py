"""Map each site's room name variants to a canonical catalog of room types.

Two names have the same type if their keywords match after normalizing case, accents, punctuation and word
order, stripping descriptions and expanding abbreviations. A number or negation stays attached to the next
word. In addition to the standard abbreviations, the catalog learns others from hotels that list the same
room under both a short and a long name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    length,
    levenshtein,
    max_by,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lodgelake.functions.text import room_features, room_title, room_words
from lodgelake.operators.joins import skewed_left_join
from lodgelake.reports.gold import ROOM_KEY, room_columns, room_totals
from lodgelake.schemas import ROOMS
from lodgelake.sources.scratch import materialize

_MIN_ABBREVIATION_LENGTH = 2
# Maximum length relative to the long form, so that 'king' is not treated as an abbreviation of 'kings'.
_MAX_ABBREVIATION_LENGTH_RATIO = 0.7


def build_catalog(offers: DataFrame, min_hotels: int = 3) -> DataFrame:
    """Return one row per site and room name with its `bookings`, `room_type_id` and `catalog_name`.

    The id is a hash of the type's keywords, so it is stable across runs. The catalog name is the
    type's most booked title.
    """
    named_offers = offers.where(col("room_type_name").isNotNull())
    usage = named_offers.groupBy("hotel_id", "ota", "room_type_name").agg(
        count("*").alias("bookings")
    )
    usage = materialize(usage, "room-usage")
    name_counts = usage.groupBy("ota", "room_type_name").agg(
        F.sum("bookings").alias("bookings")
    )
    tokens = name_counts.select(
        "*", posexplode_outer(room_words(col("room_type_name"))).alias("place", "word")
    )
    expanded = tokens.join(learn_abbreviations(usage, min_hotels), "word", "left")
    ordered_tokens = sort_array(
        collect_list(struct("place", coalesce("long_form", "word").alias("word")))
    )["word"]
    room_types = expanded.groupBy(name_counts.columns).agg(
        xxhash64(room_features(ordered_tokens)).alias("room_type_id")
    )
    room_types = materialize(room_types, "room-types")
    catalog_names = (
        room_types.groupBy(
            "room_type_id", room_title(col("room_type_name")).alias("title")
        )
        .agg(F.sum("bookings").alias("bookings"), count("*").alias("names"))
        .groupBy("room_type_id")
        .agg(
            min_by("title", struct(-col("bookings"), "title")).alias("catalog_name"),
            F.sum("names").alias("names"),
        )
    )
    return skewed_left_join(room_types, catalog_names, ["room_type_id"], weight="names")


def with_catalog_names(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace room names with their catalog names, leaving unmatched names unchanged."""
    lookup = catalog.select("ota", "room_type_name", "catalog_name", "bookings")
    joined = skewed_left_join(
        offers, lookup, ["ota", "room_type_name"], weight="bookings"
    )
    return joined.withColumn(
        "room_type_name", coalesce("catalog_name", "room_type_name")
    ).drop("catalog_name")


def overview_by_catalog(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the room overview by catalog name. Offers are pre-aggregated per site and room before the catalog join."""
    totals = room_totals(offers, ["ota"])
    sum_aggs = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in ("ota", *ROOM_KEY)
    ]
    renamed = with_catalog_names(
        totals.withColumnRenamed("room_name", "room_type_name"), catalog
    )
    merged = (
        renamed.withColumnRenamed("room_type_name", "room_name")
        .groupBy(*ROOM_KEY)
        .agg(*sum_aggs)
    )
    return merged.withColumns(room_columns()).select(ROOMS.names)


def learn_abbreviations(offers: DataFrame, min_hotels: int = 3) -> DataFrame:
    """Learn a mapping from each abbreviated `word` to its `long_form`.

    A mapping needs support from at least `min_hotels` hotels and a majority of those that expand the word.
    Each name is compared token by token with only one candidate: the hotel's longest name with the same initials.
    """
    room_names = offers.select("hotel_id", "room_type_name").distinct()
    room_names = room_names.select(
        "hotel_id", room_words(col("room_type_name")).alias("words")
    )
    room_names = room_names.withColumn(
        "initials", array_join(transform("words", lambda word: word.substr(1, 1)), "")
    )
    room_names = materialize(room_names, "room-words")
    longest_names = room_names.groupBy("hotel_id", "initials").agg(
        max_by("words", struct(length(array_join("words", "")), "words")).alias(
            "long_words"
        ),
        count("*").alias("names"),
    )
    hotel_count = col("hotels")
    return (
        skewed_left_join(
            room_names, longest_names, ["hotel_id", "initials"], weight="names"
        )
        .select(
            "hotel_id",
            inline(arrays_zip("words", "long_words")).alias("word", "long_form"),
        )
        .where(_is_abbreviation(col("word"), col("long_form")))
        .groupBy("word", "long_form")
        .agg(count_distinct("hotel_id").alias("hotels"))
        .groupBy("word")
        .agg(
            max_by("long_form", hotel_count).alias("long_form"),
            F.max(hotel_count).alias("agree"),
            F.sum(hotel_count).alias("all"),
        )
        .where((col("agree") >= min_hotels) & (col("agree") * 2 > col("all")))
        .select("word", "long_form")
    )


def _is_abbreviation(word: Column, long_form: Column) -> Column:
    """Check whether `word` is an alphabetic subsequence of `long_form` within the abbreviation length limits."""
    has_valid_length = length(word).between(
        _MIN_ABBREVIATION_LENGTH, length(long_form) * _MAX_ABBREVIATION_LENGTH_RATIO
    )
    is_subsequence = levenshtein(word, long_form) == length(long_form) - length(word)
    return has_valid_length & is_subsequence & word.rlike(r"\A\p{L}+\z")
