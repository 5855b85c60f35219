"""Predict room occupancy to impute missing values.

The model is a decision list. Each feature of a row (hotel and room name, room name alone, each name
token, booking terms) maps to its most frequent occupancy, and the most reliable rule gives the
prediction. Unseen room names fall back on their tokens, and missing names on the booking terms.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode_outer,
    lit,
    lower,
    max_by,
    struct,
    transform,
    trim,
    when,
)

from lodgelake.functions.text import room_words, extract_keywords
from lodgelake.models.holdout import (
    Evaluation,
    evaluate,
    mask_non_test_rows,
    split_by_crawl,
)
from lodgelake.operators.joins import skewed_left_join
from lodgelake.sources.scratch import materialize

_CONTEXT_COLUMNS = (
    "hotel_id",
    "room_type_name",
    "room_type_breakfast",
    "room_type_cancellation",
)
# Default feature present on every row. It maps to the most frequent occupancy overall.
_ANY_ROOM = "any"
# Pseudo-count added to each feature's total, so that a single observation does not give 100% reliability.
_SMOOTHING = 0.5


def train_occupancy(train_df: DataFrame, model_dir: str) -> None:
    """Fit on rows with a known occupancy and save the model, one row per feature, to a new directory."""
    counts = train_df.groupBy(
        *_CONTEXT_COLUMNS, col("room_type_occupancy").alias("occupancy")
    ).agg(count("*").alias("rows"))
    feature_counts = (
        _explode_features(counts)
        .groupBy("cue", "occupancy")
        .agg(F.sum("rows").alias("rows"))
    )
    rules = feature_counts.groupBy("cue").agg(
        max_by("occupancy", struct("rows", "occupancy")).alias("occupancy"),
        (F.max("rows") / (F.sum("rows") + _SMOOTHING)).alias("reliability"),
        F.sum("rows").alias("support"),
    )
    rules.write.parquet(model_dir)


def score_occupancy(offers: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_occupancy` from the saved model, and the most frequent training value as `baseline_occupancy`."""
    rules = offers.sparkSession.read.parquet(model_dir)
    contexts = offers.groupBy(*_CONTEXT_COLUMNS).agg(count("*").alias("rows"))
    predictions = (
        skewed_left_join(_explode_features(contexts), rules, ["cue"], weight="support")
        .groupBy(*_CONTEXT_COLUMNS, "rows")
        .agg(
            F.max(struct("reliability", "occupancy"))["occupancy"].alias(
                "predicted_occupancy"
            ),
            F.max(when(col("cue") == _ANY_ROOM, col("occupancy"))).alias(
                "baseline_occupancy"
            ),
        )
    )
    return skewed_left_join(
        offers, materialize(predictions, "verdicts"), _CONTEXT_COLUMNS, weight="rows"
    )


def backtest_occupancy(offers: DataFrame, cutoff: date, model_dir: str) -> Evaluation:
    """Train on crawls before the cutoff, save to `model_dir`, and score later and missing values with the reloaded model.

    The metric is exact-match accuracy on the test rows.
    """
    train_df, scoring_df = split_by_crawl(offers, "room_type_occupancy", cutoff)
    train_occupancy(train_df, model_dir)

    def is_correct(prediction_col: str) -> Column:
        return mask_non_test_rows(col(prediction_col) == col("room_type_occupancy"))

    predictions = score_occupancy(scoring_df, model_dir)
    return evaluate(
        predictions,
        "occupancy accuracy",
        is_correct("predicted_occupancy"),
        is_correct("baseline_occupancy"),
    )


def _explode_features(contexts: DataFrame) -> DataFrame:
    """Explode each row into one row per feature, stored in the `cue` column."""

    def build_feature(prefix: str, *parts: Column | str) -> Column:
        return concat_ws("|", lit(prefix), *parts)

    terms = [
        lower(trim(name)) for name in ("room_type_breakfast", "room_type_cancellation")
    ]
    hotel_id = col("hotel_id").cast("string")
    base_features = array(
        build_feature("hotel", hotel_id, "words"),
        build_feature("name", "words"),
        build_feature("terms", *terms),
        lit(_ANY_ROOM),
    )
    features = concat(
        base_features, transform("words", lambda word: build_feature("word", word))
    )
    tokenized = contexts.withColumn(
        "words", extract_keywords(room_words(col("room_type_name")))
    )
    return tokenized.select(*contexts.columns, explode_outer(features).alias("cue"))
