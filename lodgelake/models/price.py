"""Predict room prices to impute missing values instead of dropping their rows.

Log price is modelled as a room level (intercept) plus market-wide effects for the site, booking terms and
dates. An unseen room falls back on its hotel's level plus the effects of the words in its name, and an
unseen hotel on the mean hotel level. All parameters are estimated from grouped means.

Effects and levels are kept as DataFrames because their size grows with the number of words, sites and hotels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    month,
    split,
    sqrt,
    trim,
    weekday,
    xxhash64,
)

from lodgelake.functions.dates import lead_days
from lodgelake.functions.text import room_words, extract_keywords
from lodgelake.models.holdout import (
    Evaluation,
    evaluate,
    mask_non_test_rows,
    split_by_crawl,
)
from lodgelake.operators.joins import attach, skewed_left_join
from lodgelake.sources.scratch import materialize, staged
from lodgelake.sources.storage import Storage

# Shrinkage strength: an effect or level estimated from this many observations gets a weight of 0.5.
_PRIOR_OBSERVATIONS = 2
# Log predictions are clipped to this magnitude so that exp() does not underflow or overflow.
_MAX_LOG_PRICE = 700.0

_ROOM_KEY = ["hotel_id", "room_type_name"]
_TABLES = ("effects", "hotels", "rooms")


@dataclass(frozen=True)
class PriceModel:
    """Additive log price model.

    `effects` holds one `effect` per `term`, such as 'site=north' or 'suite'. `mean_log_price` is the
    baseline for unseen hotels.
    """

    typical_level: float
    mean_log_price: float
    effects: DataFrame
    hotels: DataFrame
    rooms: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> PriceModel | None:
        """Fit on rows with a positive price. Return None if there are no such rows."""
        df = train_df.withColumn("log_price", log("room_type_price"))
        market_effects = _estimate_market_effects(df)
        if market_effects.isEmpty():
            return None
        rooms = materialize(_estimate_room_levels(df, market_effects), "room-levels")
        word_effects = _estimate_word_effects(rooms)
        hotels = _with_total_effect(rooms, _word_terms(), word_effects).groupBy(
            "hotel_id"
        )
        hotels = hotels.agg(
            avg(col("room_level") - col("effect")).alias("hotel_level"),
            (F.sum("log_total") / F.sum("rows")).alias("hotel_mean"),
            F.sum("rows").alias("rows"),
        )
        hotels = materialize(hotels, "hotel-levels")
        global_means = hotels.selectExpr(
            "avg(hotel_level)", "sum(hotel_mean * rows) / sum(rows)"
        ).first()
        return cls(
            *global_means,
            market_effects.union(word_effects),
            hotels,
            rooms.drop("log_total"),
        )

    def save(self, model_dir: str) -> None:
        """Write the model to a directory, which must not already contain one."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{model_dir}/{name}")
        global_means = {
            "typical_level": self.typical_level,
            "mean_log_price": self.mean_log_price,
        }
        Storage(self.hotels.sparkSession, model_dir).write_text(
            f"{model_dir}/market.json", json.dumps(global_means)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> PriceModel:
        """Load a model written by `save`."""
        global_means = json.loads(
            Storage(spark, model_dir).read_text(f"{model_dir}/market.json")
        )
        return cls(
            **global_means,
            **{name: spark.read.parquet(f"{model_dir}/{name}") for name in _TABLES},
        )

    def score(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_price`, and a `baseline_price` based only on the hotel's mean log price."""
        room_counts = offers.groupBy(_ROOM_KEY).agg(count("*").alias("uses"))
        levels = materialize(self._levels(room_counts), "price-levels")
        joined = skewed_left_join(
            _with_total_effect(offers, _market_terms(), self.effects),
            levels,
            _ROOM_KEY,
            weight="uses",
        )
        clipped = greatest(
            least(col("level") + col("effect"), lit(_MAX_LOG_PRICE)),
            lit(-_MAX_LOG_PRICE),
        )
        return joined.select(
            *offers.columns, exp(clipped).alias("predicted_price"), "baseline_price"
        )

    def _levels(self, rooms: DataFrame) -> DataFrame:
        """Add `level`: each room's fitted level, weighted by row count and shrunk towards a hotel and name prior."""
        weighted_levels = self.rooms.withColumn(
            "trust", expr(f"rows / (rows + {_PRIOR_OBSERVATIONS})")
        )
        normalized = materialize(
            rooms.withColumn("words", _normalized_room_name()), "room-words"
        )
        joined = skewed_left_join(
            _with_total_effect(normalized, _word_terms(), self.effects),
            self.hotels,
            ["hotel_id"],
            weight="rows",
        )
        joined = skewed_left_join(
            joined, weighted_levels, ["hotel_id", "words"], weight="rows"
        )
        prior_level = coalesce("hotel_level", lit(self.typical_level)) + col("effect")
        return joined.withColumn("expected", prior_level).select(
            *rooms.columns,
            expr(
                "coalesce(trust * room_level + (1 - trust) * expected, expected)"
            ).alias("level"),
            exp(coalesce("hotel_mean", lit(self.mean_log_price))).alias(
                "baseline_price"
            ),
        )


def backtest_prices(offers: DataFrame, cutoff: date, model_dir: str) -> Evaluation:
    """Train on crawls before the cutoff, save to `model_dir`, and score later and missing prices with the saved model.

    The metric is the mean absolute error of the log price.
    """
    train_df, scoring_df = split_by_crawl(offers, "room_type_price", cutoff)
    model = PriceModel.fit(train_df)
    if model is None:
        return Evaluation(
            scoring_df.withColumn("predicted_price", lit(None).cast("double")),
            None,
            None,
        )
    model.save(model_dir)
    predictions = PriceModel.load(offers.sparkSession, model_dir).score(scoring_df)

    def abs_log_error(prediction_col: str) -> Column:
        return mask_non_test_rows(F.abs(log(prediction_col) - log("room_type_price")))

    return evaluate(
        predictions,
        "log price error",
        abs_log_error("predicted_price"),
        abs_log_error("baseline_price"),
    )


def _market_terms() -> Column:
    """Build an array of `feature=value` terms for the row-level price factors. Nulls are encoded as empty strings."""
    features = {
        "site": col("ota"),
        "breakfast": lower(trim("room_type_breakfast")),
        "refund": lower(trim("room_type_cancellation")),
        "month": month("checkin_date"),
        "weekday": weekday("checkin_date"),
        "lead": floor(sqrt(F.abs(lead_days()))),
    }
    return array(
        *(concat_ws("", lit(f"{name}="), value) for name, value in features.items())
    )


def _normalized_room_name() -> Column:
    return array_join(extract_keywords(room_words(col("room_type_name"))), " ")


def _word_terms() -> Column:
    return array_remove(split("words", " "), "")


def _estimate_market_effects(df: DataFrame) -> DataFrame:
    """Estimate each market term's effect from the deviation of log prices from their room's mean."""
    room_means = df.groupBy(_ROOM_KEY).agg(
        avg("log_price").alias("room_mean"), count("*").alias("rows")
    )
    with staged(room_means, "room-means") as staged_means:
        joined = skewed_left_join(df, staged_means, _ROOM_KEY, weight="rows")
        return _shrunk_mean_effects(
            joined, _market_terms(), expr("log_price - room_mean")
        )


def _estimate_room_levels(df: DataFrame, market_effects: DataFrame) -> DataFrame:
    """Compute each room's mean log price net of market effects, merging spelling variants by normalized name."""
    name_totals = _with_total_effect(df, _market_terms(), market_effects).groupBy(
        _ROOM_KEY
    )
    name_totals = name_totals.agg(
        count("*").alias("rows"),
        F.sum("log_price").alias("log_total"),
        F.sum("effect").alias("market"),
    )
    return name_totals.groupBy("hotel_id", _normalized_room_name().alias("words")).agg(
        expr("sum(log_total - market) / sum(rows) AS room_level"),
        F.sum("rows").alias("rows"),
        F.sum("log_total").alias("log_total"),
    )


def _estimate_word_effects(rooms: DataFrame) -> DataFrame:
    """Estimate the effect of each room name word from the rooms' deviation from their hotel's leave-one-out mean."""
    hotel_totals = rooms.groupBy("hotel_id").agg(
        F.sum("room_level").alias("levels"), count("*").alias("siblings")
    )
    joined = skewed_left_join(
        rooms,
        hotel_totals.withColumn("weight", col("siblings")),
        ["hotel_id"],
        "weight",
    )
    deviation = expr("room_level - (levels - room_level) / (siblings - 1)")
    return _shrunk_mean_effects(joined.where("siblings > 1"), _word_terms(), deviation)


def _shrunk_mean_effects(df: DataFrame, terms: Column, deviation: Column) -> DataFrame:
    """Compute the mean deviation per term, shrunk towards zero for terms with few observations."""
    deviations = df.select(deviation.alias("deviation"), explode(terms).alias("term"))
    effect = F.sum("deviation") / (count("*") + _PRIOR_OBSERVATIONS)
    return materialize(
        deviations.groupBy("term").agg(effect.alias("effect")), "effects"
    )


def _with_total_effect(df: DataFrame, terms: Column, effects: DataFrame) -> DataFrame:
    """Add the total `effect` of each row's terms. Each distinct term array is summed once and joined back on its hash."""
    df = df.withColumn("combination", xxhash64(terms))
    combinations = df.groupBy("combination", terms.alias("terms")).agg(
        count("*").alias("weight")
    )
    term_effects = attach(
        combinations.withColumn("term", explode_outer("terms")), effects, ["term"]
    )
    totals = term_effects.groupBy("combination").agg(
        coalesce(F.sum("effect"), lit(0.0)).alias("effect"),
        F.max("weight").alias("weight"),
    )
    return skewed_left_join(
        df, materialize(totals, "summed-effects"), ["combination"], weight="weight"
    ).drop("combination")
