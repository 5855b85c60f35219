"""Forecast each hotel's monthly bookings as of the first day of the month.

Uses the pickup method: bookings already observed for the month plus those still expected. The
pickup is a weighted sum of features describing the hotel's recent activity. The weights are shared by all
hotels and fitted on all earlier months, using point-in-time features as of each month's first day.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    datediff,
    explode,
    expr,
    last_day,
    lit,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import month_number, utc_date
from lodgelake.models.holdout import Evaluation, evaluate
from lodgelake.sources.scratch import materialize

# Sample weight of each training month relative to the following month.
_RECENCY_DECAY = 0.8
_LAST_DAYS = 10
_SOLVER_ITERATIONS = 2000

# Row filter for each aggregate. `crawl` and `checkin` are month offsets from the month being forecast.
_FEATURE_FILTERS = {
    "known": "crawl < 0 AND checkin = 0",
    "last_pickup": "crawl = -1 AND checkin = -1",
    "last_days": "crawl = -1 AND at_month_end",
    "last_month": "crawl = -1",
    "months_before": "crawl IN (-2, -3)",
}
_OUTCOME_FILTERS = {
    "history": "crawl < 0",
    "previous": "crawl < 0 AND checkin = -1",
    "pickup": "crawl >= 0 AND checkin = 0",
}


def forecast_month(offers: DataFrame, month: date) -> Evaluation:
    """Forecast the bookings with check-in in `month` from the rows crawled before it began.

    Returns one row per hotel with such rows: `known_bookings` for the month, `previous_bookings` for the
    previous month, `actual_bookings` from all rows, and the `forecast`. The metric is mean absolute
    error, and the baseline predicts the previous month's bookings.
    """
    features_df = materialize(
        _build_monthly_features(offers, month), "forecast-views"
    ).where("history > 0")
    weights = _fit(features_df.where("months_back > 0"))
    predicted_pickup = sum(
        col(feature) * float(weight)
        for feature, weight in zip(_FEATURE_FILTERS, weights)
    )
    forecasts = features_df.where("months_back = 0").select(
        "hotel_id",
        col("known").alias("known_bookings"),
        col("previous").alias("previous_bookings"),
        (col("known") + col("pickup")).alias("actual_bookings"),
        (col("known") + predicted_pickup).alias("forecast"),
    )

    def absolute_error(prediction_col: str) -> Column:
        return F.abs(col(prediction_col) - col("actual_bookings"))

    return evaluate(
        forecasts,
        "bookings error",
        absolute_error("forecast"),
        absolute_error("previous_bookings"),
    )


def _build_monthly_features(offers: DataFrame, month: date) -> DataFrame:
    """Aggregate features and outcomes per hotel for the forecast month and each earlier training month."""
    target_month = month_number(lit(month))
    crawl_day = utc_date(col("crawled_date"))
    counts = (
        offers.where(all_not_null(["checkin_date", "crawled_date"]))
        .groupBy(
            "hotel_id",
            (month_number(crawl_day) - target_month).alias("crawl"),
            (month_number(col("checkin_date")) - target_month).alias("checkin"),
            (datediff(last_day(crawl_day), crawl_day) < _LAST_DAYS).alias(
                "at_month_end"
            ),
        )
        .agg(count("*").alias("bookings"))
    )
    aggs = [
        expr(f"sum(if({condition}, bookings, 0))").alias(name)
        for name, condition in (_FEATURE_FILTERS | _OUTCOME_FILTERS).items()
    ]
    # A row contributes to features or pickup only for its check-in month and the three months after its crawl.
    relevant_months = array_distinct(
        expr("array(0, -checkin, -crawl - 1, -crawl - 2, -crawl - 3)")
    )
    return (
        counts.withColumn("months_back", explode(relevant_months))
        .where("months_back = 0 OR (months_back > 0 AND crawl < 0)")
        .withColumns(
            {name: col(name) + col("months_back") for name in ("crawl", "checkin")}
        )
        .groupBy("hotel_id", "months_back")
        .agg(*aggs)
    )


def _fit(train_df: DataFrame) -> np.ndarray:
    """Fit non-negative least squares weights from a single aggregation of cross products.

    Larger counts have higher variance, so each hotel is weighted by the inverse of its recent row count.
    """
    sample_weight = (
        f"pow({_RECENCY_DECAY}, months_back) / (1 + known + last_month + months_before)"
    )
    products = [
        f"coalesce(sum({sample_weight} * {a} * {b}), 0)"
        for a in _FEATURE_FILTERS
        for b in (*_FEATURE_FILTERS, "pickup")
    ]
    moments = np.reshape(
        train_df.selectExpr(products).first(), (len(_FEATURE_FILTERS), -1)
    )
    gram = moments[:, :-1]
    target_moments = moments[:, -1]
    weights = np.zeros(len(_FEATURE_FILTERS))
    for _ in range(_SOLVER_ITERATIONS):
        for feature_idx in np.flatnonzero(gram.diagonal()):
            step = (target_moments[feature_idx] - gram[feature_idx] @ weights) / gram[
                feature_idx, feature_idx
            ]
            weights[feature_idx] = max(0.0, weights[feature_idx] + step)
    # Floating-point sums depend on row order, so round to keep the forecast deterministic.
    return weights.round(6)
