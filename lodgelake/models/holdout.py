"""Time-based holdout: train on earlier crawls, test on later ones, and impute rows with a missing target."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import avg, col, when

from lodgelake.functions.dates import utc_midnight
from lodgelake.functions.numbers import is_positive
from lodgelake.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Scored rows with holdout metrics for the model and a simple baseline. Metrics are None for an empty holdout."""

    rows: DataFrame
    model: float | None
    baseline: float | None


def split_by_crawl(
    offers: DataFrame, target_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split offers into training rows and rows to score, adding a `role` column to the latter.

    Rows with a positive `target_col` are used for training if crawled before the cutoff, and get the role
    'test' if crawled on or after it. Rows with a null target get the role 'fill' for imputation.
    """
    target = col(target_col)
    is_before_cutoff = col("crawled_date") < utc_midnight(cutoff)
    scoring_df = offers.where(
        target.isNull() | (is_positive(target) & ~is_before_cutoff)
    )
    role = when(target.isNull(), "fill").otherwise("test")
    return offers.where(is_positive(target) & is_before_cutoff), scoring_df.withColumn(
        "role", role
    )


def evaluate(
    scored_df: DataFrame, metric_name: str, model: Column, baseline: Column
) -> Evaluation:
    """Materialize the scored rows and, in the same pass, average the non-null model and baseline scores."""
    metrics = Observation()
    df = materialize(
        scored_df.observe(
            metrics, avg(model).alias("model"), avg(baseline).alias("baseline")
        ),
        "scored",
    )
    result = Evaluation(df, **metrics.get)
    log.info("%s: model %s, baseline %s", metric_name, result.model, result.baseline)
    return result


def mask_non_test_rows(score: Column) -> Column:
    """Return the score for rows with the role 'test', and null for all others."""
    return when(col("role") == "test", score.cast("double"))
