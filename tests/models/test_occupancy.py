from collections import Counter
from datetime import date
from statistics import mean

import pytest

from lodgelake.models.occupancy import (
    backtest_occupancy,
    score_occupancy,
    train_occupancy,
)
from lodgelake.plans.learning import impute_occupancy
from lodgelake.plans.learning_sql import (
    OCCUPANCY_PREDICTION_ROWS,
    TRAINING_OCCUPANCY_COUNTS,
)
from tests.builders import make_offer, offers, collect_sorted_rows, utc
from tests.compare import assert_same_table, run_sql, fetch_sql_rows


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_held_out_accuracy_beats_majority_class_baseline(spark, folders, kind):
    [(majority_class, _)] = Counter(
        dict(fetch_sql_rows(TRAINING_OCCUPANCY_COUNTS, folders[kind]))
    ).most_common(1)
    held_out_df = impute_occupancy(spark, folders[kind]).where("role = 'test'")
    pairs = collect_sorted_rows(
        held_out_df, "room_type_occupancy", "predicted_occupancy"
    )
    accuracy = mean(actual == predicted for actual, predicted in pairs)
    assert accuracy >= mean(actual == majority_class for actual, _ in pairs) + 0.2


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_held_out_and_unlabeled_rows_get_class_seen_in_training(spark, folders, kind):
    predictions = impute_occupancy(spark, folders[kind]).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted_occupancy"),
        run_sql(OCCUPANCY_PREDICTION_ROWS, folders[kind]),
    )
    training_classes = {
        occupancy
        for occupancy, _ in fetch_sql_rows(TRAINING_OCCUPANCY_COUNTS, folders[kind])
    }
    assert set(predictions["predicted_occupancy"].to_pylist()) <= training_classes


def test_scores_unseen_names_from_tokens_and_null_names_from_other_features(
    spark, tmp_path
):
    occupancy_by_name = {
        "Standard Single": 1,
        "Deluxe Single": 1,
        "Standard Twin": 2,
        "Deluxe Twin": 2,
        "Economy Twin": 2,
    }
    training_rows = [
        make_offer(room_type_name=name, room_type_occupancy=occupancy)
        for name, occupancy in occupancy_by_name.items()
    ]
    train_occupancy(offers(spark, *training_rows), str(tmp_path / "model"))
    expected = {"Garden SGL": 1, "  DELUXE SINGLE ": 1, "Twin by the pool": 2, None: 2}
    input_df = offers(
        spark, *(make_offer(hotel_id=2, room_type_name=name) for name in expected)
    )
    scored_df = score_occupancy(input_df, str(tmp_path / "model"))
    assert (
        dict(collect_sorted_rows(scored_df, "room_type_name", "predicted_occupancy"))
        == expected
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    held_out_df = offers(spark, make_offer(crawled_date=utc(2019, 10, 1)))
    evaluation = backtest_occupancy(
        held_out_df, date(2019, 10, 1), str(tmp_path / "model")
    )
    assert collect_sorted_rows(evaluation.rows, "role", "predicted_occupancy") == [
        ("test", None)
    ]
