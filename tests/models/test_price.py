import math
from datetime import date

import numpy as np
import pytest

from lodgelake.models.price import PriceModel, backtest_prices
from lodgelake.plans.learning import price_model
from lodgelake.plans.learning_sql import PRICE_PREDICTION_ROWS, TRAINING_LOG_PRICES
from tests.builders import make_offer, offers, collect_sorted_rows, utc
from tests.compare import assert_same_table, run_sql

CUTOFF = date(2019, 10, 1)
LATER = utc(2019, 10, 1)


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_held_out_error_beats_hotel_mean_baseline(spark, folders, kind):
    training_pdf = run_sql(TRAINING_LOG_PRICES, folders[kind]).to_pandas()
    held_out_pdf = (
        price_model(spark, folders[kind]).where("role = 'test'").toArrow().to_pandas()
    )
    hotel_mean = held_out_pdf.hotel_id.map(
        training_pdf.groupby("hotel_id").log_price.mean()
    ).fillna(training_pdf.log_price.mean())
    actual = np.log(held_out_pdf.room_type_price)
    assert (np.log(held_out_pdf.predicted_price) - actual).abs().mean() <= 0.8 * (
        hotel_mean - actual
    ).abs().mean()


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_held_out_and_unpriced_rows_get_positive_finite_predictions(
    spark, folders, kind
):
    predictions = price_model(spark, folders[kind]).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted_price"),
        run_sql(PRICE_PREDICTION_ROWS, folders[kind]),
    )
    assert all(
        0 < price < math.inf for price in predictions["predicted_price"].to_pylist()
    )


def test_saved_model_excludes_held_out_prices_and_scores_unseen_hotels(spark, tmp_path):
    offers_df = offers(
        spark,
        make_offer(),
        make_offer(),
        make_offer(crawled_date=LATER, room_type_price=900.0),
    )
    evaluation = backtest_prices(offers_df, CUTOFF, str(tmp_path))
    assert evaluation.model == evaluation.baseline == pytest.approx(math.log(9))
    scored_df = PriceModel.load(spark, str(tmp_path)).score(
        offers(spark, make_offer(), {"hotel_id": 2})
    )
    assert collect_sorted_rows(scored_df, "hotel_id", "predicted_price") == [
        (1, pytest.approx(100)),
        (2, pytest.approx(100)),
    ]


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    evaluation = backtest_prices(
        offers(spark, make_offer(crawled_date=LATER)), CUTOFF, str(tmp_path)
    )
    assert collect_sorted_rows(evaluation.rows, "role", "predicted_price") == [
        ("test", None)
    ]


def test_large_room_name_vocabulary_retains_every_token_effect(spark):
    def make_hotel_offers(hotel_id):
        return make_offer(hotel_id=hotel_id), make_offer(
            hotel_id=hotel_id, room_type_name=f"word{hotel_id}", room_type_price=800.0
        )

    model = PriceModel.fit(
        offers(
            spark,
            *(row for hotel_id in range(1500) for row in make_hotel_offers(hotel_id)),
        )
    )
    input_df = offers(
        spark,
        *(make_offer(hotel_id=-1, room_type_name=f"word{i}") for i in range(1501)),
    )
    predictions = dict(
        collect_sorted_rows(model.score(input_df), "room_type_name", "predicted_price")
    )
    unseen_token_price = predictions.pop("word1500")
    assert list(predictions.values()) == pytest.approx([2 * unseen_token_price] * 1500)
