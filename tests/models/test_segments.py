import numpy as np
import pytest

from lodgelake.models.segments import (
    FEATURES,
    SEGMENT_CENTRES,
    assign_segments,
    build_hotel_profiles,
    segment_hotels,
)
from lodgelake.plans.learning import hotel_segments
from lodgelake.plans.learning_sql import HOTEL_PROFILES
from tests.builders import make_offer, offers, collect_sorted_rows
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_segments_are_non_empty_converged_and_compact(spark, folders, kind):
    hotels = hotel_segments(spark, folders[kind]).toArrow().to_pandas()
    assert set(hotels.segment) == set(range(5))
    features = hotels[list(FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[hotels.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(hotels)), hotels.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.55 * (scaled**2).sum()


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_every_hotel_with_valid_rows_has_profile_and_segment(spark, folders, kind):
    hotels = hotel_segments(spark, folders[kind]).toArrow()
    assert_same_table(
        hotels.drop_columns("segment"), run_sql(HOTEL_PROFILES, folders[kind])
    )
    assert set(hotels["segment"].to_pylist()) <= set(range(5))


def test_assigns_new_hotel_using_saved_centroids_and_ignores_constant_features(
    spark, warehouse
):
    centroids_table = warehouse.gold.table(SEGMENT_CENTRES)
    training_rows = [
        make_offer(hotel_id=hotel_id, room_type_price=price)
        for hotel_id, price in enumerate([10.0, 11.0, 900.0, 950.0])
    ]
    segments_df = segment_hotels(
        offers(spark, *training_rows), centroids_table, segments=2
    )
    assert collect_sorted_rows(segments_df, "hotel_id", "segment") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    new_profile_df = build_hotel_profiles(
        offers(
            spark, make_offer(hotel_id=9, room_type_price=700.0, room_type_occupancy=40)
        )
    )
    assert collect_sorted_rows(
        assign_segments(new_profile_df, centroids_table), "segment"
    ) == [(1,)]


def test_no_segment_is_empty_when_all_hotels_are_identical(spark, warehouse):
    offers_df = offers(spark, *(make_offer(hotel_id=hotel_id) for hotel_id in range(8)))
    segments_df = segment_hotels(offers_df, warehouse.gold.table(SEGMENT_CENTRES))
    assert {
        segment for (segment,) in collect_sorted_rows(segments_df, "segment")
    } == set(range(5))


@pytest.mark.parametrize("hotels", [1, 3])
def test_assigns_distinct_segments_when_fewer_hotels_than_segments(
    spark, warehouse, hotels
):
    offers_df = offers(
        spark,
        *(
            make_offer(hotel_id=hotel_id, room_type_price=10.0**hotel_id)
            for hotel_id in range(hotels)
        )
    )
    segments_df = segment_hotels(offers_df, warehouse.gold.table(SEGMENT_CENTRES))
    assert collect_sorted_rows(segments_df, "hotel_id", "segment") == [
        (hotel_id, hotel_id) for hotel_id in range(hotels)
    ]
