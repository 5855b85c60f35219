import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from lodgelake.models.price_index import price_index
from lodgelake.plans.learning import monthly_price_index
from lodgelake.plans.learning_sql import LOG_PRICES_BY_ROOM_AND_MONTH
from tests.builders import make_offer, offers, collect_sorted_rows
from tests.compare import fetch_sql_rows


def compute_reference_index(rows):
    """Fit the index by least squares with a dummy per room and non-base month. All months must be connected by shared rooms."""
    booking_counts = Counter(month for _, month, _ in rows)
    base_month = max(sorted(booking_counts), key=booking_counts.get)
    dummies = [
        *(month for month in booking_counts if month != base_month),
        *{room for room, _, _ in rows},
    ]
    design_matrix = np.array(
        [[dummy in (room, month) for dummy in dummies] for room, month, _ in rows],
        dtype=float,
    )
    effects = dict(
        zip(
            dummies,
            np.linalg.lstsq(design_matrix, [log_price for _, _, log_price in rows])[0],
        )
    )
    index = {
        month: 100 * math.exp(effects.get(month, 0)) for month in sorted(booking_counts)
    }
    return [
        (month, booking_counts[month], pytest.approx(value))
        for month, value in index.items()
    ]


@pytest.mark.parametrize("kind", ["small", "awkward"])
def test_index_matches_least_squares_solution(spark, folders, kind):
    expected = compute_reference_index(
        fetch_sql_rows(LOG_PRICES_BY_ROOM_AND_MONTH, folders[kind])
    )
    assert collect_sorted_rows(monthly_price_index(spark, folders[kind])) == expected


def test_empty_input_returns_no_months(spark, folders):
    assert collect_sorted_rows(monthly_price_index(spark, folders["empty"])) == []


def test_index_links_months_by_shared_rooms_and_controls_for_room_mix(spark):
    observations = [
        ("Bunk", 1, 10),
        ("Bunk", 1, 10),
        ("Bunk", 2, 20),
        ("Suite", 2, 900),
        ("Suite", 3, 450),
        ("Loft", 4, 70),
    ]
    rows = [
        make_offer(
            room_type_name=name,
            checkin_date=date(2019, month, 9),
            room_type_price=price,
        )
        for name, month, price in observations
    ]
    assert collect_sorted_rows(price_index(offers(spark, *rows))) == [
        (date(2019, 1, 1), 2, 100.0),
        (date(2019, 2, 1), 2, pytest.approx(200)),
        (date(2019, 3, 1), 1, pytest.approx(100)),
        (date(2019, 4, 1), 1, None),
    ]


def test_solves_chain_of_two_hundred_months(spark):
    def make_monthly_offer(room_id, month_offset):
        checkin_date = date(2000 + month_offset // 12, month_offset % 12 + 1, 1)
        return make_offer(
            room_type_name=str(room_id),
            checkin_date=checkin_date,
            room_type_price=1.01**month_offset,
        )

    index = collect_sorted_rows(
        price_index(
            offers(
                spark,
                *(
                    make_monthly_offer(n, n + step)
                    for n in range(200)
                    for step in (0, 1)
                )
            )
        )
    )
    assert [value for _, _, value in index] == pytest.approx(
        [100 * 1.01 ** (n - 1) for n in range(201)], rel=1e-5
    )
