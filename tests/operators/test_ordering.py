import random
import statistics
from collections import defaultdict

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.ordering import lower_median, rank_descending
from tests.builders import collect_sorted_rows


def test_rank_equals_count_of_greater_values_plus_one(spark):
    rng = random.Random(1)
    values = [
        rng.randrange(-5, 5) * 10 ** rng.randrange(4) + 10**6 * rng.randrange(2)
        for _ in range(300)
    ]
    values += [2**63 - 1, 2**63 - 2, -(2**63), None, None]
    ranked_df = rank_descending(
        create_local_dataframe(spark, enumerate(values), "id int, value bigint"),
        "value",
        "rank",
    )

    def compute_expected_rank(value):
        return 1 + sum(
            other is not None and (value is None or other > value) for other in values
        )

    assert collect_sorted_rows(ranked_df) == [
        (row_id, value, compute_expected_rank(value))
        for row_id, value in enumerate(values)
    ]


def test_lower_median_matches_median_low_per_group(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0] * 20 + [*range(40), None]), rng.randrange(-40, 400) / 4)
        for _ in range(900)
    ]
    rows += [(50, 0.0), (51, 2.0**-140), (51, 2.0**127)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = lower_median(
        create_local_dataframe(spark, rows, "key int, value float"),
        ["key"],
        "value",
        "median",
    )
    assert set(collect_sorted_rows(medians_df)) == {
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    }
