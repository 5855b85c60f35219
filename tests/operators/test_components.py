import random
from itertools import pairwise

import pytest

from lodgelake.operators.components import connected_components
from lodgelake.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_rows

_RNG = random.Random(4)
GRAPHS = {
    "nothing": [],
    "loops_and_repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "long_shuffled_chain": list(pairwise(_RNG.sample(range(-100, 100), 200))),
    "star_around_the_greatest": [(2**63 - 1, leaf) for leaf in range(300)],
    "scattered": [(_RNG.randrange(300), _RNG.randrange(300)) for _ in range(160)],
}


def compute_reference_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_maps_nodes_to_min_id_in_component(spark, graph):
    edges = GRAPHS[graph]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(roots_df) == compute_reference_components(edges)
