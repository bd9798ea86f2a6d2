import random
from itertools import chain, pairwise

import pytest

from orderlake.operators.components import connected_components
from tests.brute_force import groups_of
from tests.comparing import values
from tests.rows import make_df

_rng = random.Random(0)

GRAPHS = {
    "no links": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "hub": [(500, node) for node in range(1000)],
    "chain": list(pairwise(_rng.sample(range(40), 40))),
    "random": [(_rng.randrange(100), _rng.randrange(100)) for _ in range(55)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_maps_nodes_to_min_id_in_component(spark, graph):
    edges = GRAPHS[graph]
    components = groups_of(chain.from_iterable(edges), edges)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(make_df(spark, "a int, b int", edges))) == expected
    )
