"""Tests for connected components."""

import itertools
import random

import pytest

from tallyhall.operators.components import connected_components
from tests import brute_force
from tests.support import make_df, collect_rows

GRAPHS = {
    "no edges": lambda rng: [],
    "ordered chain": lambda rng: list(itertools.pairwise(range(-200, 800))),
    "shuffled chain": lambda rng: list(itertools.pairwise(rng.sample(range(300), 300))),
    "star on the greatest node": lambda rng: [(500, leaf) for leaf in range(500)],
    "random with loops": lambda rng: [
        (rng.randrange(400), rng.randrange(400)) for _ in range(300)
    ],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_across_many_small_batches(spark, as_if_large, graph):
    edges = GRAPHS[graph](random.Random(5))
    components = brute_force.components(itertools.chain(*edges), edges)
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
