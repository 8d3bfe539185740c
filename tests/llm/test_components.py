from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import compute_components
from tests.llm.made_up import table
from tripmart.llm.components import connected_components, spanning_forest_edges


def expected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    return {
        node: component_id
        for node, component_id in compute_components(edges).items()
        if node != component_id
    }


@given(st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30))))
def test_spanning_forest_preserves_components(edges):
    nodes, roots = spanning_forest_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected_components(edges)


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(1000, 1300)), *pairwise(rng.sample(range(2000, 2040), 40))]
    edges += [(5000, leaf) for leaf in range(4900, 5100)] + [(7, 7)]
    edges += [(rng.randrange(-60, 0), rng.randrange(-60, 0)) for _ in range(40)]
    actual = connected_components(
        table(spark, [*edges, (None, 1000)], "a long, b long").select("a", "b")
    ).collect()
    assert dict(actual) == expected_components(edges) and len(actual) == len(
        dict(actual)
    )
