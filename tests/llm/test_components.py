"""Tests for connected components, with a small task size so that components span many tasks."""

import random

from menumood.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.samples import find_connected_components


def test_resolves_chains_stars_and_self_loops(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    rng.shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 7)], EDGE_SCHEMA), links_per_task=50
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in expected.items() if len({*pair}) > 1
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).collect() == []
