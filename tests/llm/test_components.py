import random

import pytest

from buycast.llm.components import connected_components
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_labels_chain_star_and_random_components_with_min_node_id(
    spark, links_per_task
):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(-100, 100)]
    star = [(1500, n) for n in range(1000, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = [*chain, *star, *random_edges, *random_edges[:5]]

    edges_df = create_small_dataframe(
        spark, [*edges, (5000, 5000)], "a long, b long"
    ).repartition(3)
    actual = connected_components(edges_df, links_per_task).collect()

    assert sorted(actual) == sorted(
        find_connected_components({n for edge in edges for n in edge}, edges).items()
    )


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [], "a long, b long")
        ).collect()
        == []
    )
