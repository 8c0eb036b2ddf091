"""Test graph algorithms against known results and reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from starsmith.operators import graph
from tests.support import assert_same_rows, make_df, rows_of


def test_connected_components_handles_long_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(1000, 2000), 300)
    star = [2**40, *range(50)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (77, 77),
    ]
    nodes_by_component = defaultdict(set)
    components_df = graph.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    for node, component in rows_of(components_df):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(star),
        set(chain),
    ]


def test_empty_graph_has_no_components_or_page_rank_scores(spark):
    edges_df = make_df(spark, "a bigint, b bigint, weight bigint", [])
    assert graph.connected_components(edges_df).isEmpty()
    assert graph.page_rank(edges_df, iterations=2, damping=0.85).isEmpty()


@pytest.mark.parametrize("links_per_shard", [4, 1000])
def test_page_rank_is_unchanged_by_sharding_high_degree_nodes(
    spark, monkeypatch, links_per_shard
):
    monkeypatch.setattr(graph, "_LINKS_PER_SHARD", links_per_shard)
    edges = [*((0, leaf, leaf) for leaf in range(1, 20)), (1, 2, 30), (40, 41, 1)]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    degree = Counter(src for src, _, _ in directed_edges)
    weighted_degree = Counter()
    for src, _, weight in directed_edges:
        weighted_degree[src] += weight

    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(7):
        contributions = Counter()
        for src, dst, weight in directed_edges:
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }

    result_df = graph.page_rank(
        make_df(spark, "a int, b int, weight bigint", edges), 7, 0.85
    )
    assert_same_rows(
        result_df, [(node, degree[node], score) for node, score in scores.items()]
    )
