"""Tests for graph algorithms on chains, cycles and planted communities."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from takerate.operators import graph
from takerate.operators.communities import louvain
from takerate.plans.graphs.partners import partner_communities
from tests.marketplace import DAY, write_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


def test_connected_components_converge_on_long_chain(frame):
    edges = frame([*pairwise(range(300)), (400, 401)], "src bigint, dst bigint")
    components = graph.connected_components(
        edges, frame(zip([*range(300), 400, 401, 500]), "id bigint")
    )
    assert_rows_equal(
        components,
        [
            *((vertex, 0, 300) for vertex in range(300)),
            (400, 400, 2),
            (401, 400, 2),
            (500, 500, 1),
        ],
    )


def test_transitive_closure_handles_long_chain_ending_in_cycle(frame):
    closure = graph.transitive_closure(
        frame([*pairwise(range(21)), (20, 19)], "src bigint, dst bigint")
    )
    forward_paths = [(a, b, b - a) for a, b in combinations(range(21), 2)]
    assert_rows_equal(closure, [*forward_paths, (20, 19, 1), (19, 19, 2), (20, 20, 2)])


def test_shortest_paths_minimize_distance_and_hops_independently(frame):
    edges = frame(
        [(0, 3, 1.0), (0, 1, 0.1), (1, 2, 0.1), (2, 3, 0.1), (8, 9, 1.0)],
        "src int, dst int, length double",
    )
    paths = graph.shortest_paths(edges, source=0)
    assert_rows_equal(
        paths, [(0, 0.0, 0), (1, 0.1, 1), (2, 0.2, 2), (3, 0.3, 1), (8, None, None)]
    )


def test_louvain_recovers_planted_cliques(frame):
    clique_edges = [
        (a, b, 3)
        for start in (0, 6, 12)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    edges = frame(
        [*clique_edges, (0, 6, 1), (7, 12, 1), (1, 13, 1)],
        "src bigint, dst bigint, weight bigint",
    )
    result = louvain(edges, frame(zip(range(19)), "id bigint"))
    assert dict(
        collect_sorted_rows(graph.summarize_groups(result.labels), "id", "smallest")
    ) == {v: v // 6 * 6 for v in range(19)}


def compute_modularity_and_baseline(spark, data_dir):
    """Return the modularity of the partner communities and the lowest modularity of five greedy NumPy searches."""
    rows = partner_communities(spark, data_dir).collect()
    partner_index = {row.id_parceiro: index for index, row in enumerate(rows)}
    _, edges = run_sql(
        "SELECT DISTINCT id_pedido, a.id_parceiro, b.id_parceiro FROM pedido a JOIN pedido b USING (id_pedido) "
        "WHERE a.id_parceiro <> b.id_parceiro",
        data_dir,
    )
    weights = np.zeros((len(rows), len(rows)))
    for _, a, b in edges:
        weights[partner_index[a], partner_index[b]] += 1 / len(edges)
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    def run_greedy_search(seed):
        labels = np.arange(len(rows))
        gains = modularity_matrix - np.diag(modularity_matrix.diagonal())
        for vertex in np.tile(np.random.default_rng(seed).permutation(len(rows)), 20):
            labels[vertex] = np.bincount(labels, gains[vertex]).argmax()
        return compute_modularity(labels)

    modularity = compute_modularity([row.community for row in rows])
    assert rows[0].modularity == pytest.approx(modularity)
    return modularity, min(map(run_greedy_search, range(5)))


def test_partner_communities_detect_groups_with_shared_orders(spark, rng, tmp_path):
    groups = [range(start, start + 15) for start in range(0, 60, 15)]
    orders = [
        rng.sample(rng.choice(groups) if order_id % 2 else range(60), 3)
        for order_id in range(600)
    ]
    pedido = [
        (order_id, DAY, partner, 1, 1, "1")
        for order_id, partners in enumerate(orders)
        for partner in partners
    ]
    modularity, baseline = compute_modularity_and_baseline(
        spark, write_tables(tmp_path, {"pedido": pedido})
    )
    assert modularity > 0.1 and modularity >= baseline


def test_partner_communities_meet_greedy_baseline_on_random_graph(spark, medium_dir):
    modularity, baseline = compute_modularity_and_baseline(spark, medium_dir)
    assert modularity >= baseline > 0
