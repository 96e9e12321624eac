import random

import numpy as np
import pytest

from kerbstone.operators.graphs import connected_components, pagerank
from kerbstone.plans.trips import queries
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


def compute_stationary_distribution(nodes, edges):
    """Solve for the PageRank stationary distribution using a dense transition matrix."""
    num_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damped_transitions.T,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 240)
    path = nodes[:150]
    star = nodes[150:230]
    cycle = nodes[230:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((cycle[1], cycle[0]), (5000, 5000), (None, path[0])),
    ]
    components_df = connected_components(
        create_df(spark, "source int, target int", edges)
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def test_pagerank_without_broadcast_handles_cycles_and_dangling_nodes(
    spark, no_broadcast
):
    nodes = range(6)
    edges = [(0, 1, 5), (1, 0, 1), (1, 1, 1), (2, 0, 1), (2, 3, 9), (1, 4, 2)]
    edges_df = create_df(spark, "source int, target int, weight int", edges)
    scores_df = pagerank(create_df(spark, "node int", zip(nodes)), edges_df)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        compute_stationary_distribution(nodes, edges), rel=5e-5
    )


def test_zone_pagerank_matches_stationary_distribution(spark, odd_tables):
    with connect_duckdb(odd_tables) as conn:
        known_zones = conn.sql(
            "SELECT location_id FROM taxi_zones WHERE borough <> 'Unknown'"
        )
        zones = [zone for (zone,) in known_zones.fetchall()]
        routes = conn.sql(
            "SELECT pu_location_id, do_location_id FROM fhv_trips"
        ).fetchall()
    edges = [
        (source, target, 1)
        for source, target in routes
        if source in zones and target in zones
    ]
    sources, targets, _ = zip(*edges)

    ranked_df = queries.zone_flow_rank(spark, odd_tables)
    rows = collect_sorted_rows(
        ranked_df, "location_id", "score", "departures", "arrivals"
    )
    assert {row[0]: row[1] for row in rows} == pytest.approx(
        compute_stationary_distribution(zones, edges), rel=1e-4
    )
    assert sum(row[1] for row in rows) == pytest.approx(1, abs=1e-12)
    assert all(
        row[2:] == (sources.count(row[0]), targets.count(row[0])) for row in rows
    )
