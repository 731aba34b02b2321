"""Test the graph algorithms against dense linear algebra reference implementations."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokehouse.graph import queries
from spokehouse.graph.components import connected_components
from spokehouse.graph.paths import all_shortest_paths
from spokehouse.graph.ranking import compute_pagerank
from spokehouse.sources.scratch import literal_table
from tests.samples import ride, station
from tests.support import get_sample_data_dir, query, values, write_data_folder

ROUTES_SQL = """
    SELECT start_station_id a, end_station_id b, count(*) FROM raw_rides
    WHERE a NOTNULL AND b NOTNULL GROUP BY ALL"""
ZONES_SQL = "SELECT station_id, min(upper(zona)) FROM raw_stations GROUP BY 1"


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    return nodes, weights


def compute_exact_scores(edges):
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-9)


def modularity(weights, labels):
    degrees = weights.sum(axis=1)
    labels = np.asarray(labels)
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    return modularity_matrix[labels[:, None] == labels].sum() / degrees.sum()


def test_station_rank_matches_stationary_distribution(spark, folders):
    edges = query(folders["typical"], ROUTES_SQL).fetchall()
    ranked_df = queries.station_rank(spark, folders["typical"])
    nodes, weights = build_adjacency_matrix(edges)
    assert dict(values(ranked_df, "station_id", "score")) == compute_exact_scores(edges)
    departures = weights.sum(axis=1)
    arrivals = weights.sum(axis=0)
    assert values(ranked_df.drop("score")) == list(zip(nodes, departures, arrivals))


@pytest.mark.parametrize(
    "links",
    [
        [(1, 1, 3)],
        [(1, 2, 1), (2, 3, 1)],
        [
            *((n, (n + 1) % 12, 1) for n in range(12)),
            (20, 0, 5),
            (20, 21, 1),
            (30, 30, 1),
        ],
    ],
    ids=["loop", "dead end", "cycle and island"],
)
def test_pagerank_matches_exact_scores_on_poorly_mixing_graphs(spark, links):
    scores_df = compute_pagerank(
        literal_table(spark, links, "source long, target long, weight long")
    )
    assert dict(scores_df.collect()) == compute_exact_scores(links)


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    groups = [list(range(200)), shuffled_nodes, list(range(2000, 2100))]
    edges = [
        *pairwise(groups[0]),
        *pairwise(shuffled_nodes),
        *((2050, leaf) for leaf in groups[2]),
    ]
    nodes_by_component = {}
    components_df = connected_components(
        literal_table(spark, edges, "source long, target long")
    )
    for node, component in values(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == list(map(sorted, groups))


def test_shortest_paths_minimize_length_then_hop_count(spark):
    edges = [(1, 2, 1), (2, 3, 1), (3, 4, 1), (1, 3, 2), (1, 4, 9), (4, 3, 5)]
    paths_df = all_shortest_paths(
        literal_table(spark, edges, "source long, target long, length long")
    )
    assert values(paths_df) == [
        (1, 2, 1, 1),
        (1, 3, 2, 1),
        (1, 4, 3, 2),
        (2, 3, 1, 1),
        (2, 4, 2, 2),
        (3, 4, 1, 1),
        (4, 3, 5, 1),
    ]


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_community_modularity_is_locally_optimal_and_at_least_zone_baseline(
    spark, folders, tables
):
    data_dir = folders.get(tables) or get_sample_data_dir(tables)
    nodes, weights = build_adjacency_matrix(
        query(data_dir, f"FROM ({ROUTES_SQL}) WHERE a <> b").fetchall()
    )
    weights += weights.T
    zones = dict(query(data_dir, ZONES_SQL).fetchall())
    zone_labels = [
        f"alone {node}" if zones.get(node) is None else zones[node] for node in nodes
    ]

    rows = values(queries.station_communities(spark, data_dir))
    ids, degrees, labels, scores, zone_scores = map(list, zip(*rows))
    assert (ids, degrees) == (nodes, weights.sum(axis=1).tolist())
    assert all(ids[labels.index(label)] == label for label in labels)
    assert scores == pytest.approx([modularity(weights, labels)] * len(ids))
    assert zone_scores == pytest.approx([modularity(weights, zone_labels)] * len(ids))
    assert scores[0] >= max(zone_scores[0], 0)
    for index in range(len(ids)):
        for new_label in set(labels):
            candidate_labels = [*labels[:index], new_label, *labels[index + 1 :]]
            assert modularity(weights, candidate_labels) <= scores[0] + 0.001


def test_detects_communities_within_single_zone(spark, tmp_path):
    routes = [*combinations(range(1, 5), 2), *combinations(range(5, 9), 2), (4, 5)]
    data_dir = write_data_folder(
        tmp_path,
        raw_rides=[ride(start_station_id=a, end_station_id=b) for a, b in routes],
        raw_stations=[station(station_id) for station_id in range(1, 9)],
    )
    assert (
        values(queries.station_communities(spark, data_dir), "community_id")
        == [1] * 4 + [5] * 4
    )
