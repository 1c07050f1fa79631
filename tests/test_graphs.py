"""Test graph operators against Python reference implementations using BFS and linear algebra."""

import random
from itertools import pairwise

import numpy as np

from offblock.analytics import queries
from offblock.operators.graphs import (
    connected_components,
    earliest_arrivals,
    hop_counts,
)
from offblock.operators.pagerank import pagerank
from tests.builders import make_df
from tests.comparison import assert_same_rows, fetch_duckdb_rows


def compute_shortest_distances(edges: list[tuple], source) -> dict:
    distances, frontier = {source: 0}, {source}
    while frontier := {
        dst for src, dst in edges if src in frontier and dst not in distances
    }:
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def compute_exact_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores.tolist(), strict=True))


def test_hop_counts_with_more_sources_than_bits_per_word(spark):
    rng = random.Random(6)
    graphs = {
        "wide": [(src, rng.randrange(140)) for src in range(130) for _ in range(6)],
        "loop": [(1, 2), (2, 3), (3, 1), (3, 1), (3, 4)],
    }
    expected = [
        (name, source, target, hops)
        for name, edges in graphs.items()
        for source in {src for src, _ in edges}
        for target, hops in compute_shortest_distances(edges, source).items()
        if hops
    ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = make_df(spark, rows, "g string, source long, target long")
    assert_same_rows(hop_counts(edges, ["g"]), expected)


def test_connected_components_on_long_chain_and_sparse_graph(spark):
    rng = random.Random(7)
    graphs = {
        "chain": list(pairwise(rng.sample(range(60), 60))),
        "scattered": [tuple(rng.sample(range(60), 2)) for _ in range(30)],
    }
    expected = [
        (
            name,
            node,
            min(
                compute_shortest_distances(
                    [*edges, *(edge[::-1] for edge in edges)], node
                )
            ),
        )
        for name, edges in graphs.items()
        for node in {endpoint for edge in edges for endpoint in edge}
    ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = make_df(spark, rows, "g string, source long, target long")
    assert_same_rows(connected_components(edges, ["g"]), expected)


def test_connected_components_on_star_graph_with_auto_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [("g", 150, spoke) for spoke in range(300)] + [("g", 400, 401)]
    expected = [("g", node, 0) for node in range(300)] + [
        ("g", 400, 400),
        ("g", 401, 400),
    ]
    edges = make_df(spark, rows, "g string, source long, target long")
    assert_same_rows(connected_components(edges, ["g"]), expected)


def test_earliest_arrival_need_not_use_fewest_legs(spark):
    legs = [
        (1, "hub", "far", 0, 500),
        (1, "hub", "near", 0, 100),
        (1, "near", "far", 130, 200),
        (1, "near", "just missed", 129, 150),
        (1, "far", "west", 230, 220),
        (1, "far", "hub", 300, 400),
        (2, "near", "far", 130, 200),
    ]
    legs_df = make_df(
        spark, legs, "day int, source string, target string, departure int, arrival int"
    )
    expected = [(1, "near", 100, 1), (1, "far", 200, 1), (1, "west", 220, 3)]
    assert_same_rows(earliest_arrivals(legs_df, ["day"], "hub", change=30), expected)


def test_pagerank_with_dangling_node_disconnected_component_and_cycle(spark):
    edges = [
        ("a", "b", 900),
        ("b", "a", 1),
        ("b", "end", 2),
        ("x", "y", 1),
        ("y", "x", 5),
    ]
    edges += [("a", "r0", 1), *((f"r{n}", f"r{(n + 1) % 5}", 1) for n in range(5))]
    scores = pagerank(
        make_df(spark, edges, "source string, target string, weight long")
    )
    assert_same_rows(scores, compute_exact_pagerank(edges).items())


def test_airport_pagerank_matches_exact_solution(spark, odd_dir):
    routes = fetch_duckdb_rows(
        odd_dir,
        """SELECT origin, dest, count(*) FROM flights
        WHERE cancelled = 0 AND diverted = 0 AND origin <> dest GROUP BY ALL""",
    )
    expected = [
        (
            code,
            *(
                sum(route[2] for route in routes if route[endpoint] == code)
                for endpoint in (0, 1)
            ),
            score,
        )
        for code, score in compute_exact_pagerank(routes).items()
    ]
    assert_same_rows(queries.airport_pagerank(spark, odd_dir), expected)
