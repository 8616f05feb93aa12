"""Test nearest-neighbour search and iterative graph algorithms against reference implementations."""

import math
import random

import numpy as np
import pytest

from crosswind.catalog import Catalog
from crosswind.operators import graphs, network
from crosswind.operators.nearest import nearest
from tests.helpers import make_df, collect_sorted_rows


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(haversine)))


@pytest.mark.parametrize(("count", "targets_kept"), [(1, None), (4, None), (3, 2)])
def test_nearest_handles_clusters_poles_and_antimeridian(spark, count, targets_kept):
    rng = random.Random(count)

    def generate_points():
        scattered = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
        clustered = [(rng.gauss(40, 0.001), rng.gauss(-74, 0.001)) for _ in range(40)]
        return list(
            enumerate(
                [
                    *clustered,
                    *scattered,
                    *[(10.0, 10.0)] * 9,
                    (90.0, 0.0),
                    (0.0, rng.choice([-1, 1]) * 179.99),
                ]
            )
        )

    points = generate_points()
    targets = generate_points()[:targets_kept]
    result_df = nearest(
        make_df(
            spark,
            "point int, latitude double, longitude double",
            [(-1, None, None)] + [(n, *pos) for n, pos in points],
        ),
        ["point"],
        make_df(
            spark,
            "target int, latitude double, longitude double",
            [(n, *pos) for n, pos in targets],
        ),
        ["target"],
        count,
    )
    expected = [
        (n, m)
        for n, pos in points
        for m, _ in sorted(targets, key=lambda target: haversine_km(pos, target[1]))[
            :count
        ]
    ]
    assert collect_sorted_rows(result_df, "point", "target") == [
        (-1, None),
        *sorted(expected),
    ]


def test_connected_components_span_multiple_chunks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    edges_df = make_df(
        spark, "source bigint, target bigint", rng.sample(edges, len(edges))
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )
    assert (
        collect_sorted_rows(graphs.connected_components(edges_df, links_per_chunk=50))
        == expected
    )


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_page_rank_handles_dangling_nodes(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(30)]
    scores_df = graphs.page_rank(
        make_df(spark, "source string, target string, weight int", edges)
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        exact_page_rank(edges), abs=1e-9
    )


@pytest.fixture(scope="module")
def flagged(spark, small_dir):
    return Catalog(spark, small_dir).flagged_flights


def test_delay_sources_match_exact_page_rank(flagged):
    routes = collect_sorted_rows(
        flagged.where("bad_wx_flag = 1 AND delayed AND origin != dest"),
        "origin",
        "dest",
    )
    result = network.rank_delay_sources(flagged).collect()
    expected = exact_page_rank([(dest, origin, 1) for origin, dest in routes])
    assert {row.airport: row.score for row in result} == pytest.approx(
        expected, abs=1e-9
    )
    for row in result:
        assert [row.delays_sent, row.delays_received] == [
            sum(route[endpoint] == row.airport for route in routes)
            for endpoint in (0, 1)
        ]


def test_most_probable_paths_prefer_higher_probability_over_fewer_hops(spark):
    edges = [(n, n + 1, 0.99) for n in range(9)] + [
        (0, 9, 0.9),
        (9, 0, 0.5),
        (20, 21, 0.5),
    ]
    paths_df = graphs.find_most_probable_paths(
        make_df(spark, "source int, target int, chance double", edges),
        make_df(spark, "node int", [(0,)]),
    )
    assert collect_sorted_rows(paths_df, "node", "chance", "previous") == [
        (n, pytest.approx(0.99**n), n - 1 if n else None) for n in range(10)
    ]


def test_reliable_connections_match_bellman_ford(flagged):
    flights = (
        flagged.where("origin != dest")
        .select("origin", "dest", "bad_wx_flag", "arr_delay")
        .toPandas()
    )
    hub = flights.groupby("origin").size().idxmax()
    delays_by_route = (
        flights[flights.bad_wx_flag == 1].groupby(["origin", "dest"]).arr_delay
    )
    edge_probs = delays_by_route.apply(
        lambda delays: ((delays <= 30).sum() + 1) / (len(delays) + 2)
    ).to_dict()
    best_probs = {hub: 1.0}
    for _ in edge_probs:
        for (origin, dest), prob in edge_probs.items():
            if best_probs.get(origin, 0) * prob > best_probs.get(dest, 0):
                best_probs[dest] = best_probs[origin] * prob

    result = network.find_reliable_connections(flagged).collect()
    assert {hub: 1.0, **{row.airport: row.chance for row in result}} == pytest.approx(
        best_probs
    )
    for row in result:
        assert row.hub == hub != row.airport
        assert best_probs[row.previous_airport] * edge_probs[
            row.previous_airport, row.airport
        ] == pytest.approx(row.chance)


def test_network_operators_handle_empty_input(flagged):
    assert network.rank_delay_sources(flagged.limit(0)).isEmpty()
    assert network.find_reliable_connections(flagged.limit(0)).isEmpty()
