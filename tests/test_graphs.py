"""Test the iterative operators against brute-force results on graphs that need many iterations."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest

from roadpulse.operators.components import connected_components
from roadpulse.operators.routes import find_shortest_paths, resolve_alias_chains
from roadpulse.plans.network.journeys import timed_trip_times
from roadpulse.plans.network.tailbacks import queue_lengths
from tests.support import A, B, C, D, parse_datetime, make_reading, collect_sorted_rows

LINKS = "net int, origin string, destination string, cost int"


def make_random_graph():
    rng = random.Random(3)
    nodes = [f"n{index:02d}" for index in range(40)]
    pairs = {*pairwise(nodes), *(tuple(rng.choices(nodes, k=2)) for _ in range(8))}
    return nodes, {pair: rng.randint(1, 9) for pair in sorted(pairs)}


def reference_shortest_path_costs(nodes, edge_costs):
    min_costs = dict(edge_costs)
    for via, start, end in product(nodes, repeat=3):
        if (start, via) in min_costs and (via, end) in min_costs:
            via_cost = min_costs[start, via] + min_costs[via, end]
            min_costs[start, end] = min(via_cost, min_costs.get((start, end), via_cost))
    return {pair: cost for pair, cost in min_costs.items() if pair[0] != pair[1]}


@pytest.mark.parametrize("chunk_edges", [40, 10_000])
def test_connected_components_are_independent_of_chunk_size(spark, chunk_edges):
    nodes = [f"n{index:03d}" for index in range(300)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:299]
    singleton = nodes[299:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        (singleton[0], singleton[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["node", "other"]), chunk_edges
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring, singleton)
        for node in component
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_shortest_paths_match_brute_force_and_list_visited_nodes(spark):
    nodes, edge_costs = make_random_graph()
    rows = [(0, *pair, cost) for pair, cost in edge_costs.items()] + [
        (1, "n39", "n00", 1)
    ]
    edges_df = spark.createDataFrame(rows, LINKS).selectExpr(
        "*", "array(destination) AS via"
    )
    routes = find_shortest_paths(edges_df, ["net"]).collect()
    first_net_routes = [route for route in routes if route.net == 0]
    assert {
        (r.origin, r.destination): r.cost for r in first_net_routes
    } == reference_shortest_path_costs(nodes, edge_costs)
    assert len(routes) == len(first_net_routes) + 1
    for route in first_net_routes:
        assert route.via[-1] == route.destination
        assert (
            sum(edge_costs[pair] for pair in pairwise([route.origin, *route.via]))
            == route.cost
        )


def test_shortest_paths_can_be_restricted_to_given_origins(spark):
    nodes, edge_costs = make_random_graph()
    edges_df = spark.createDataFrame(
        [(0, *pair, cost) for pair, cost in edge_costs.items()], LINKS
    )
    origins_df = spark.createDataFrame(
        [(0, "n00"), (0, "n00")], "net int, origin string"
    )
    expected = [
        (*pair, cost)
        for pair, cost in reference_shortest_path_costs(nodes, edge_costs).items()
        if pair[0] == "n00"
    ]
    routes_df = find_shortest_paths(edges_df, ["net"], origins_df)
    assert collect_sorted_rows(routes_df, "origin", "destination", "cost") == sorted(
        expected
    )


def test_aliases_resolve_transitively_and_cycles_resolve_to_null(spark):
    chain = [f"c{index:02d}" for index in range(38)]
    cyclic_aliases = [
        ("into", "x"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("self", "self"),
    ]
    aliases_df = spark.createDataFrame(
        [*pairwise(chain), *cyclic_aliases], "old_id string, new_id string"
    )
    expected = [
        (old_id, chain[-1], len(chain) - 1 - index)
        for index, old_id in enumerate(chain[:-1])
    ]
    expected += sorted((old_id, None, None) for old_id, _ in cyclic_aliases)
    assert collect_sorted_rows(resolve_alias_chains(aliases_df)) == expected


def test_trip_uses_segment_speed_at_entry_hour(spark, make_data):
    data = make_data(
        readings=[
            make_reading("2020/03/09 23:00", A, B, speed=4.0),
            make_reading("2020/03/09 23:00", B, C, speed=100.0),
            make_reading("2020/03/10 00:00", B, C, speed=0.125),
            make_reading("2020/03/11 16:00", C, D, speed=50.0),
        ]
    )
    trip_df = timed_trip_times(spark, data).filter(f"origin = '{A}'")
    assert collect_sorted_rows(trip_df) == [
        (A, parse_datetime("2020-03-09 23:00"), D, 3, 15.0, 75.0 + 2400.0 + 6.0)
    ]


def test_trip_ends_before_revisiting_a_station(spark, make_data):
    data = make_data(
        readings=[make_reading(start=a, end=b) for a, b in pairwise((A, B, C, D, B))]
    )
    trips = collect_sorted_rows(
        timed_trip_times(spark, data), "origin", "destination", "segments"
    )
    assert trips == [(A, D, 3), (B, D, 2), (C, B, 2), (D, C, 2)]


def test_queue_lengths_avoids_pairwise_search_at_high_degree_node(spark, make_data):
    hub, spokes = "01F5000S", range(3000)
    edges = [(f"01F{n:04d}S", hub) for n in spokes] + [
        (hub, f"01H{n:04d}S") for n in spokes
    ]
    data = make_data(
        readings=[make_reading(start=start, end=end, speed=30) for start, end in edges]
    )
    assert (
        collect_sorted_rows(queue_lengths(spark, data), "segments", "depth")
        == [(3001, 1)] * 3000
    )


def test_segment_upstream_of_fork_belongs_to_both_queues(spark, make_data):
    segment_speeds = {(A, B): 10.0, (B, C): 20.0, (B, D): 30.0, (D, D): 40.0}
    data = make_data(
        readings=[
            make_reading(start=a, end=b, speed=speed)
            for (a, b), speed in segment_speeds.items()
        ]
    )
    queues = collect_sorted_rows(queue_lengths(spark, data).drop("slot"))
    assert queues == [(f"{B}-{C}", 2, 1, 10.0), (f"{D}-{D}", 3, 2, 10.0)]
