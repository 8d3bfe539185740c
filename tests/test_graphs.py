"""Test the graph jobs against NumPy reference computations."""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import query_rows, to_tuples
from tests.made_up import make_trip
from tripmart.graphs.communities import Graph, zone_communities
from tripmart.graphs.flow_rank import zone_flow_rank
from tripmart.graphs.travel_times import zone_travel_times

ROUTE_COUNTS_SQL = (
    "SELECT pickup_location_id, dropoff_location_id, count(*) FROM facts GROUP BY ALL"
)


@pytest.fixture(scope="module", autouse=True)
def several_partitions(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_route_trips(
    origin: int, destination: int, count: int = 1, minutes: float = 10
) -> list[dict]:
    return [
        make_trip(minutes=minutes, pulocationid=origin, dolocationid=destination)
    ] * count


def make_zones(count: int, borough=lambda zone_id: "All") -> list[tuple]:
    return [
        (zone_id, borough(zone_id), f"Zone {zone_id}")
        for zone_id in range(1, count + 1)
    ]


def build_adjacency_matrix(routes: list[tuple]) -> tuple[list[int], np.ndarray]:
    zone_ids = sorted({zone_id for route in routes for zone_id in route[:2]})
    adjacency = np.zeros((len(zone_ids), len(zone_ids)))
    for origin, destination, count in routes:
        adjacency[zone_ids.index(origin), zone_ids.index(destination)] = count
    return zone_ids, adjacency


def assert_exact_page_rank(spark, folder, damping=0.85):
    zone_ids, adjacency = build_adjacency_matrix(query_rows(folder, ROUTE_COUNTS_SQL))
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(zone_ids)
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(zone_ids)) - damping * transition_matrix.T,
        np.full(len(zone_ids), (1 - damping) / len(zone_ids)),
    )

    rows = sorted(to_tuples(zone_flow_rank(spark, folder, damping)))
    assert [row[:2] for row in rows] == list(zip(zone_ids, out_degrees.ravel()))
    assert [row[2] for row in rows] == pytest.approx(expected_ranks, abs=1e-10)


def test_flow_rank_matches_exact_page_rank(spark, usual_tables):
    assert_exact_page_rank(spark, usual_tables)


def test_flow_rank_converges_with_dangling_nodes_self_loops_and_cycles(spark, deliver):
    trips = (
        make_route_trips(1, 2, 5)
        + make_route_trips(1, 3)
        + make_route_trips(1, 4)
        + make_route_trips(4, 4)
        + make_route_trips(5, 6)
        + make_route_trips(6, 5)
        + make_route_trips(2, 5)
    )
    assert_exact_page_rank(spark, deliver(trips, zone_lookup=make_zones(7)))


def test_travel_times_find_multi_hop_shortest_paths(spark, deliver):
    chain_trips = [
        trip
        for origin, destination in pairwise(range(1, 13))
        for trip in make_route_trips(origin, destination, 3, minutes=2)
    ]
    direct_trips = (
        make_route_trips(1, 3, 3, minutes=4)
        + make_route_trips(1, 12, 3, minutes=60)
        + make_route_trips(2, 12, 2, minutes=1)
    )
    folder = deliver(chain_trips + direct_trips, zone_lookup=make_zones(12))
    travel_times = {
        row[:2]: row[2:] for row in to_tuples(zone_travel_times(spark, folder))
    }
    assert set(travel_times) == set(combinations(range(1, 13), 2))
    assert travel_times[1, 3] == (Decimal(4), 1, Decimal(4))
    assert travel_times[1, 12] == (Decimal(22), 10, Decimal(60))
    assert travel_times[2, 12] == (Decimal(20), 10, None)


def assert_valid_communities(rows: list[tuple], folder: str):
    zone_ids, adjacency = build_adjacency_matrix(
        [
            route
            for route in query_rows(folder, ROUTE_COUNTS_SQL)
            if route[0] != route[1]
        ]
    )
    weights = adjacency + adjacency.T
    degrees = weights.sum(axis=1)
    assert [row[:2] for row in rows] == list(zip(zone_ids, degrees))
    labels = np.array([row[2] for row in rows])
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(assignments: np.ndarray) -> float:
        return modularity_matrix[assignments[:, None] == assignments].sum()

    borough_by_zone = dict(
        query_rows(folder, "SELECT location_id, borough FROM locations")
    )
    actual_modularity = compute_modularity(labels)
    assert (
        actual_modularity
        >= compute_modularity(
            np.array([borough_by_zone[zone_id] for zone_id in zone_ids])
        )
        - 1e-12
    )
    for community in set(labels):
        member_mask = labels == community
        assert community == min(np.array(zone_ids)[member_mask])
        one_hop_reachability = (
            weights[np.ix_(member_mask, member_mask)] + np.eye(member_mask.sum())
        ) > 0
        assert np.linalg.matrix_power(one_hop_reachability, member_mask.sum()).all()
        candidate_masks = [labels == label for label in set(labels)] + list(
            np.eye(len(zone_ids), dtype=bool)
        )
        assert (
            max(
                compute_modularity(np.where(mask, community, labels))
                for mask in candidate_masks
            )
            <= actual_modularity + 0.001
        )


def test_communities_are_connected_and_locally_optimal(spark, usual_tables):
    assert_valid_communities(
        sorted(to_tuples(zone_communities(spark, usual_tables))), usual_tables
    )


def test_communities_recover_planted_partition_regardless_of_row_order(spark, deliver):
    cliques = [range(1, 6), range(6, 11), range(11, 16)]
    trips = [
        trip
        for clique in cliques
        for pair in combinations(clique, 2)
        for trip in make_route_trips(*pair, 4)
    ]
    trips += (
        make_route_trips(5, 6)
        + make_route_trips(10, 11)
        + make_route_trips(16, 17)
        + make_route_trips(18, 18, 9)
    )
    expected = [1] * 5 + [6] * 5 + [11] * 5 + [16] * 2
    for seed in range(2):
        random.Random(seed).shuffle(trips)
        folder = deliver(
            trips,
            zone_lookup=make_zones(
                18, borough=lambda zone_id: f"Borough {zone_id % 2}"
            ),
        )
        rows = sorted(to_tuples(zone_communities(spark, folder)))
        assert [row[2] for row in rows] == expected
        assert_valid_communities(rows, folder)


def test_disconnected_community_is_split_into_components(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 3, 1)]
    with Graph.of(
        spark.createDataFrame(edges, "node long, neighbour long, weight long")
    ) as graph:
        single_community_df = graph.singletons().selectExpr(
            "node", "degree", "9L AS community", "4L AS community_degree"
        )
        members_df = graph.communities_from(single_community_df)
    assert dict(to_tuples(members_df.select("node", "community"))) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
    }


@pytest.mark.parametrize("job", [zone_flow_rank, zone_communities])
def test_empty_input_returns_empty_result(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
