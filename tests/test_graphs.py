"""Tests comparing graph algorithms and order statistics with brute-force reference implementations."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest

from meterhouse.analytics import communities, network
from meterhouse.analytics.queries import fastest_zone_paths, zone_communities, zone_rank
from meterhouse.columns import ROUTE_COLUMNS, TIME_COLUMNS
from meterhouse.operators.components import connected_components
from meterhouse.operators.ranks import exact_percentiles
from meterhouse.operators.staging import rename_trips
from meterhouse.resends.jitter import group_near_duplicates
from tests.comparison import run_duckdb_query
from tests.records import MONDAY, make_raw_trips, make_record, values

ROUTE_COUNTS_SQL = "select pickup_location_id, dropoff_location_id, count(*) from rides where {} group by all"


def to_adjacency_matrix(edges, fill_value=0.0):
    """Return the sorted nodes and weighted adjacency matrix for ``edges``."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, weight in edges:
        matrix[nodes.index(src), nodes.index(dst)] = weight
    return nodes, matrix


def make_rides_from_edges(spark, edges):
    routes = [edge[:2] for edge in edges for _ in range(edge[2])]
    return spark.createDataFrame(
        routes, "pickup_location_id long, dropoff_location_id long"
    )


def brute_force_components(nodes, are_adjacent):
    groups = []
    for node in nodes:
        connected = [
            group
            for group in groups
            if any(are_adjacent(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            [node, *itertools.chain(*connected)]
        ]
    return groups


def assert_is_page_rank(actual_df, edges):
    zones, weights = to_adjacency_matrix(edges)
    out_degree = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * weights / out_degree.clip(1) + 0.15 / len(zones),
        1 / len(zones),
    )
    ids, scores, departures, arrivals = zip(
        *values(actual_df, "location_id", "score", "departures", "arrivals")
    )
    assert list(ids) == zones
    assert (
        np.abs(scores - np.linalg.matrix_power(transition_matrix, 1024)[0]).sum()
        <= 1e-9
    )
    assert (departures, arrivals) == (
        tuple(weights.sum(axis=1)),
        tuple(weights.sum(axis=0)),
    )


def test_zone_rank_matches_stationary_distribution(spark, folder):
    edges = run_duckdb_query(
        folder,
        ROUTE_COUNTS_SQL.format(
            "pickup_location_id is not null and dropoff_location_id is not null"
        ),
    )
    assert_is_page_rank(zone_rank(spark, folder), edges)


def test_zone_rank_converges_with_cycles_self_loops_and_dangling_nodes(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 1), (3, 4, 5), (5, 5, 2), (6, 3, 1)]
    assert_is_page_rank(network.zone_rank(make_rides_from_edges(spark, edges)), edges)


def assert_are_fastest_paths(actual_df, edges):
    zones, cost = to_adjacency_matrix(
        [(src, dst, seconds * 1000 + 1) for src, dst, seconds in edges], np.inf
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    assert values(actual_df, *actual_df.columns) == [
        (src, dst, *divmod(cost[i, j], 1000), direct_seconds.get((src, dst)))
        for (i, src), (j, dst) in itertools.permutations(enumerate(zones), 2)
        if cost[i, j] < np.inf
    ]


def test_fastest_paths_use_median_travel_times(spark, folder):
    edges = run_duckdb_query(
        folder,
        """select pickup_location_id, dropoff_location_id, list(seconds order by seconds)[(count(*) + 1) // 2]
        from (select *, date_diff('microsecond', pickup_datetime, dropoff_datetime) // 1000000 as seconds from rides)
        where pickup_location_id != dropoff_location_id and seconds >= 60
        group by all having count(*) >= 3""",
    )
    assert_are_fastest_paths(fastest_zone_paths(spark, folder), edges)


def test_fastest_paths_minimize_time_then_hop_count(spark):
    edges = [(zone, zone + 1, 60) for zone in range(21)] + [
        (0, 21, 1261),
        (3, 9, 360),
        (21, 0, 60),
        (50, 51, 70),
    ]
    edges_df = spark.createDataFrame(
        edges, "from_location_id long, to_location_id long, seconds long"
    )
    assert_are_fastest_paths(network.fastest_paths(edges_df), edges)


def modularity(weights, labels):
    normalized = weights / weights.sum()
    return (normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0)))[
        np.equal.outer(labels, labels)
    ].sum()


def assert_communities_converged(actual_df, edges):
    zones, directed_weights = to_adjacency_matrix(edges)
    weights = directed_weights + directed_weights.T
    ids, ride_counts, labels, reported_modularity = map(
        np.array, zip(*values(actual_df, *actual_df.columns))
    )
    assert (list(ids), list(ride_counts)) == (zones, list(weights.sum(axis=0)))
    assert all(label == ids[labels == label].min() for label in set(labels))
    assert reported_modularity == pytest.approx(modularity(weights, labels), abs=1e-9)
    moves = [
        np.where(ids == zone, label, labels)
        for zone in zones
        for label in {*labels, -1}
    ]
    merges = [
        np.where(labels == src, dst, labels)
        for src, dst in itertools.combinations(set(labels), 2)
    ]
    assert (
        max(modularity(weights, candidate) for candidate in moves + merges)
        <= reported_modularity[0] + 1e-8
    )
    return weights, labels


def test_no_move_or_merge_improves_modularity(spark, folder):
    edges = run_duckdb_query(
        folder, ROUTE_COUNTS_SQL.format("pickup_location_id != dropoff_location_id")
    )
    assert_communities_converged(zone_communities(spark, folder), edges)


def test_communities_maximize_modularity_on_small_graph(spark):
    rng = random.Random(3)
    edges = [(*rng.sample(range(7), 2), rng.randint(1, 9)) for _ in range(14)]
    edges = list({edge[:2]: edge for edge in edges}.values())
    weights, labels = assert_communities_converged(
        communities.zone_communities(make_rides_from_edges(spark, edges)), edges
    )
    all_labelings = itertools.product(*(range(i + 1) for i in range(len(labels))))
    assert modularity(weights, labels) == pytest.approx(
        max(modularity(weights, candidate) for candidate in all_labelings)
    )


def test_sparsely_connected_cliques_form_separate_communities(spark):
    edges = [
        (a, b, 5) for a, b in itertools.combinations(range(12), 2) if a // 4 == b // 4
    ] + [(0, 4, 1), (4, 8, 1)]
    actual_df = communities.zone_communities(make_rides_from_edges(spark, edges))
    _, labels = assert_communities_converged(actual_df, edges)
    assert list(labels) == [0] * 4 + [4] * 4 + [8] * 4


@pytest.mark.parametrize("contractions", [0, 2])
def test_connected_components_handles_shuffled_chain_star_and_self_loop(
    spark, contractions
):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    components_df = connected_components(
        small_batch_session.createDataFrame(edges, "a long, b long"), contractions
    )
    actual = values(components_df, "node", "root")
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]


@pytest.mark.parametrize("tolerance", [timedelta(seconds=1), timedelta(microseconds=4)])
def test_near_duplicate_groups_match_pairwise_comparison(spark, tolerance):
    rng = random.Random(0)
    tile_size = 256 * tolerance
    tile_start = MONDAY - (MONDAY - MONDAY.min) % tile_size
    trips = [
        (origin, *(base_time + rng.randint(-14, 14) * tolerance / 4 for _ in range(2)))
        for origin in range(40)
        for base_time in (tile_start, tile_start + tile_size / 2)
        for _ in range(rng.randint(1, 14))
    ]

    def are_near_duplicates(left, right):
        return (
            left[0] == right[0]
            and abs(left[1] - right[1]) <= tolerance
            and abs(left[2] - right[2]) <= tolerance
        )

    raw_df = make_raw_trips(
        spark,
        *(
            make_record(pickup, dropoff=dropoff, origin=origin)
            for origin, pickup, dropoff in trips
        ),
    )
    columns = (
        "pickup_location_id",
        "pickup_datetime",
        "dropoff_datetime",
        "record_count",
        "key_count",
    )
    expected = [
        (*min(group), len(group), len(set(group)))
        for group in brute_force_components(trips, are_near_duplicates)
    ]
    assert values(
        group_near_duplicates(rename_trips(raw_df), tolerance), *columns
    ) == sorted(expected)


def test_long_chain_of_near_duplicates_forms_one_group(spark):
    shifted_exprs = [
        f"{column} + id * interval 700 milliseconds as {column}"
        for column in TIME_COLUMNS
    ]
    duplicates_df = rename_trips(make_raw_trips(spark, make_record())).selectExpr(
        "*", "explode(sequence(0, 19999)) as id"
    )
    groups_df = group_near_duplicates(
        duplicates_df.selectExpr(
            "vendor_id", *shifted_exprs, *ROUTE_COLUMNS, "source_filename"
        )
    )
    assert values(groups_df, "pickup_datetime", "key_count") == [(MONDAY, 20_000)]


def test_percentiles_are_exact_with_ties_and_small_groups(spark):
    rng = random.Random(0)
    groups = {
        None: [rng.lognormvariate(2, 1) for _ in range(3000)],
        "crowded": [10 + rng.random() / 1000 for _ in range(500)] + [10.0] * 500,
        "one": [0.001],
        "two": [1.0, 1e6],
    }
    df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], "kind string, x double"
    )
    actual = exact_percentiles(
        df, ["kind"], "x", {"low": 0.1, "middle": 0.5, "top": 1.0}
    ).collect()
    assert {row.kind: row[2:] for row in actual} == {
        name: pytest.approx(tuple(np.quantile(numbers, [0.1, 0.5, 1])), rel=1e-12)
        for name, numbers in groups.items()
    }
