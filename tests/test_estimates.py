"""Tests for approximate and iterative queries against exact reference results from NumPy and plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.ml.clusters import cluster_stations
from dockcast.operators.network import connected_components, compute_pagerank
from dockcast.plans import feed, ridership
from dockcast.sources.tables import load_table
from tests.building import make_dataframe, ride
from tests.comparing import assert_rows, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    rides_df = (
        load_table(spark, data_dir, "trip_feed")
        .select("start_station_id", "started_at", "ended_at")
        .dropna()
    )
    for station, started_at, ended_at in collect_sorted_rows(rides_df):
        durations[station].append((ended_at - started_at).total_seconds() / 60)

    estimates = collect_sorted_rows(feed.duration_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        station: len(values) for station, values in durations.items()
    }
    for station, count, *values in estimates:
        for quantile, value in zip((0.01, 0.5, 0.9, 0.99), values):
            ranks = (
                np.flatnonzero(
                    np.isclose(sorted(durations[station]), value, rtol=1e-12, atol=0)
                )
                + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = defaultdict(list)
    for ride_id, started_at, _, origin, destination, *_ in collect_sorted_rows(
        load_table(spark, data_dir, "trip_feed")
    ):
        if started_at:
            route = None if None in (origin, destination) else (origin, destination)
            for period in (
                ("day", f"{started_at:%Y-%m-%d}"),
                ("month", f"{started_at:%Y-%m}"),
                ("all", "all"),
            ):
                rows_by_period[period].append((ride_id, origin, route))

    estimates = collect_sorted_rows(feed.feed_distinct_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for row in estimates:
        exact_counts = [
            len(set(values) - {None}) for values in zip(*rows_by_period[row[:2]])
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def reference_station_ranks(routes: list[tuple]) -> list[tuple]:
    stations = sorted({station for route in routes for station in route})
    num_stations = len(stations)
    ride_counts = np.zeros((num_stations, num_stations), int)
    for origin, destination in routes:
        ride_counts[stations.index(origin), stations.index(destination)] += 1
    edge_weights = np.where(ride_counts.any(axis=1, keepdims=True), ride_counts, 1)
    transition_matrix = edge_weights / edge_weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_stations) - 0.85 * transition_matrix.T,
        np.full(num_stations, 0.15) / num_stations,
    )
    return list(
        zip(
            stations,
            ride_counts.sum(axis=1).tolist(),
            ride_counts.sum(axis=0).tolist(),
            ranks.tolist(),
        )
    )


def test_station_flow_rank_matches_exact_pagerank(spark, data_dir):
    routes = collect_sorted_rows(
        load_table(spark, data_dir, "trips_raw"), "start_station_id", "end_station_id"
    )
    assert_rows(
        ridership.station_flow_rank(spark, data_dir), reference_station_ranks(routes)
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_pagerank_handles_chain_cycle_and_dangling_node(spark):
    routes = [(node, node + 1) for node in range(10)] + [
        (20, 21),
        (21, 20),
        (22, 20),
        (30, 30),
    ]
    assert_rows(
        compute_pagerank(
            make_dataframe(
                spark, "start_station_id BIGINT, end_station_id BIGINT", routes
            )
        ),
        reference_station_ranks(routes),
    )


def test_connected_components_handles_long_chains_with_random_ids(spark):
    nodes = random.Random(8).sample(range(-1000, 1000), 150)
    chains = nodes[:120], nodes[120:148], nodes[148:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(
        connected_components(make_dataframe(spark, "high BIGINT, low BIGINT", edges)),
        expected,
    )


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    counts_by_station = defaultdict(lambda: np.zeros(48))
    for station, started_at in collect_sorted_rows(
        load_table(spark, data_dir, "trips_raw"), "start_station_id", "started_at"
    ):
        counts_by_station[station][
            started_at.hour + 24 * (started_at.weekday() > 4)
        ] += 1
    profiles = {
        station: counts / counts.sum() for station, counts in counts_by_station.items()
    }

    rows = collect_sorted_rows(ridership.station_profile_clusters(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        station: counts.sum() for station, counts in counts_by_station.items()
    }
    cluster_ids = list(dict.fromkeys(row[2] for row in rows))
    assert cluster_ids == ([1, 2, 3, 4] if rows else [])
    centroids = np.array(
        [
            np.mean([profiles[row[0]] for row in rows if row[2] == cluster_id], axis=0)
            for cluster_id in cluster_ids
        ]
    )
    for station, _, assigned_cluster, distance in rows:
        distances = np.linalg.norm(centroids - profiles[station], axis=1)
        assert (
            distance
            == pytest.approx(distances[assigned_cluster - 1])
            == distances.min()
        )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips_df = make_dataframe(
        spark,
        "trips_raw",
        [ride(n, f"2025-06-02 0{n % 2}:00", origin=n) for n in range(1, 6)],
    )
    assert_rows(
        cluster_stations(trips_df), [(n, 1, 2 - n % 2, 0.0) for n in range(1, 6)]
    )
    assert_rows(
        cluster_stations(trips_df.filter(F.col("ride_id") == 4)), [(4, 1, 1, 0.0)]
    )
