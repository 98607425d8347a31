"""Graph algorithms with stations as nodes and routes as edges. Rides are aggregated by route once and reused."""

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators.planning import lookup
from dockcast.operators.ridership import count_rides_by_route
from dockcast.scratch import materialize

_STEPS_PER_CYCLE = 8
# Extrapolation can stall on some graphs. After this many cycles, use plain power iteration, which always converges.
_EXTRAPOLATED_CYCLES = 12


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each station's ride-weighted PageRank as ``flow_share``, with its departures and arrivals.

    Dangling nodes (stations without departures) distribute their rank uniformly, as teleportation does. The ranks
    therefore solve ``score = 1 + damping * incoming score``, normalized to sum to 1, so an iteration needs no
    global aggregate. Their L1 error is at most ``tolerance``.
    """
    routes = materialize(count_rides_by_route(trips), "routes")
    stations = _aggregate_station_flows(routes)
    transitions = lookup(
        routes.withColumnRenamed("start_station_id", "station_id"),
        stations,
        ["station_id"],
    ).select(
        "station_id",
        F.col("end_station_id").alias("receiver"),
        (damping * F.col("rides") / F.col("departures")).alias("share"),
    )
    # A self-loop with a null share carries each station's previous scores into the next iteration.
    self_loops = stations.select("station_id", F.col("station_id").alias("receiver"))
    edges = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "edges"
    )

    # Shuffle the edges only once. A checkpoint preserves its partitioning only when AQE is disabled.
    num_partitions = max(edges.rdd.getNumPartitions(), 1)
    no_aqe_session = trips.sparkSession.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    partitioned_edges = (
        _read_in_session(no_aqe_session, edges).repartition("station_id").checkpoint()
    )
    ranks = materialize(
        _iterate_until_converged(partitioned_edges, damping, tolerance), "ranks"
    )
    return stations.join(_read_in_session(trips.sparkSession, ranks), "station_id")


def find_rebalancing_zones(trips: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Find connected components of stations that send each other at least ``min_share`` of their departures."""
    routes = materialize(count_rides_by_route(trips), "routes")
    stations = _aggregate_station_flows(routes)
    src = F.col("station_id")
    dst = F.col("end_station_id")
    mutual_edges = (
        lookup(
            routes.withColumnRenamed("start_station_id", "station_id"),
            stations,
            ["station_id"],
        )
        .filter((src != dst) & (F.col("rides") / F.col("departures") >= min_share))
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .count()
        .filter(F.col("count") == 2)
        .select("high", "low")
        .checkpoint()
    )
    endpoints = mutual_edges.select(
        F.explode(F.array("high", "low")).alias("station_id"), F.lit(1).alias("link")
    )
    roots = connected_components(mutual_edges).toDF("station_id", "root")
    zone_members = (
        stations.select("station_id")
        .unionByName(endpoints, allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            F.coalesce(F.min("root"), src).alias("zone_id"),
            F.count("link").alias("links"),
        )
    )
    zone_sizes = zone_members.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return lookup(zone_members, zone_sizes, ["zone_id"]).select(
        "station_id", "zone_id", "zone_size", "links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite undirected edges ``(high, low)`` until each node points to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so a chain of n nodes takes about log n iterations rather than n.
    """
    while not _is_star_forest(edges):
        symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
        large_star_edges = (
            _with_smallest_neighbour(symmetric_edges)
            .filter(F.col("other") > F.col("node"))
            .select(
                F.col("other").alias("node"), F.least("node", "smallest").alias("other")
            )
        )
        edges = (
            _with_smallest_neighbour(large_star_edges)
            .select(
                F.explode(F.array("node", "other")).alias("high"),
                F.col("smallest").alias("low"),
            )
            .filter(F.col("high") != F.col("low"))
            .distinct()
        )
        edges = materialize(edges, "components")
    return edges


def _read_in_session(spark: SparkSession, materialized: DataFrame) -> DataFrame:
    return spark.read.schema(materialized.schema).parquet(*materialized.inputFiles())


def _aggregate_station_flows(routes: DataFrame) -> DataFrame:
    departures = routes.select(
        F.col("start_station_id").alias("station_id"),
        "rides",
        F.lit(0).alias("arriving"),
    )
    flows = departures.union(routes.select("end_station_id", F.lit(0), "rides"))
    return flows.groupBy("station_id").agg(
        F.sum("rides").alias("departures"), F.sum("arriving").alias("arrivals")
    )


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run cycles of power iterations until the last iteration's error bound is within ``tolerance``."""
    scores = edges.filter(F.col("share").isNull()).select(
        "station_id", F.lit(1 / (1 - damping)).alias("v0")
    )
    for cycle in itertools.count():
        iterates = _run_power_iterations(scores, edges).checkpoint()
        total, last_delta, gram_matrix = _compute_convergence_stats(iterates)
        if 2 * last_delta * damping / (1 - damping) <= tolerance * total:
            return iterates.select(
                "station_id",
                (F.col(f"v{_STEPS_PER_CYCLE}") / total).alias("flow_share"),
            )
        weights = (
            enumerate(_compute_extrapolation_weights(gram_matrix), 1)
            if cycle < _EXTRAPOLATED_CYCLES
            else [(_STEPS_PER_CYCLE, 1)]
        )
        weighted_sum = sum(
            float(weight) * F.col(f"v{step}") for step, weight in weights
        )
        scores = iterates.select("station_id", weighted_sum.alias("v0"))


def _run_power_iterations(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one cycle, returning the initial scores (``v0``) and those after each iteration (``v1``, ``v2``, ...)."""
    for step in range(_STEPS_PER_CYCLE):
        previous_scores = [
            f"max(if(share IS NULL, v{index}, NULL)) AS v{index}"
            for index in range(step + 1)
        ]
        next_score = f"1 + coalesce(sum(share * v{step}), 0) AS v{step + 1}"
        scores = (
            edges.join(scores.hint("shuffle_hash"), "station_id")
            .groupBy(F.col("receiver").alias("station_id"))
            .agg(*map(F.expr, [*previous_scores, next_score]))
        )
    return scores


def _compute_convergence_stats(iterates: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the total score, the L1 norm of the last delta, and the Gram matrix of the deltas."""
    deltas = [f"(v{step + 1} - v{step})" for step in range(_STEPS_PER_CYCLE)]
    dot_products = ", ".join(
        f"sum({left} * {right})" for left in deltas for right in deltas
    )
    total, last_delta, flat_gram = iterates.selectExpr(
        f"sum(v{_STEPS_PER_CYCLE})", f"sum(abs({deltas[-1]}))", f"array({dot_products})"
    ).first()
    return (
        total or 0.0,
        last_delta or 0.0,
        np.array(flat_gram, dtype=float).reshape(_STEPS_PER_CYCLE, -1),
    )


def _compute_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined deltas (reduced-rank extrapolation).

    Restarting from the weighted sum of the cycle's iterates saves most of the steps of plain power iteration.
    """
    norms = np.sqrt(gram_matrix.diagonal())
    regularized_gram = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return weights / weights.sum()


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return lookup(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("smallest")),
        ["node"],
        "inner",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select("high", F.lit(True).alias("points")).union(
        edges.select("low", F.lit(False))
    )
    flagged_nodes = endpoints.groupBy("high").agg(
        (F.max("points") & (F.count("*") > 1)).alias("tangled")
    )
    return flagged_nodes.filter("tangled").isEmpty()
