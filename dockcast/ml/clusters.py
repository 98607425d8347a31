"""K-means clustering of stations by hourly demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.scratch import materialize
from dockcast.session import create_small_dataframe

# 24 weekday hours followed by 24 weekend hours.
PROFILE_SLOTS = 48

_MAX_ITERATIONS = 200
_MAX_ATTEMPTS = 10


def station_profiles(trips_df: DataFrame) -> DataFrame:
    """Return each start station's ``rides`` count and ``profile``, the fraction of its rides in each hourly slot."""
    slot = F.hour("started_at") + 24 * times.is_weekend("started_at").cast("int")
    stations_df = (
        trips_df.groupBy("start_station_id", slot.alias("slot"))
        .count()
        .groupBy("start_station_id")
        .agg(
            F.sum("count").alias("rides"),
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("in"),
        )
    )
    slots = F.sequence(F.lit(0), F.lit(PROFILE_SLOTS - 1))
    fractions = F.transform(
        slots, lambda index: F.coalesce(F.col("in")[index], F.lit(0)) / F.col("rides")
    )
    return stations_df.select("start_station_id", "rides", fractions.alias("profile"))


def cluster_stations(
    trips_df: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return each station's k-means cluster and its distance to the centroid.

    Clusters are numbered in order of their smallest station ID.
    """
    profiles_df = materialize(station_profiles(trips_df), "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    k = profiles_df.select("profile").distinct().limit(num_clusters).count()
    clustered_df = (
        _assign_clusters(profiles_df, k, seed)
        if k > 1
        else profiles_df.withColumn("prediction", F.lit(0))
    )

    summary_df = clustered_df.groupBy("prediction").agg(
        F.min("start_station_id").alias("first"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    sorted_clusters = sorted(summary_df.collect(), key=lambda cluster: cluster.first)
    centroids = [
        cluster.asDict() | {"cluster_id": cluster_id}
        for cluster_id, cluster in enumerate(sorted_clusters, 1)
    ]
    centroids_df = create_small_dataframe(
        trips_df.sparkSession,
        centroids,
        "prediction INT, cluster_id INT, mean ARRAY<DOUBLE>",
    )

    squared_diffs = F.zip_with(
        "profile", "mean", lambda fraction, mean: (fraction - mean) ** 2
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    return clustered_df.join(centroids_df, "prediction").select(
        "start_station_id", "rides", "cluster_id", distance
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed + attempt, maxIter=_MAX_ITERATIONS, tol=1e-6
        ).fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(profiles_df)
