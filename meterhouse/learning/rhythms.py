"""Clustering zones by their hourly pickup profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from meterhouse.sources.scratch import materialize


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the peak hour and a `profile` of 24 hourly shares for each zone with at least `min_trips` pickups."""
    counts = (
        trips.where("pulocationid IS NOT NULL")
        .groupBy("pulocationid")
        .pivot("pickup_hour", list(range(24)))
        .count()
    )
    return (
        counts.fillna(0)
        .withColumn("by_hour", array(*counts.columns[1:]))
        .withColumn(
            "trips",
            aggregate(
                "by_hour", lit(0).cast("bigint"), lambda acc, pickups: acc + pickups
            ),
        )
        .where(col("trips") >= max(min_trips, 1))
        .select(
            "pulocationid",
            "trips",
            (array_position("by_hour", array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("by_hour", lambda pickups: pickups / col("trips")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster hourly profiles with k-means and return each zone's cluster and distance from its centroid.

    Zones are weighted equally, so the clusters reflect the shape of demand rather than its volume.
    """
    profiles = materialize(
        build_hourly_profiles(trips, min_trips).sortWithinPartitions("pulocationid")
    )
    features = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        assignments = features.withColumn("cluster_id", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id"
        )
        assignments = kmeans.fit(features).transform(features)

    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_id").select(
        "pulocationid",
        "trips",
        "peak_hour",
        "cluster_id",
        distance.alias("centre_distance"),
    )
