"""K-means clustering of commodities by return profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.models.profiles import compute_centroids, offset_from_centroid
from sparkspread.sinks.scratch import Checkpoint

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 4


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Return each commodity's k-means `cluster` and its Euclidean `distance` from the mean of that cluster's members."""
    checkpoint = Checkpoint(profiles)
    if checkpoint.count:
        vectors = checkpoint.rows.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        # Initial centroids are sampled by row position, so partitioning and sort order must be deterministic.
        n_partitions = max(_MIN_TASKS, math.ceil(checkpoint.count / _PROFILES_PER_TASK))
        sorted_vectors = vectors.repartition(
            n_partitions, "commodity_code"
        ).sortWithinPartitions("commodity_code")
        k_means = KMeans(k=n_clusters, seed=seed, maxIter=30, predictionCol="cluster")
        assignments = k_means.fit(sorted_vectors).transform(vectors)
    else:
        assignments = checkpoint.rows.withColumn("cluster", F.lit(0))
    distance = F.sqrt(
        F.aggregate(offset_from_centroid(), F.lit(0.0), lambda acc, x: acc + x * x)
    )
    # Safe to broadcast: there is only one row per cluster.
    centroids = F.broadcast(compute_centroids(assignments, "cluster"))
    return assignments.join(centroids, "cluster").select(
        "commodity_code", "cluster", distance.alias("distance")
    )
