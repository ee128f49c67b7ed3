"""K-means clustering of pickup locations by hourly demand profile."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import hour_of
from tripflow.schema import ORIGIN, PICKUP
from tripflow.scratch import materialize
from tripflow.session import run_concurrently

_HOURS = range(24)
_PROFILES_PER_TASK = 50_000


def hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the ``peak_hour`` and ``profile`` (24 hourly shares) of each pickup location with enough trips."""
    by_hour = (
        trips.where(F.isnotnull(ORIGIN))
        .groupBy(ORIGIN, hour_of(PICKUP).alias("hour"))
        .count()
    )
    counts_sql = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in _HOURS)
    return (
        by_hour.groupBy(ORIGIN)
        .agg(F.expr("sum(count) AS trips"), F.expr(f"array({counts_sql}) AS counts"))
        .where(F.col("trips") >= min_trips)
        .selectExpr(
            ORIGIN,
            "trips",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / trips) AS profile",
        )
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def _assign_clusters(profiles: DataFrame, clusters: int, starts: int) -> DataFrame:
    """Add a ``prediction`` column that identifies each profile's cluster."""
    n_profiles, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if n_distinct <= clusters:
        return profiles.withColumn("prediction", F.col("profile"))
    # Deterministic partitioning and row order make the seeded initialization, and so the result, reproducible.
    points = profiles.repartition(
        math.ceil(n_profiles / _PROFILES_PER_TASK), ORIGIN
    ).sortWithinPartitions(ORIGIN)
    points = points.withColumn("features", array_to_vector("profile"))
    tasks = [
        partial(KMeans(k=clusters, seed=seed, tol=0.0, maxIter=1000).fit, points)
        for seed in range(starts)
    ]
    return min(
        run_concurrently(profiles.sparkSession, tasks, at_once=starts),
        key=_model_selection_key,
    ).transform(points)


def cluster_locations(
    trips: DataFrame, clusters: int = 4, min_trips: int = 20, starts: int = 8
) -> DataFrame:
    """Cluster pickup locations by their ``hourly_profiles``.

    Runs k-means to convergence from several seeds and keeps the best model. ``cluster_id`` is the
    minimum location id in the cluster, and ``centre_distance`` is the Euclidean distance to its centroid.
    """
    profiles = materialize(hourly_profiles(trips, min_trips))
    assignments = materialize(
        _assign_clusters(profiles, clusters, starts).drop("features")
    )
    centroids = assignments.groupBy("prediction").agg(
        F.min(ORIGIN).alias("cluster_id"),
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "prediction").select(
        ORIGIN, "trips", "peak_hour", "cluster_id", distance.alias("centre_distance")
    )
