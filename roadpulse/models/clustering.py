"""Cluster segments by their daily speed profile."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    sqrt,
    when,
    zip_with,
)

from roadpulse.sources.sinks import materialize

log = logging.getLogger(__name__)

HOURS = range(24)
MAX_ITERATIONS = 200

_MAX_INIT_ATTEMPTS = 10


def build_daily_profiles(car_readings: DataFrame) -> DataFrame:
    """Build each segment's hourly mean speed ``profile``, imputing gaps with its overall mean."""
    hourly_df = car_readings.groupBy(
        "segment", F.hour("reading_time").alias("hour")
    ).agg(count("*").alias("rows"), F.sum("speed").alias("speed_sum"))
    hourly_mean = col("speed_sum") / col("rows")
    overall_mean = F.sum("speed_sum") / F.sum("rows")
    profile = [
        coalesce(F.max(when(col("hour") == hour, hourly_mean)), overall_mean)
        for hour in HOURS
    ]
    return hourly_df.groupBy("segment").agg(array(profile).alias("profile"))


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int,
    seed: int,
    max_iter: int = MAX_ITERATIONS,
    report_metrics: Callable[..., object] = dict,
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its Euclidean ``distance`` to the centroid.

    ``report_metrics`` is called with ``steps`` (the iteration count) and a ``converged`` flag.
    """
    profiles = materialize(profiles, "profiles")
    clustered_df, n_iter = _assign_clusters(profiles, n_clusters, seed, max_iter)
    report_metrics(steps=n_iter, converged=n_iter < max_iter)
    if n_iter >= max_iter:
        log.warning("the clusters had not settled after %d steps", n_iter)
    mean_profile = array([avg(col("profile")[hour]) for hour in HOURS])
    centroids = clustered_df.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(broadcast(centroids), "cluster_id").select(
        *profiles.columns, "cluster_id", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, n_clusters: int, seed: int, max_iter: int
) -> tuple[DataFrame, int]:
    distinct_profiles = profiles.select("profile").distinct()
    if distinct_profiles.count() <= n_clusters:
        cluster_id = row_number().over(Window.orderBy("profile")) - 1
        return (
            profiles.join(
                distinct_profiles.withColumn("cluster_id", cluster_id), "profile"
            ),
            0,
        )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(
        k=n_clusters, maxIter=max_iter, tol=1e-6, predictionCol="cluster_id"
    )
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df), model.summary.numIter
    raise ValueError(
        f"the profiles do not fall into {n_clusters} groups; ask for fewer"
    )
