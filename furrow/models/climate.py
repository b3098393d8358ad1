"""Clustering and nearest-neighbour search of sensors by temperature and humidity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.readings import is_valid_reading
from furrow.functions.times import DAY, part_of_day
from furrow.operators.nearest import find_nearest_neighbours
from furrow.operators.sensors.rollups import MEASURES
from furrow.session import materialize

# (mean temperature, mean humidity)
Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("mean_temperature", "mean_humidity")
_PERIODS_PER_DAY = 4

# K-means has converged when at most this fraction of the sensors would change cluster.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_PASSES = 500


def find_similar_sensors(readings: DataFrame, count: int) -> DataFrame:
    """Find each sensor's nearest neighbours by mean temperature and humidity per quarter of the UTC day.

    Sensors are excluded unless they have a valid reading in every quarter.
    """
    means = [
        F.mean(F.when(F.col("_part") == period, F.col(measure)))
        for period in range(_PERIODS_PER_DAY)
        for measure in MEASURES
    ]
    profiles = (
        readings.filter(is_valid_reading())
        .withColumn("_part", part_of_day("ts_ms", DAY / _PERIODS_PER_DAY))
        .groupBy(F.col("sensor_id").alias("id"))
        .agg(F.array(*means).alias("vector"))
        .filter(~F.exists("vector", F.isnull))
    )
    return find_nearest_neighbours(profiles, len(means), count).withColumnRenamed(
        "id", "sensor_id"
    )


def cluster_sensors_by_climate(
    readings: DataFrame, clusters: int, seed: int
) -> DataFrame:
    """Cluster sensors into climate zones by k-means on their mean temperature and humidity.

    MLlib's KMeans is not used because its result depends on how the input is partitioned and may have
    empty clusters. Here each iteration is one aggregation, and only the centroids are collected.
    """
    means = (
        F.mean(measure).alias(name) for measure, name in zip(MEASURES, _FEATURE_COLUMNS)
    )
    points = materialize(
        readings.filter(is_valid_reading()).groupBy("sensor_id").agg(*means)
    )
    centroids, cluster_means = _fit_kmeans(points, clusters, seed)
    cluster_mean = F.element_at(
        F.lit([list(mean) for mean in cluster_means]).cast("array<array<double>>"),
        F.col("cluster_no"),
    )
    return points.withColumn("cluster_no", _nearest_centroid(centroids)).withColumns(
        {"centre_temperature": cluster_mean[0], "centre_humidity": cluster_mean[1]}
    )


def _fit_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Run k-means to convergence and return the centroids used for assignment and the resulting cluster means."""
    previous = []
    centroids = _add_centroids(points, [], clusters, seed)
    if not centroids:
        return [], []
    for _ in range(_MAX_PASSES):
        stats = sorted(
            points.withColumns(
                {
                    "now": _nearest_centroid(centroids),
                    "before": _nearest_centroid(previous or centroids),
                }
            )
            .groupBy("now")
            .agg(
                F.struct(*map(F.mean, _FEATURE_COLUMNS)).alias("mean"),
                F.count("*").alias("sensors"),
                F.count_if(F.col("now") != F.col("before")).alias("moved"),
            )
            .collect()
        )
        # The centroids are the means of the previous assignment, so it has converged if few sensors are reassigned.
        if previous and sum(row.moved for row in stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.sensors for row in stats
        ):
            return previous, centroids
        previous = centroids if len(stats) == len(centroids) else []
        centroids = _add_centroids(
            points, [tuple(row.mean) for row in stats], len(centroids), seed
        )
    raise ArithmeticError(f"the zones did not converge in {_MAX_PASSES} passes")


def _centroid_distances(centroids: list[Centroid]) -> Column:
    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    temperature, humidity = map(F.col, _FEATURE_COLUMNS)
    return F.transform(
        centroid_array,
        lambda centroid: F.hypot(temperature - centroid[0], humidity - centroid[1]),
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _add_centroids(
    points: DataFrame, centroids: list[Centroid], target_count: int, seed: int
) -> list[Centroid]:
    """Add centroids by k-means++ sampling until there are `target_count` or no distinct points remain."""
    centroids = list(centroids)
    while len(centroids) < target_count:
        weight = (
            F.pow(F.array_min(_centroid_distances(centroids)), 2)
            if centroids
            else F.lit(1.0)
        )
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(f"{seed}/{len(centroids)}"), "sensor_id"), F.lit(2**30)
            )
            + 1
        ) / 2**30
        # Taking the smallest exponential variate samples each point with probability proportional to its weight.
        sample = (
            points.filter(weight > 0)
            .orderBy(-F.ln(uniform) / weight, "sensor_id")
            .select(*_FEATURE_COLUMNS)
            .first()
        )
        if sample is None:
            break
        centroids.append(tuple(sample))
    return centroids
