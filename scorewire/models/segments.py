"""Segment customers by the mean and standard deviation of their scores."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from scorewire.records.risk import readings
from scorewire.sources.archive import RISK_TOPIC
from scorewire.storage.scratch import materialize

FEATURES = ("mean_score", "stddev_score")

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
_NUM_RESTARTS = 8

Centroid = list[float]


def _build_score_features(risk_readings: DataFrame, min_readings: int) -> DataFrame:
    # Averaging identical scores can introduce rounding error, which standardization would amplify.
    mean = when(F.min("score") == F.max("score"), F.min("score")).otherwise(
        avg("score")
    )
    return (
        risk_readings.groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            mean.alias("mean_score"),
            stddev_pop("score").alias("stddev_score"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the squared `distance` from `point` to the nearest centroid, and its `segment`."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _fit_best_centroids(points: DataFrame, count: int) -> list[Centroid]:
    vectors = points.select(array_to_vector(col("point")).alias("features"))

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> tuple[float, list[Centroid]]:
        model = KMeans(k=count, seed=seed, tol=0.01).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        return min(pool.map(fit, range(_NUM_RESTARTS)))[1]


def _fill_empty_segments(
    points: DataFrame, centroids: list[Centroid], count: int
) -> list[Centroid]:
    """Reseed each missing or empty segment with the point furthest from its nearest centroid.

    Stops early if every point already coincides with a centroid.
    """
    while True:
        furthest_points = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("member"))
            .collect()
        )
        centroids = [centroids[row.segment] for row in furthest_points]
        distance, point = max(row.member for row in furthest_points)
        if len(centroids) == count or not distance > 0:
            return sorted(centroids)
        centroids.append(point)


def segment_customers(
    risk_readings: DataFrame, count: int, min_readings: int
) -> DataFrame:
    """Cluster customers with at least `min_readings` by k-means on their standardized features.

    Segments are numbered from 0 in ascending order of mean score.
    """
    customers = materialize(_build_score_features(risk_readings, min_readings))
    stat_exprs = (struct(avg(name), stddev_pop(name)) for name in FEATURES)
    feature_stats = customers.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", lit(0))
    scaled_features = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    points = customers.withColumn("point", array(*scaled_features))
    centroids = _fill_empty_segments(points, _fit_best_centroids(points, count), count)
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "point"
    )


def customer_risk_segments(
    spark: SparkSession, data_dir: str, count: int = 4, min_readings: int = 5
) -> DataFrame:
    """Segment customers by score level and variability, so similar customers are handled alike.

    Returns one row per customer with at least `min_readings`, with the mean and population standard
    deviation of their scores and their assignment to one of `count` segments.
    """
    return segment_customers(
        readings(RISK_TOPIC.read(spark, data_dir)), count, min_readings
    )
