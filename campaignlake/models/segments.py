"""Behavioural segmentation of web visitors."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import WEB, is_goal
from campaignlake.session import run_concurrently
from campaignlake.storage.scratch import materialize

ACTIVITY_COLUMNS = ("events", "goals", "active_days", "campaigns")


def segment_visitors(
    web_events: DataFrame, num_segments: int = 5, num_inits: int = 4
) -> DataFrame:
    """Return each visitor's activity counts and k-means segment, numbered from the least active.

    Visitors with identical counts are clustered as one weighted point, so each iteration processes far
    fewer rows than there are visitors. The lowest-cost model of ``num_inits`` initialisations is used.
    """
    visitors = materialize(
        web_events.groupBy("visitor_id").agg(
            F.count("*").alias("events"),
            F.count_if(is_goal()).alias("goals"),
            F.count_distinct(WEB.event_date()).alias("active_days"),
            F.count_distinct("utm_campaign_id").alias("campaigns"),
        )
    )
    features = _standardise_features(visitors)
    points = materialize(
        visitors.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .select(F.array(*features).alias("point"), "count")
    )
    distances = [
        sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))
        for centroid in sorted(_fit_centroids(points, num_segments, num_inits))
    ]
    nearest = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
        if distances
        else F.lit(0)
    )
    return visitors.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    points: DataFrame, num_segments: int, num_inits: int
) -> list[list[float]]:
    """Return the lowest-cost model's centroids, or the points themselves if there are at most ``num_segments``."""
    if len(first_rows := points.take(num_segments + 1)) <= num_segments:
        return [row.point for row in first_rows]
    vectors = points.withColumn("features", array_to_vector(F.col("point")))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=1e-3
        ).fit(vectors)

    best_model = min(
        run_concurrently(points.sparkSession, fit_kmeans, range(num_inits)),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _standardise_features(visitors: DataFrame) -> list[Column]:
    """Return ln(1 + count) for each activity count, scaled to mean 0 and variance 1. Constant features become 0."""
    log_counts = [F.log1p(name) for name in ACTIVITY_COLUMNS]
    means, stddevs = visitors.agg(
        F.array(*map(F.avg, log_counts)), F.array(*map(F.stddev_pop, log_counts))
    ).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, mean, stddev in zip(log_counts, means, stddevs, strict=True)
    ]
