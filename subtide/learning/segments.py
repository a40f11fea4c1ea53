"""Customer segmentation based on each customer's distribution of event types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.errors import ModelFitError
from subtide.functions.measures import safe_divide
from subtide.model.vocabulary import EVENT_NAMES
from subtide.sources.scratch import materialize, staged
from subtide.sources.storage import join

SHARE_COLUMNS = tuple(f"{name}_share" for name in EVENT_NAMES)

_SEEDS = range(10)


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's `event_count` and the share of each standard event type."""
    shares = [
        F.avg((F.col("event_name") == name).cast("int")).alias(f"{name}_share")
        for name in EVENT_NAMES
    ]
    return events.groupBy("user_id").agg(F.count("*").alias("event_count"), *shares)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - share, 2)
                for name, share in zip(SHARE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_segments(profiles: DataFrame, k: int, model_dir: str) -> None:
    """Cluster the profiles with k-means and save each `segment` with its number of `users` and their mean shares.

    Identical profiles are clustered as one weighted point. There are fewer than `k` segments only if there are fewer
    distinct profiles; a fit that produces an empty cluster is retried with another seed.
    """
    with staged(
        profiles.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("users"))
    ) as points:
        features = points.withColumn(
            "features", array_to_vector(F.array(*SHARE_COLUMNS))
        )
        centroids = [list(point) for point in points.select(*SHARE_COLUMNS).take(k + 1)]
        if len(centroids) > k:
            models = (
                KMeans(k=k, weightCol="users", maxIter=100, seed=seed).fit(features)
                for seed in _SEEDS
            )
            valid_model = next(
                (
                    model
                    for model in models
                    if sum(size > 0 for size in model.summary.clusterSizes) == k
                ),
                None,
            )
            if valid_model is None:
                raise ModelFitError(
                    f"k-means left a segment empty from each of {len(_SEEDS)} starts"
                )
            centroids = [centroid.tolist() for centroid in valid_model.clusterCenters()]
        means = [
            safe_divide(F.sum(F.col(name) * F.col("users")), F.sum("users")).alias(name)
            for name in SHARE_COLUMNS
        ]
        by_segment = points.groupBy(
            _nearest_centroid(sorted(centroids)).alias("segment")
        )
        by_segment.agg(F.sum("users").alias("users"), *means).write.parquet(
            join(model_dir, "segments")
        )


def assign_segments(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign existing or new customer profiles to the saved `segment` with the nearest centroid."""
    segments = profiles.sparkSession.read.parquet(join(model_dir, "segments")).select(
        "segment", *SHARE_COLUMNS
    )
    return profiles.withColumn(
        "segment",
        _nearest_centroid([shares for _, *shares in sorted(segments.collect())]),
    )


def customer_segments(events: DataFrame, k: int, model_dir: str) -> DataFrame:
    """Fit up to `k` segments to the users in `events` and return each user's usage profile and segment."""
    profiles = materialize(build_usage_profiles(events))
    fit_segments(profiles, k, model_dir)
    return assign_segments(profiles, model_dir)
