"""Product feature adoption and co-occurrence metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import month_of
from subtide.functions.measures import safe_divide
from subtide.model.vocabulary import is_feature_use
from subtide.operators.joins import with_join_hint
from subtide.session import get_shuffle_partitions
from subtide.sources.scratch import materialize

_FEATURES_PER_BLOCK = 128


def _feature_usage_events(stg_events: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown of the `feature` filter, which would otherwise parse each document twice.
    usage_events = stg_events.where(is_feature_use()).withColumn(
        "feature", F.explode(F.array("feature"))
    )
    return usage_events.where(F.isnotnull("feature"))


def feature_adoption_monthly(stg_events: DataFrame) -> DataFrame:
    """Compute uses, users, first-time users and adoption rate among all active users, per month and feature."""
    month_start = month_of("event_date").alias("month_start")
    first_month = F.min("month_start").over(Window.partitionBy("user_id", "feature"))
    adoption = (
        _feature_usage_events(stg_events)
        .groupBy("user_id", "feature", month_start)
        .agg(F.count("*").alias("uses"))
        .withColumn("first_time", F.col("month_start") == first_month)
        .groupBy("month_start", "feature")
        .agg(
            F.sum("uses").alias("uses"),
            F.count("*").alias("feature_users"),
            F.count_if("first_time").alias("first_time_users"),
        )
    )
    mau = stg_events.groupBy(month_start).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    return adoption.join(mau, "month_start").withColumn(
        "adoption_rate", safe_divide("feature_users", "active_users")
    )


def feature_pairs(usage: DataFrame) -> DataFrame:
    """Generate each user's feature pairs, with `feature_a` < `feature_b`, from distinct (`user_id`, `feature`) rows.

    Each user's features are hashed into blocks of a fixed target size, and each pair of blocks is joined separately. No
    row holds all of a user's features, and the work for a user with thousands of them is spread across many tasks.
    """
    n_blocks = usage.groupBy("user_id").agg(
        F.ceil(F.count("*") / _FEATURES_PER_BLOCK).alias("n_blocks")
    )
    hashed = usage.join(with_join_hint(n_blocks), "user_id").withColumn(
        "own", F.pmod(F.xxhash64("feature"), "n_blocks")
    )
    replicated = hashed.select(
        "user_id",
        "feature",
        "own",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)),
    )
    join_keys = ["user_id", "block_a", "block_b"]

    def prepare_side(suffix: str, other_suffix: str) -> DataFrame:
        renamed = replicated.toDF(
            "user_id", f"feature_{suffix}", f"block_{suffix}", f"block_{other_suffix}"
        )
        # Set the partition count explicitly, because AQE would size tasks by input rows rather than output pairs.
        return renamed.repartition(
            get_shuffle_partitions(usage.sparkSession), *join_keys
        )

    return (
        prepare_side("a", "b")
        .join(prepare_side("b", "a"), join_keys)
        .where(F.col("feature_a") < F.col("feature_b"))
    )


def feature_affinity(stg_events: DataFrame) -> DataFrame:
    """Compute `lift` (observed / expected co-occurrence) for each feature pair with at least one user in common."""
    usage = materialize(
        _feature_usage_events(stg_events).select("user_id", "feature").distinct()
    )
    pair_counts = (
        feature_pairs(usage)
        .groupBy("feature_a", "feature_b")
        .agg(F.count("*").alias("users_both"))
    )
    feature_counts = usage.groupBy("feature").count()
    total_users = usage.agg(F.count_distinct("user_id")).scalar()
    expected = F.col("users_a").cast("double") * F.col("users_b") / total_users
    return (
        pair_counts.join(feature_counts.toDF("feature_a", "users_a"), "feature_a")
        .join(feature_counts.toDF("feature_b", "users_b"), "feature_b")
        .withColumn("lift", safe_divide("users_both", expected))
        .select("feature_a", "feature_b", "users_a", "users_b", "users_both", "lift")
    )
