"""Reports that join product usage to subscriptions: usage by plan and dormant paying customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import interval_contains, month_of, coalesce_end_date
from subtide.functions.measures import money_sum
from subtide.model.staging import priced_subscriptions
from subtide.model.vocabulary import is_live_on
from subtide.operators.keyed import last_per_key


def _drop_superseded_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop subscriptions superseded by one with the same user and start date, a higher id and an equal or later end.

    A user's remaining subscriptions have distinct date ranges, so join fan-out is bounded by the number of possible
    ranges, however many subscriptions the user has.
    """
    intervals = subscriptions.select(
        "user_id",
        "start_at",
        coalesce_end_date("end_at").alias("end_at"),
        "subscription_id",
        "plan_id",
    )
    priority_window = Window.partitionBy("user_id", "start_at").orderBy(
        F.desc("subscription_id")
    )
    superseded_until = F.max("end_at").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        last_per_key(intervals, ["user_id", "start_at", "end_at"], ["subscription_id"])
        .withColumn("visible_from", F.greatest("start_at", superseded_until))
        .where(F.col("visible_from") < F.col("end_at"))
    )


def usage_by_plan(activity: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count events and active users per month and plan. A null plan means usage without an active subscription.

    When subscriptions overlap, usage is attributed to the most recently started one, with ties broken by highest id.
    """
    intervals = _drop_superseded_subscriptions(subscriptions).withColumnRenamed(
        "user_id", "holder"
    )
    join_cond = (F.col("holder") == F.col("user_id")) & interval_contains(
        "visible_from", "end_at", "activity_date"
    )
    counts = [F.sum(name).alias(name) for name in ("event_count", "feature_used_count")]
    return (
        activity.join(intervals, join_cond, "left")
        .groupBy("user_id", "activity_date", "event_count", "feature_used_count")
        .agg(F.max_by("plan_id", "start_at").alias("plan_id"))
        .groupBy("user_id", month_of("activity_date").alias("month_start"), "plan_id")
        .agg(*counts)
        .groupBy("month_start", "plan_id")
        .agg(*counts, F.count("*").alias("active_users"))
    )


def dormant_paying_customers(
    subscriptions: DataFrame,
    plans: DataFrame,
    activity: DataFrame,
    as_of: date,
    min_idle_days: int = 30,
) -> DataFrame:
    """Return users who are paying on `as_of` but have been inactive for at least `min_idle_days` since subscribing."""
    paying_users = (
        priced_subscriptions(subscriptions.where(is_live_on(as_of)), plans)
        .groupBy("user_id")
        .agg(
            money_sum("price_usd").alias("mrr_usd"),
            F.min("start_at").alias("subscribed_since"),
        )
        .where(F.col("mrr_usd") > 0)
    )
    last_active = (
        activity.where(F.col("activity_date") <= as_of)
        .groupBy("user_id")
        .agg(F.max("activity_date").alias("last_active_date"))
    )
    return (
        paying_users.join(last_active, "user_id", "left")
        .withColumn(
            "idle_days",
            F.datediff(
                F.lit(as_of), F.greatest("last_active_date", "subscribed_since")
            ),
        )
        .where(F.col("idle_days") >= min_idle_days)
    )
