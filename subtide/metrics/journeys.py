"""User journey reports based on event order: sessionization and the activation funnel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import MICROS_PER_HOUR, to_day, micros_between, month_of
from subtide.model.vocabulary import (
    EXPORT_REPORT,
    FEATURE_USED,
    LOGIN,
    SESSION_GAP,
    is_feature_use,
)
from subtide.operators.joins import lookup_join, union_by_name
from subtide.operators.sessions import build_partial_sessions, merge_into_sessions
from subtide.sources.scratch import materialize


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into numbered sessions. A session ends only when inactivity exceeds `gap`."""
    counts = {
        "event_count": F.count("*"),
        "feature_used_count": F.count_if(is_feature_use()),
    }
    return merge_into_sessions(
        build_partial_sessions(events, "user_id", "event_time", gap, counts),
        "user_id",
        gap,
    )


def _advance_funnel_step(
    events: DataFrame, event_name: str, previous_step: DataFrame
) -> DataFrame:
    """Return users with an `event_name` event strictly after `previous_step`, setting `reached_at` to the earliest."""
    step_events = events.where(F.col("event_name") == event_name).select(
        "user_id", "event_time"
    )
    return (
        lookup_join(step_events, previous_step, "user_id")
        .where(F.col("event_time") > F.col("reached_at"))
        .groupBy("user_id", "created_at", "logged_in_at")
        .agg(F.min("event_time").alias("reached_at"))
    )


def activation_funnel(users: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Count users per signup month who log in, then use a feature, then export a report in their first `days` days.

    Each step is the earliest matching event strictly after the previous step. This takes one min aggregation per user
    and step, so a user's events never need to be collected or sorted.
    """
    signups = users.select("user_id", "created_at")
    funnel_events = events.where(
        F.col("event_name").isin(LOGIN, FEATURE_USED, EXPORT_REPORT)
    )
    user_events = lookup_join(
        funnel_events.select("user_id", "event_name", "event_time"), signups, "user_id"
    )
    early_events = materialize(
        user_events.where(
            F.datediff(to_day("event_time"), "created_at").between(0, days - 1)
        )
    )

    logged_in = (
        early_events.where(F.col("event_name") == LOGIN)
        .groupBy("user_id", "created_at")
        .agg(
            F.min("event_time").alias("logged_in_at"),
            F.min("event_time").alias("reached_at"),
        )
    )
    used_feature = _advance_funnel_step(early_events, FEATURE_USED, logged_in)
    exported = _advance_funnel_step(early_events, EXPORT_REPORT, used_feature)

    funnel = {
        "signups": signups,
        "logged_in": logged_in,
        "used_feature": used_feature,
        "exported": exported,
    }
    micros_to_export = F.when(
        F.col("step") == "exported", micros_between("logged_in_at", "reached_at")
    )
    return (
        union_by_name(
            step_users.withColumn("step", F.lit(step))
            for step, step_users in funnel.items()
        )
        .groupBy(month_of("created_at").alias("cohort_month"))
        .agg(
            *(F.count_if(F.col("step") == step).alias(step) for step in funnel),
            (F.avg(micros_to_export) / MICROS_PER_HOUR).alias("avg_hours_to_export"),
        )
    )
