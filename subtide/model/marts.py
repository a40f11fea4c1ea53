"""Denormalized tables for BI tools, and the standalone churn mart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import first_matching_label
from subtide.functions.dates import month_of, steps
from subtide.model.vocabulary import is_canceled
from subtide.operators.joins import with_join_hint, lookup_join
from subtide.session import get_shuffle_partitions
from subtide.sources.tables import BI_SUBSCRIPTION_MONTHLY, BI_USER_DAILY


def _collect_daily_measures_by_user(
    fact: DataFrame, date_col: str, start: date, map_col: str
) -> DataFrame:
    """Aggregate a daily fact into one row per user with a date-to-measures map (at most one entry per day)."""
    measures = F.struct(
        *(column for column in fact.columns if column not in (date_col, "user_id"))
    )
    entries = F.collect_list(F.struct(date_col, measures))
    return (
        fact.where(F.col(date_col) >= start)
        .groupBy("user_id")
        .agg(F.map_from_entries(entries).alias(map_col))
    )


def bi_user_daily(
    dim_date: DataFrame,
    dim_user: DataFrame,
    activity: DataFrame,
    support: DataFrame,
    as_of: date,
    days_back: int,
) -> DataFrame:
    """Build one row per user and calendar day, starting `days_back` days before `as_of`.

    Days before signup and after churn are included. On days with no data, counts are 0 and averages are null. Facts are
    joined to users before the dates are exploded, so the full user-by-day result is never a join input.
    """
    start = as_of - timedelta(days=days_back)
    recent_days = dim_date.where(F.col("date_day") >= start)
    date_range = recent_days.agg(
        F.struct(F.min("date_day").alias("first"), F.max("date_day").alias("last"))
    ).scalar()
    # Use a fixed partition count, because AQE would size partitions by the user rows rather than the exploded output.
    users = dim_user.repartition(
        get_shuffle_partitions(dim_user.sparkSession), "user_id"
    )
    user_days = (
        users.join(
            _collect_daily_measures_by_user(
                activity, "activity_date", start, "activity"
            ),
            "user_id",
            "left",
        )
        .join(
            _collect_daily_measures_by_user(support, "support_date", start, "support"),
            "user_id",
            "left",
        )
        .withColumn("span", date_range)
        .withColumn("date_day", F.explode(steps("span.first", "span.last")))
        .withColumns(
            {
                name: F.try_element_at(name, F.col("date_day"))
                for name in ("activity", "support")
            }
        )
    )
    result = user_days.select(
        "date_day", *dim_user.columns, "activity.*", "support.*"
    ).select(*BI_USER_DAILY.columns)
    return result.fillna(
        0, ["event_count", "active_flag", "feature_used_count", "tickets_created"]
    )


def bi_subscription_monthly(
    billing: DataFrame, dim_plan: DataFrame, churn: DataFrame
) -> DataFrame:
    """Enrich monthly billing with plan details and flag the churn month. Churn in an uninvoiced month is omitted."""
    plans = dim_plan.select(
        "plan_id", "plan_name", F.col("price_usd").alias("plan_price_usd")
    )
    return (
        billing.join(
            with_join_hint(churn.select("subscription_id", "churn_date")),
            "subscription_id",
            "left",
        )
        .transform(lookup_join, plans, "plan_id")
        .withColumn(
            "churn_date",
            F.when(month_of("churn_date") == F.col("month_start"), F.col("churn_date")),
        )
        .withColumn("churned_flag", F.isnotnull("churn_date").cast("int"))
        .select(*BI_SUBSCRIPTION_MONTHLY.columns)
    )


def churn_summary_candidates(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame, nps: DataFrame
) -> DataFrame:
    """Build candidate churn mart rows from the raw layer, one per user with a subscription to a known plan.

    The mart allows one subscription and one NPS response per user. Users with more get a rejection `reason`, and only
    their `subscriptions` and `surveys` counts are meaningful. Both inputs are pre-aggregated to avoid join fan-out.
    """
    user_subscriptions = (
        lookup_join(subscriptions, plans, "plan_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("subscriptions"),
            F.any_value(
                F.struct("plan_name", "price_usd", "status", "start_at", "end_at")
            ).alias("only"),
        )
        .select("user_id", "subscriptions", "only.*")
    )
    user_surveys = nps.groupBy("user_id").agg(
        F.count("*").alias("surveys"), F.max("nps_score").alias("nps_score")
    )
    reason = first_matching_label(
        {
            "several_subscriptions": F.col("subscriptions") > 1,
            "several_surveys": F.col("surveys") > 1,
        }
    )
    return (
        users.join(user_subscriptions, "user_id")
        .join(user_surveys, "user_id", "left")
        .fillna(0, ["surveys"])
        .withColumns({"is_churned": is_canceled().cast("int"), "reason": reason})
        .withColumnsRenamed(
            {
                "created_at": "signup_date",
                "price_usd": "monthly_revenue",
                "start_at": "subscription_start",
                "end_at": "subscription_end",
            }
        )
    )
