"""Churn reports: rates by segment, subscription survival, win-backs and activity around cancellation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import month_of
from subtide.functions.measures import count_sum, money_sum, safe_divide
from subtide.model.staging import priced_subscriptions
from subtide.model.vocabulary import is_canceled
from subtide.operators.joins import union_and_sum, union_by_name
from subtide.operators.timeline import coverage_changes


def churn_by_segment(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Aggregate subscriptions, customers and cancellations by industry, region and plan, including all subtotals.

    The `rolled_up` bitmask distinguishes subtotal nulls from real ones: 4 for industry, 2 for region and 1 for plan.
    A user has one industry and region but may have several plans. Users are therefore counted once with and once
    without the plan, so the other subtotals are plain sums. This avoids expanding every row eight times.
    """
    per_user = (
        priced_subscriptions(subscriptions, plans)
        .groupingSets([["user_id", "plan_id"], ["user_id"]], "user_id", "plan_id")
        .agg(
            F.grouping("plan_id").alias("all_plans"),
            F.count("*").alias("subscriptions"),
            F.lit(1).alias("customers"),
            F.count_if(is_canceled()).alias("canceled"),
            money_sum("price_usd", is_canceled()).alias("lost_mrr_usd"),
        )
    )
    agg_exprs = [
        count_sum(name).alias(name)
        for name in ("subscriptions", "customers", "canceled")
    ]
    agg_exprs.append(money_sum("lost_mrr_usd").alias("lost_mrr_usd"))
    plan_cols = ["plan_id", "all_plans"]
    segments = (
        per_user.join(users, "user_id")
        .groupBy("industry", "region", *plan_cols)
        .agg(*agg_exprs)
    )
    grouping_sets = [
        [*user_cols, *plan_cols]
        for user_cols in (["industry", "region"], ["industry"], ["region"], [])
    ]
    grouping_id = (
        4 * F.grouping("industry") + 2 * F.grouping("region") + F.col("all_plans")
    ).alias("rolled_up")
    return (
        segments.groupingSets(grouping_sets, "industry", "region", *plan_cols)
        .agg(grouping_id, *agg_exprs)
        .select(
            "rolled_up",
            "industry",
            "region",
            "plan_id",
            "subscriptions",
            "customers",
            "canceled",
            safe_divide("canceled", "subscriptions").alias("churn_rate"),
            "lost_mrr_usd",
        )
    )


def subscription_lifetimes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Add each subscription's observed `duration_days` and `churned` flag, measured through `as_of`.

    A subscription that has not churned is right-censored: its duration is only a lower bound. Subscriptions with a
    negative duration and canceled subscriptions without an end date are excluded.
    """
    return (
        subscriptions.where(~is_canceled() | F.isnotnull("end_at"))
        .withColumns(
            {
                "duration_days": F.datediff(
                    F.least("end_at", F.lit(as_of)), "start_at"
                ),
                "churned": is_canceled() & (F.col("end_at") <= as_of),
            }
        )
        .where(F.col("duration_days") >= 0)
    )


def subscription_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each plan's Kaplan-Meier survival curve, with a point at every duration where a subscription churns."""
    durations = (
        subscription_lifetimes(subscriptions, as_of)
        .groupBy("plan_id", "duration_days")
        .agg(F.count("*").alias("leaving"), F.count_if("churned").alias("churned"))
    )
    plan_window = Window.partitionBy("plan_id")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("leaving").over(plan_window.orderBy(F.desc("duration_days"))),
        )
        .where(F.col("churned") > 0)
        .select(
            "plan_id",
            "duration_days",
            "at_risk",
            "churned",
            F.product(1 - safe_divide("churned", "at_risk"))
            .over(plan_window.orderBy("duration_days"))
            .alias("survival"),
        )
    )


def customer_win_backs(
    subscriptions: DataFrame, as_of: date, quick_days: int = 90
) -> DataFrame:
    """Report win-backs through `as_of` and time to return, by the month a customer's last active subscription ended.

    A plan change without a gap does not count as churn. Recent months have a shorter observation window for win-backs.
    """
    changes = coverage_changes(subscriptions, ["user_id"], "start_at", "end_at").where(
        F.col("step") <= as_of
    )
    days_away = F.datediff(
        F.lead("step").over(Window.partitionBy("user_id").orderBy("step")), "step"
    )
    return (
        changes.withColumn("days_away", days_away)
        .where(F.col("change") < 0)
        .groupBy(month_of("step").alias("month_start"))
        .agg(
            F.count("*").alias("departures"),
            F.count("days_away").alias("returns"),
            F.count_if(F.col("days_away") <= quick_days).alias("quick_returns"),
            safe_divide(F.count("days_away"), F.count("*")).alias("win_back_rate"),
            F.avg("days_away").alias("avg_days_away"),
        )
    )


def activity_before_churn(
    subscriptions: DataFrame,
    activity: DataFrame,
    support: DataFrame,
    weeks_before: int = 12,
    weeks_after: int = 4,
) -> DataFrame:
    """Aggregate events and tickets by week offset across all cancellations. Week 0 starts on the end date.

    Both sides of the join have at most one row per user and day.
    """
    cancellations = (
        subscriptions.where(is_canceled() & F.isnotnull("end_at"))
        .select("user_id", "end_at")
        .distinct()
    )
    daily_counts = union_by_name(
        [
            activity.select(
                "user_id", F.col("activity_date").alias("day"), "event_count"
            ),
            support.select(
                "user_id", F.col("support_date").alias("day"), "tickets_created"
            ),
        ]
    )
    week_offset = F.floor(F.datediff("day", "end_at") / 7).cast("int")
    weekly_counts = (
        daily_counts.join(cancellations, "user_id")
        .where(week_offset.between(-weeks_before, weeks_after - 1))
        .groupBy("user_id", "end_at", week_offset.alias("week_offset"))
        .agg(
            (F.count("event_count") > 0).cast("long").alias("active_cancellations"),
            F.sum("event_count").alias("event_count"),
            F.sum("tickets_created").alias("ticket_count"),
        )
        .drop("user_id", "end_at")
    )
    offsets = subscriptions.sparkSession.range(
        -weeks_before, weeks_after, numPartitions=1
    )
    totals = union_and_sum(
        [offsets.select(F.col("id").cast("int").alias("week_offset")), weekly_counts],
        ["week_offset"],
    )
    return totals.withColumn(
        "cancellations", cancellations.agg(F.count("*")).scalar()
    ).select(
        "week_offset",
        "cancellations",
        "active_cancellations",
        "event_count",
        "ticket_count",
        safe_divide("active_cancellations", "cancellations").alias("active_share"),
    )
