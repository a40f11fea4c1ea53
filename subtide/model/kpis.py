"""The daily KPI table, its six component metrics, and cohort retention.

Each `daily_*` metric is keyed by `date_day` and omits days with no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import month_index, period_start, week_index
from subtide.functions.measures import money_sum, as_money_total, safe_divide
from subtide.model.vocabulary import is_failed, is_paid
from subtide.operators.joins import union_and_sum, with_join_hint
from subtide.operators.timeline import (
    coverage_changes,
    fill_timeline,
    global_window_agg,
)
from subtide.sources.tables import KPI_DAILY


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Count users with at least one event per day (`dau`), whether or not they are subscribed.

    The activity fact has one row per user and day, so no distinct count is needed.
    """
    return activity.groupBy(F.col("activity_date").alias("date_day")).agg(
        F.sum("active_flag").alias("dau")
    )


def daily_signups(stg_users: DataFrame) -> DataFrame:
    """Count signups per day (`new_signups`)."""
    return stg_users.groupBy(F.col("signup_date").alias("date_day")).agg(
        F.count("*").alias("new_signups")
    )


def daily_churned_users(churn: DataFrame) -> DataFrame:
    """Count distinct users with a canceled subscription ending on each day (`churned_users`)."""
    return churn.groupBy(F.col("churn_date").alias("date_day")).agg(
        F.count_distinct("user_id").alias("churned_users")
    )


def daily_tickets(stg_tickets: DataFrame) -> DataFrame:
    """Count tickets created per day across all users (`tickets_created`)."""
    return stg_tickets.groupBy(F.col("created_date").alias("date_day")).agg(
        F.count("*").alias("tickets_created")
    )


def daily_billing(stg_invoices: DataFrame) -> DataFrame:
    """Aggregate `invoices_failed` and `paid_revenue_usd` by issue date, regardless of settlement date."""
    return stg_invoices.groupBy(F.col("issued_date").alias("date_day")).agg(
        F.count_if(is_failed()).alias("invoices_failed"),
        money_sum("amount_usd", is_paid()).alias("paid_revenue_usd"),
    )


def _daily_net_customer_change(stg_subscriptions: DataFrame) -> DataFrame:
    changes = coverage_changes(stg_subscriptions, ["user_id"], "start_date", "end_date")
    return changes.groupBy(F.col("step").alias("date_day")).agg(
        F.sum("change").alias("customer_gain")
    )


def daily_active_customers(
    dim_date: DataFrame, stg_subscriptions: DataFrame
) -> DataFrame:
    """Count distinct users with at least one subscription covering each calendar day (`active_customers`)."""
    days = union_and_sum(
        [
            _daily_net_customer_change(stg_subscriptions),
            dim_date.select("date_day", F.lit(1).alias("listed")),
        ],
        ["date_day"],
    )
    calendar_day = F.when(F.col("listed") > 0, F.col("date_day"))
    filled = fill_timeline(
        days,
        "date_day",
        global_window_agg(F.min(calendar_day)),
        global_window_agg(F.max(calendar_day)),
        running={"active_customers": F.sum("customer_gain")},
    )
    return filled.where(F.col("active_customers") > 0).select(
        "date_day", "active_customers"
    )


def kpi_daily(
    stg_users: DataFrame,
    stg_subscriptions: DataFrame,
    stg_invoices: DataFrame,
    stg_tickets: DataFrame,
    activity: DataFrame,
    churn: DataFrame,
) -> DataFrame:
    """Build the daily KPI table, with one row per day from the first to the last signup or event.

    Customers are not active on their churn date, so `churn_rate` can exceed 1. It is null with no active customers.
    Each input is aggregated to daily grain before the union, and the date range is derived from those aggregates.
    """
    measures = [
        daily_active_users(activity),
        _daily_net_customer_change(stg_subscriptions),
        daily_signups(stg_users),
        daily_churned_users(churn),
        daily_tickets(stg_tickets),
        daily_billing(stg_invoices),
    ]
    calendar_day = F.when(
        (F.col("dau") > 0) | (F.col("new_signups") > 0), F.col("date_day")
    )
    filled = fill_timeline(
        union_and_sum(measures, ["date_day"]),
        "date_day",
        global_window_agg(F.min(calendar_day)),
        global_window_agg(F.max(calendar_day)),
        running={"active_customers": F.sum("customer_gain")},
    )
    return filled.withColumns(
        {
            "churn_rate": safe_divide("churned_users", "active_customers"),
            "paid_revenue_usd": as_money_total("paid_revenue_usd"),
        }
    ).select(*KPI_DAILY.columns)


def cohort_retention(
    stg_users: DataFrame, activity: DataFrame, grain: str = "month"
) -> DataFrame:
    """Compute the share of each signup cohort that is active in its signup period and each later period.

    `grain` is 'month' or 'week' and determines the column names, e.g. `cohort_month`, `active_month` and
    `months_since_signup`. Retention is based on activity rather than subscriptions, so it can increase over time.
    Periods in which a cohort has no active users are omitted.
    """
    cohort = f"cohort_{grain}"
    active = f"active_{grain}"
    index = {"month": month_index, "week": week_index}[grain]
    user_cohorts = stg_users.select(
        "user_id", period_start("signup_date", grain).alias(cohort)
    )
    cohort_sizes = user_cohorts.groupBy(cohort).agg(F.count("*").alias("cohort_size"))
    active_counts = (
        activity.select("user_id", period_start("activity_date", grain).alias(active))
        .distinct()
        .join(with_join_hint(user_cohorts), "user_id")
        .where(F.col(active) >= F.col(cohort))
        .groupBy(cohort, active)
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, cohort).select(
        cohort,
        active,
        (index(active) - index(cohort)).alias(f"{grain}s_since_signup"),
        "cohort_size",
        "active_users",
        safe_divide("active_users", "cohort_size").alias("retention_rate"),
    )
