"""The star schema: three dimensions and four fact tables, built from the staging views.

Fact tables are sparse: periods with no data have no row. Facts are aggregated before joins to limit skew, so even the
highest-volume account contributes only one row per period to a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import (
    MICROS_PER_HOUR,
    to_day,
    micros_between,
    month_of,
    steps,
)
from subtide.functions.measures import money_sum
from subtide.model.vocabulary import is_canceled, is_failed, is_feature_use, is_paid
from subtide.operators.joins import with_join_hint
from subtide.sources.tables import DIM_PLAN, DIM_USER, FACT_MONTHLY_BILLING


def dim_user(stg_users: DataFrame) -> DataFrame:
    """Build the user dimension with current attributes and no history (SCD Type 1)."""
    return stg_users.select(*DIM_USER.columns)


def dim_plan(stg_plans: DataFrame) -> DataFrame:
    """Build the plan dimension with current prices."""
    return stg_plans.select(*DIM_PLAN.columns)


def dim_date(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last signup or event. See `build_calendar` for the columns."""
    return build_calendar(
        stg_users.select(F.col("signup_date").alias("date_day")).union(
            stg_events.select("event_date")
        )
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Generate one row per day from the minimum to the maximum `date_day`, inclusive.

    `week` is the ISO week and `day_of_week` runs from 1 (Monday) to 7 (Sunday), while `year` is the calendar year.
    """
    day = F.col("date_day")
    date_spine = dates.agg(steps(F.min(day), F.max(day)).alias("days")).select(
        F.explode("days").alias("date_day")
    )
    return date_spine.select(
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        month_of(day).alias("month_start"),
        F.weekofyear(day).alias("week"),
        (F.weekday(day) + 1).alias("day_of_week"),
    )


def fact_daily_activity(events: DataFrame) -> DataFrame:
    """Count events and feature uses per user and day. Accepts raw or staged events."""
    return events.groupBy(to_day("event_time").alias("activity_date"), "user_id").agg(
        F.count("*").alias("event_count"),
        F.lit(1).alias("active_flag"),
        F.count_if(is_feature_use()).alias("feature_used_count"),
    )


def merge_daily_activity(activity: DataFrame, new_activity: DataFrame) -> DataFrame:
    """Merge two daily activity facts by summing their counts. They must be built from disjoint sets of events."""
    return (
        activity.unionByName(new_activity)
        .groupBy("activity_date", "user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.lit(1).alias("active_flag"),
            F.sum("feature_used_count").alias("feature_used_count"),
        )
    )


def fact_daily_support(tickets: DataFrame) -> DataFrame:
    """Count tickets per user and creation date, with average resolution time and CSAT over non-null values."""
    # Integer microseconds sum exactly, so the average is deterministic regardless of task completion order.
    mean_micros = F.avg(micros_between("created_at", "resolved_at"))
    return tickets.groupBy(to_day("created_at").alias("support_date"), "user_id").agg(
        F.count("*").alias("tickets_created"),
        (mean_micros / MICROS_PER_HOUR).alias("avg_resolution_hours"),
        F.avg("csat").alias("avg_csat"),
    )


def fact_monthly_billing(
    stg_invoices: DataFrame, stg_subscriptions: DataFrame
) -> DataFrame:
    """Aggregate invoices per subscription and issue month. `mrr_usd` is the plan price, not the invoiced amount."""
    invoice_totals = stg_invoices.groupBy("month_start", "subscription_id").agg(
        F.count("*").alias("invoices_issued"),
        F.count_if(is_paid()).alias("invoices_paid"),
        F.count_if(is_failed()).alias("invoices_failed"),
        money_sum("amount_usd", is_paid()).alias("amount_paid_usd"),
        money_sum("amount_usd", is_failed()).alias("amount_failed_usd"),
    )
    subscriptions = stg_subscriptions.withColumnRenamed("plan_price_usd", "mrr_usd")
    return invoice_totals.join(with_join_hint(subscriptions), "subscription_id").select(
        *FACT_MONTHLY_BILLING.columns
    )


def fact_churn(stg_subscriptions: DataFrame) -> DataFrame:
    """Return canceled subscriptions with their end date as `churn_date`, excluding those with no end date."""
    churned = stg_subscriptions.where(is_canceled() & F.isnotnull("end_date"))
    return churned.select(
        F.col("end_date").alias("churn_date"), "subscription_id", "user_id", "plan_id"
    )
