"""Reports that combine all source tables. Each table is pre-aggregated to avoid join fan-out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import to_day, month_from_index, month_index
from subtide.functions.measures import money_sum, as_money_total, safe_divide
from subtide.metrics.paid_revenue import join_payments_to_user_labels
from subtide.model.vocabulary import is_failed, is_live_on, is_paid
from subtide.operators.joins import (
    union_and_sum,
    with_join_hint,
    lookup_join,
    union_by_name,
)
from subtide.operators.keyed import last_per_key
from subtide.operators.timeline import coverage_changes, fill_timeline


def customer_360(
    users: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    nps: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per user with MRR on `as_of`, lifetime usage, billing and support metrics, and latest NPS."""
    subscription_stats = (
        lookup_join(subscriptions, plans, "plan_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("subscriptions"),
            money_sum("price_usd", is_live_on(as_of)).alias("mrr_usd"),
        )
    )
    usage_stats = events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct(to_day("event_time")).alias("active_days"),
        F.max("event_time").alias("last_event_time"),
    )
    billing_stats = (
        invoices.groupBy("subscription_id")
        .agg(
            money_sum("amount_usd", is_paid()).alias("paid"),
            F.count_if(is_failed()).alias("failed"),
        )
        .join(
            with_join_hint(subscriptions.select("subscription_id", "user_id")),
            "subscription_id",
        )
        .groupBy("user_id")
        .agg(
            money_sum("paid").alias("paid_revenue_usd"),
            F.sum("failed").alias("invoices_failed"),
        )
    )
    support_stats = tickets.groupBy("user_id").agg(
        F.count("*").alias("tickets_created"),
        F.count_if(F.isnull("resolved_at")).alias("open_tickets"),
        F.avg("csat").alias("avg_csat"),
    )
    latest_responses = last_per_key(nps, ["user_id"], ["survey_at", "nps_id"])
    latest_nps = latest_responses.select(
        "user_id", F.col("nps_score").alias("latest_nps")
    )

    profile = users.select(
        "user_id", "industry", "region", F.col("created_at").alias("signup_date")
    )
    for user_stats in (
        subscription_stats,
        usage_stats,
        billing_stats,
        support_stats,
        latest_nps,
    ):
        profile = profile.join(user_stats, "user_id", "left")
    return profile.fillna(
        0, [name for name in profile.columns if name not in ("avg_csat", "latest_nps")]
    )


def kpi_monthly_by_region(
    users: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute KPIs per region for every month from the first signup through `as_of`.

    Churn is measured against the opening customer base: the fraction of customers at the end of the previous month who
    are no longer customers at the end of this month.
    """
    customer_changes = coverage_changes(
        subscriptions, ["user_id"], month_index("start_at"), month_index("end_at")
    )
    active_users = events.select(
        "user_id", month_index("event_time").alias("step")
    ).distinct()
    monthly_user_metrics = [
        active_users.withColumn("mau", F.lit(1)),
        customer_changes.withColumn(
            "lost_customers", (F.col("change") < 0).cast("int")
        ),
        tickets.groupBy("user_id", month_index("created_at").alias("step")).agg(
            F.count("*").alias("tickets_created")
        ),
    ]
    user_regions = users.select("user_id", "region")
    regional_metrics = (
        union_by_name(monthly_user_metrics)
        .join(with_join_hint(user_regions), "user_id")
        .drop("user_id")
    )
    revenue = join_payments_to_user_labels(
        user_regions, subscriptions, invoices
    ).select(
        "region",
        month_index("issued_at").alias("step"),
        F.col("amount_usd").alias("paid_revenue_usd"),
    )
    signups = users.select(
        "region", month_index("created_at").alias("step"), F.lit(1).alias("new_signups")
    )
    monthly_totals = fill_timeline(
        union_and_sum([regional_metrics, revenue, signups], ["region", "step"]),
        "step",
        users.agg(month_index(F.min("created_at"))).scalar(),
        month_index(as_of),
        by=["region"],
        running={"closing_customers": F.sum("change")},
    )
    return monthly_totals.withColumn(
        "opening_customers", F.col("closing_customers") - F.col("change")
    ).select(
        month_from_index("step").alias("month_start"),
        "region",
        "mau",
        "new_signups",
        "opening_customers",
        "lost_customers",
        safe_divide("lost_customers", "opening_customers").alias("churn_rate"),
        "tickets_created",
        as_money_total("paid_revenue_usd").alias("paid_revenue_usd"),
    )
