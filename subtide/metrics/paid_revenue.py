"""Collected revenue by customer, cohort and sales rep. Revenue is attributed to the period the invoice was issued."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import month_from_index, month_index, period_start
from subtide.functions.measures import money_sum, as_money_total, safe_divide
from subtide.model.vocabulary import is_paid
from subtide.operators.joins import union_and_sum, with_join_hint, lookup_join
from subtide.operators.ranking import with_running_totals
from subtide.operators.timeline import fill_timeline


def join_payments_to_user_labels(
    labels: DataFrame, subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Join each paid invoice's `issued_at` and `amount_usd` to its user's row in `labels`, dropping unmatched users.

    Labels are joined to subscriptions first, so the much larger invoices table is joined only once.
    """
    labeled_subscriptions = lookup_join(
        subscriptions.select("subscription_id", "user_id"), labels, "user_id"
    )
    paid_invoices = invoices.where(is_paid()).select(
        "subscription_id", "issued_at", "amount_usd"
    )
    return lookup_join(paid_invoices, labeled_subscriptions, "subscription_id")


def cohort_lifetime_revenue(
    users: DataFrame, subscriptions: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative paid revenue, in total and per user, by signup cohort and months since signup through `as_of`.

    Cohort size includes non-paying users. Invoices issued before the signup month are attributed to the signup month.
    """
    user_cohorts = users.select("user_id", month_index("created_at").alias("cohort"))
    sizes = user_cohorts.groupBy("cohort").agg(
        F.lit(0).alias("months_since_signup"), F.count("*").alias("signups")
    )
    age_months = F.greatest(month_index("issued_at") - F.col("cohort"), F.lit(0))
    revenue = join_payments_to_user_labels(
        user_cohorts, subscriptions, invoices
    ).select(
        "cohort",
        age_months.alias("months_since_signup"),
        F.col("amount_usd").alias("paid_revenue_usd"),
    )
    filled = fill_timeline(
        union_and_sum([sizes, revenue], ["cohort", "months_since_signup"]),
        "months_since_signup",
        0,
        month_index(as_of) - F.col("cohort"),
        by=["cohort"],
        running={
            "cohort_size": F.sum("signups"),
            "cumulative": F.sum("paid_revenue_usd"),
        },
    )
    return filled.select(
        month_from_index("cohort").alias("cohort_month"),
        "months_since_signup",
        "cohort_size",
        as_money_total("paid_revenue_usd").alias("paid_revenue_usd"),
        as_money_total("cumulative").alias("cumulative_revenue_usd"),
        safe_divide("cumulative", "cohort_size").alias("revenue_per_user"),
    )


def revenue_concentration(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rank all users with positive paid revenue, highest first, and compute the cumulative revenue share."""
    revenue_by_user = (
        invoices.where(is_paid())
        .groupBy("subscription_id")
        .agg(F.sum("amount_usd").alias("amount_usd"))
        .join(
            with_join_hint(subscriptions.select("subscription_id", "user_id")),
            "subscription_id",
        )
        .groupBy("user_id")
        .agg(money_sum("amount_usd").alias("paid_revenue_usd"))
        .where(F.col("paid_revenue_usd") > 0)
    )
    ranked = with_running_totals(
        revenue_by_user,
        [F.desc("paid_revenue_usd"), F.asc("user_id")],
        {"revenue_rank": F.lit(1), "revenue": F.col("paid_revenue_usd")},
    )
    return ranked.select(
        "user_id",
        "paid_revenue_usd",
        "revenue_rank",
        safe_divide("revenue", "revenue_overall").alias("cumulative_share"),
        F.ceil(safe_divide(10 * F.col("revenue_rank"), "revenue_rank_overall"))
        .cast("int")
        .alias("decile"),
    )


def sales_rep_ranking(
    users: DataFrame, subscriptions: DataFrame, invoices: DataFrame, top: int
) -> DataFrame:
    """Return the `top` sales reps by paid revenue per region and quarter, ties included, with prior-quarter revenue."""
    assigned_users = users.where(F.isnotnull("sales_rep")).select(
        "user_id", "region", "sales_rep"
    )
    quarterly = (
        join_payments_to_user_labels(assigned_users, subscriptions, invoices)
        .groupBy(
            period_start("issued_at", "quarter").alias("quarter_start"),
            "region",
            "sales_rep",
        )
        .agg(
            money_sum("amount_usd").alias("paid_revenue_usd"),
            F.count_distinct("user_id").alias("paying_customers"),
        )
    )
    rep_window = Window.partitionBy("region", "sales_rep").orderBy(
        month_index("quarter_start")
    )
    prev_quarter_window = rep_window.rangeBetween(-3, -3)
    rank_window = Window.partitionBy("quarter_start", "region").orderBy(
        F.desc("paid_revenue_usd")
    )
    return (
        quarterly.withColumn(
            "previous_revenue_usd",
            as_money_total(F.sum("paid_revenue_usd").over(prev_quarter_window)),
        )
        .withColumn("rep_rank", F.rank().over(rank_window))
        .where(F.col("rep_rank") <= top)
        .select(
            "quarter_start",
            "region",
            "sales_rep",
            "rep_rank",
            "paid_revenue_usd",
            "paying_customers",
            "previous_revenue_usd",
        )
    )
