"""Billing operations reports: invoice reconciliation, payment failures and receivables aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.columns import first_matching_label
from subtide.functions.dates import (
    to_day,
    month_from_index,
    month_index,
    month_of,
    on_or_before,
    steps,
)
from subtide.functions.measures import MONEY, money_sum, as_money_total, safe_divide
from subtide.model.billing import explode_billing_months
from subtide.model.scoring import PAYMENT_FAILURE
from subtide.model.staging import priced_subscriptions
from subtide.model.vocabulary import ever_failed, is_canceled, is_paid
from subtide.operators.joins import with_join_hint, null_safe_join, union_by_name
from subtide.operators.ranking import duration_quantiles

# Minimum age in days for each aging bucket of unpaid invoices.
AGING_BUCKETS = {"over_90": 91, "61-90": 61, "31-60": 31, "0-30": 0}


def invoice_reconciliation(
    subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Return the subscription-months through `as_of` whose invoices do not match the billing schedule.

    `finding` is 'missing', 'not_due' or 'amount_differs'.
    """
    priced = priced_subscriptions(subscriptions, plans)
    due = explode_billing_months(priced, None, as_of).select(
        "subscription_id", "month_start", "price_usd"
    )
    issued = invoices.where(on_or_before("issued_at", as_of)).select(
        "subscription_id", month_of("issued_at").alias("month_start"), "amount_usd"
    )
    finding = first_matching_label(
        {
            "missing": F.col("invoices") == 0,
            "not_due": F.isnull("price_usd"),
            "amount_differs": F.col("billed_usd") != F.col("price_usd"),
        }
    )
    due_usd = F.coalesce("price_usd", F.lit(0)).cast(MONEY)
    discrepancies = (
        union_by_name([due, issued])
        .groupBy("subscription_id", "month_start")
        .agg(
            F.max("price_usd").alias("price_usd"),
            F.count("amount_usd").alias("invoices"),
            money_sum("amount_usd").alias("billed_usd"),
        )
        .where(finding.isNotNull())
    )
    return discrepancies.join(
        with_join_hint(priced.select("subscription_id")), "subscription_id"
    ).select(
        "subscription_id",
        "month_start",
        finding.alias("finding"),
        "invoices",
        due_usd.alias("due_usd"),
        "billed_usd",
        as_money_total(F.col("billed_usd") - due_usd).alias("difference_usd"),
    )


def failed_payment_recovery(invoices: DataFrame) -> DataFrame:
    """Compute the recovery rate and median recovery time of failed invoices, per issue month and failure reason."""
    group_keys = ["month_start", "failure_reason"]
    failures = invoices.where(ever_failed()).withColumn(
        "month_start", month_of("issued_at")
    )
    totals = failures.groupBy(*group_keys).agg(
        F.count("*").alias("failed_invoices"),
        F.count("paid_at").alias("recovered_invoices"),
        safe_divide(F.count("paid_at"), F.count("*")).alias("recovery_rate"),
        money_sum("amount_usd", is_paid()).alias("recovered_usd"),
        money_sum("amount_usd", ~is_paid()).alias("unpaid_usd"),
    )
    medians = duration_quantiles(
        failures, group_keys, "failed_at", "paid_at", {"median_hours_to_recover": 0.5}
    )
    return null_safe_join(totals, medians, group_keys, "left")


def payment_failure_streaks(
    invoices: DataFrame, subscriptions: DataFrame, min_months: int = 2
) -> DataFrame:
    """Find each subscription's streaks of consecutive months with a failed payment, including payments later recovered.

    `canceled_after` is true if the subscription was canceled in the streak's last month or the following month.
    """
    failure_months = (
        invoices.where(ever_failed())
        .groupBy("subscription_id", month_index("issued_at").alias("month"))
        .agg(money_sum("amount_usd", ~is_paid()).alias("unpaid_usd"))
    )
    # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the streak.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy("subscription_id").orderBy("month")
    )
    streaks = (
        failure_months.withColumn("run", streak_id)
        .groupBy("subscription_id", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            money_sum("unpaid_usd").alias("unpaid_usd"),
        )
        .withColumn("months", F.col("last") - F.col("first") + 1)
        .where(F.col("months") >= min_months)
    )
    cancellations = subscriptions.where(is_canceled()).select(
        "subscription_id", month_index("end_at").alias("ended")
    )
    return streaks.join(cancellations, "subscription_id", "left").select(
        "subscription_id",
        month_from_index("first").alias("first_month"),
        month_from_index("last").alias("last_month"),
        "months",
        "unpaid_usd",
        F.coalesce((F.col("ended") - F.col("last")).between(0, 1), F.lit(False)).alias(
            "canceled_after"
        ),
    )


def receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Summarize unpaid invoices by aging bucket at each month end through the month of `as_of`, with no write-offs.

    Each invoice is exploded only to the month ends at which it is outstanding, so the many paid promptly add no rows.
    """
    unpaid_months = steps(
        month_index("issued_at"),
        F.least(month_index("paid_at") - 1, month_index(as_of)),
    )
    age = F.datediff("month_end", to_day("issued_at"))
    return (
        invoices.withColumn("month", F.explode(unpaid_months))
        .withColumn("month_end", F.last_day(month_from_index("month")))
        .groupBy(
            "month_end",
            first_matching_label(
                {bucket: age >= min_age for bucket, min_age in AGING_BUCKETS.items()}
            ).alias("age_band"),
        )
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("subscription_id").alias("subscriptions"),
            money_sum("amount_usd").alias("outstanding_usd"),
        )
    )


def risk_score_calibration(
    invoices: DataFrame, subscriptions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute the observed invoice failure rate for each rule-based payment failure risk score."""
    counts_by_user = (
        invoices.groupBy("subscription_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count("failed_at").alias("failed_invoices"),
        )
        .join(
            with_join_hint(subscriptions.select("subscription_id", "user_id")),
            "subscription_id",
        )
        .groupBy("user_id")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.sum("failed_invoices").alias("failed_invoices"),
        )
    )
    return (
        counts_by_user.join(attributes, "user_id", "left")
        .groupBy(PAYMENT_FAILURE.risk().cast("decimal(4,3)").alias("predicted_risk"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("invoices").alias("invoices"),
            F.sum("failed_invoices").alias("failed_invoices"),
        )
        .withColumn("observed_rate", safe_divide("failed_invoices", "invoices"))
    )
