"""Monthly billing schedules and subscription lookups for sampled customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import month_from_index, month_index, shift_month, steps
from subtide.model.staging import priced_subscriptions
from subtide.operators.joins import lookup_join, union_by_name

# Monthly invoices are issued on the 1st at 09:00.
ISSUE_TIME = timedelta(hours=9)


def explode_billing_months(
    subscriptions: DataFrame, start: date | None, end: date
) -> DataFrame:
    """Return one row per subscription and billing month (`month_start`) from `start`, if given, through `end`.

    There is no proration: a subscription's first and last months are billed in full, regardless of its status.
    """
    billing_start = (
        F.col("start_at") if start is None else F.greatest("start_at", F.lit(start))
    )
    months = steps(
        month_index(billing_start), month_index(F.least("end_at", F.lit(end)))
    )
    exploded = subscriptions.withColumn("_month", F.explode(months))
    return exploded.withColumn("month_start", month_from_index("_month")).drop("_month")


def billing_schedule(
    subscriptions: DataFrame,
    plans: DataFrame,
    start: date | None,
    end: date,
    *,
    incremental: bool = False,
) -> DataFrame:
    """Generate the monthly invoices due in a date range, at the plan price.

    Invoice IDs are derived from the subscription and month so that duplicates can be detected. If `incremental`, dates
    before `start` are assumed to be billed by a previous run, so the first month is skipped when `start` is mid-month.
    """
    if incremental and start is not None and start.day > 1:
        start = shift_month(start, 1)
    year_and_month = F.lpad(
        (F.year("month_start") * 100 + F.month("month_start")).cast("string"),
        len("yyyyMM"),
        "0",
    )
    return explode_billing_months(
        priced_subscriptions(subscriptions, plans), start, end
    ).select(
        F.concat_ws("_", F.lit("inv"), "subscription_id", year_and_month).alias(
            "invoice_id"
        ),
        "subscription_id",
        F.col("price_usd").alias("amount_usd"),
        (F.col("month_start").cast("timestamp_ntz") + F.lit(ISSUE_TIME)).alias(
            "issued_at"
        ),
    )


def sampled_subscriptions(
    subscriptions: DataFrame, plans: DataFrame, sample: DataFrame
) -> DataFrame:
    """Return priced subscriptions for the sampled users. Users with none get one row with null subscription columns."""
    sampled_ids = sample.select("user_id")
    matched = lookup_join(
        priced_subscriptions(subscriptions, plans), sampled_ids, "user_id", "left_semi"
    )
    unmatched_users = sampled_ids.join(
        matched.select("user_id").distinct(), "user_id", "left_anti"
    )
    columns = [
        "user_id",
        "subscription_id",
        "plan_id",
        "start_at",
        "end_at",
        "status",
        "price_usd",
    ]
    return union_by_name([matched.select(*columns), unmatched_users])
