"""Approximate reports. Each task aggregates its rows into fixed-size sketches, and only the sketches are merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import hours_between, month_of, period_start
from subtide.functions.measures import safe_divide
from subtide.model.vocabulary import is_paid
from subtide.operators.joins import with_join_hint, lookup_join

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def daily_user_sketches(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Build an active-user HLL sketch and exact `event_count` per day and region. Unknown users get a null region."""
    # Hash first because the sketch ignores the empty string, which is a valid user id.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return (
        activity.join(
            with_join_hint(users.select("user_id", "region")), "user_id", "left"
        )
        .groupBy(F.col("activity_date").alias("date_day"), "region")
        .agg(F.sum("event_count").alias("event_count"), sketch.alias("user_sketch"))
    )


def active_users_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "quarter")
) -> DataFrame:
    """Estimate distinct users per region and period at each grain by merging the daily sketches."""
    periods = [
        F.struct(
            F.lit(g).alias("grain"), period_start("date_day", g).alias("period_start")
        )
        for g in grains
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("active_users"),
        )
    )


def approx_payment_delay_quantiles(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from invoice issue to payment, per issue month and plan."""
    delays = invoices.where(is_paid()).select(
        "subscription_id",
        month_of("issued_at").alias("month_start"),
        hours_between("issued_at", "paid_at").alias("delay"),
    )
    estimates = F.percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        lookup_join(
            delays,
            subscriptions.select("subscription_id", "plan_id"),
            "subscription_id",
        )
        .groupBy("month_start", "plan_id")
        .agg(
            F.count("*").alias("paid_invoices"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def approx_heavy_accounts(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every user with at least `min_share` of a month's events, and none with under half that.

    A frequent-items sketch that tracks m users never undercounts, and overcounts by less than 3.5 / m of the events.
    It is sized here to keep the error below `min_share` / 4.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        events.groupBy(month_of("event_time").alias("month_start"))
        .agg(top_users.alias("busiest"), F.count("*").alias("month_events"))
        .select(
            "month_start",
            F.inline("busiest").alias("user_id", "estimated_events"),
            "month_events",
        )
        .where(safe_divide("estimated_events", "month_events") >= min_share)
    )
