"""Audits for data quality issues that key and not-null constraints do not catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.columns import all_matching_labels, first_matching_label
from subtide.functions.dates import to_day, month_of, coalesce_end_date
from subtide.functions.measures import safe_divide
from subtide.functions.parsing import empty_as_null
from subtide.model.vocabulary import CSAT_SCALE, is_canceled
from subtide.operators.joins import with_join_hint, lookup_join, union_by_name
from subtide.sources.scratch import materialize

_LABEL_COLUMNS = ("industry", "region", "sales_rep")


def _run_checks(df: DataFrame, id_column: str, checks: dict[str, Column]) -> DataFrame:
    flagged_df = df.where(first_matching_label(checks).isNotNull())
    return flagged_df.select(
        F.explode(all_matching_labels(checks)).alias("finding"),
        F.col(id_column).alias("row_id"),
    )


def find_overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions that overlap another subscription of the same user by at least one day.

    Avoids a pairwise self-join by using a window over one row per user and start date. A subscription overlaps if
    another starts on the same day, an earlier one is still active when it starts, or the next starts before it ends.
    """
    end_date = coalesce_end_date("end_at")
    valid_df = subscriptions.where(end_date > F.col("start_at"))
    user_window = Window.partitionBy("user_id").orderBy("start_at")
    starts_df = valid_df.groupBy("user_id", "start_at").agg(
        F.count("*").alias("starting"), F.max(end_date).alias("last_end")
    )
    bounds_df = starts_df.select(
        "user_id",
        "start_at",
        "starting",
        F.max("last_end")
        .over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_end"),
        F.lead("start_at").over(user_window).alias("next_start"),
    )
    has_overlap = (
        (F.col("starting") > 1)
        | (F.col("earlier_end") > F.col("start_at"))
        | (F.col("next_start") < end_date)
    )
    return (
        valid_df.join(bounds_df, ["user_id", "start_at"])
        .where(has_overlap)
        .select(*subscriptions.columns)
    )


def find_events_before_signup(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return events dated before their user's signup date.

    Each user's earliest event identifies the few affected users, and only those are joined back to the events.
    """
    is_before_signup = to_day("event_time") < F.col("created_at")
    first_events_df = events.groupBy("user_id").agg(
        F.min("event_time").alias("event_time")
    )
    signups_df = users.select("user_id", "created_at")
    affected_users_df = materialize(
        first_events_df.join(with_join_hint(signups_df), "user_id")
        .where(is_before_signup)
        .drop("event_time")
    )
    return lookup_join(
        events.select("event_id", "user_id", "event_time"), affected_users_df, "user_id"
    ).where(is_before_signup)


def find_inconsistent_rows(
    users: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Return one row per `finding` and `row_id` for stored rows that satisfy the constraints but distort a metric."""
    has_end = F.isnotnull("end_at")
    subscription_checks = {
        "canceled_without_end": is_canceled() & ~has_end,
        "ended_not_canceled": ~is_canceled() & has_end,
        "end_before_start": F.col("end_at") < F.col("start_at"),
    }
    ticket_checks = {
        "resolved_before_created": F.col("resolved_at") < F.col("created_at"),
        "csat_out_of_range": ~F.col("csat").between(*CSAT_SCALE),
    }
    overlapping_df = find_overlapping_subscriptions(subscriptions)
    return union_by_name(
        [
            _run_checks(subscriptions, "subscription_id", subscription_checks),
            _run_checks(
                overlapping_df,
                "subscription_id",
                {"overlapping_subscription": F.lit(True)},
            ),
            _run_checks(
                find_events_before_signup(events, users),
                "event_id",
                {"event_before_signup": F.lit(True)},
            ),
            _run_checks(
                invoices,
                "invoice_id",
                {"paid_before_issue": F.col("paid_at") < F.col("issued_at")},
            ),
            _run_checks(tickets, "ticket_id", ticket_checks),
        ]
    )


def double_counted_events(events: DataFrame) -> DataFrame:
    """Count duplicate events (same user, name and timestamp, but a different ID) per month and event name.

    These retries pass the primary key check and inflate the activity fact table.
    """
    return (
        events.groupBy(month_of("event_time").alias("month_start"), "event_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id", "event_time").alias("actions"),
        )
        .withColumn("surplus_events", F.col("event_count") - F.col("actions"))
        .withColumn("surplus_share", safe_divide("surplus_events", "event_count"))
    )


def feed_changes(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return users that the feed duplicates, adds, removes or changes, with `changed_columns` for changed users."""
    attributes = F.struct(*(empty_as_null(name).alias(name) for name in _LABEL_COLUMNS))
    feed_users_df = (
        feed.where(F.col("customer_id") != "")
        .groupBy(F.col("customer_id").alias("user_id"))
        .agg(F.count("*").alias("feed_rows"), F.any_value(attributes).alias("new"))
    )
    differences = {
        name: ~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        for name in _LABEL_COLUMNS
    }
    change_type = first_matching_label(
        {
            "repeated": F.col("feed_rows") > 1,
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "changed": first_matching_label(differences).isNotNull(),
        }
    )
    changed_columns = F.when(
        F.col("change_type") == "changed",
        F.array_join(all_matching_labels(differences), ","),
    )
    return (
        feed_users_df.join(
            users.select("user_id", attributes.alias("old")), "user_id", "full"
        )
        .withColumn("change_type", change_type)
        .where(F.isnotnull("change_type"))
        .select("user_id", "change_type", changed_columns.alias("changed_columns"))
    )
