"""Staging transforms that standardize raw column names and add derived columns shared by downstream layers.

These views are not materialized, so columns that are unused downstream are pruned and never computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import to_day, hours_between, month_of
from subtide.functions.measures import MONEY
from subtide.functions.parsing import extract_json_field
from subtide.model.vocabulary import is_failed, is_paid
from subtide.operators.joins import lookup_join


def priced_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's `price_usd` to each subscription, dropping subscriptions with no matching plan."""
    return lookup_join(subscriptions, plans.select("plan_id", "price_usd"), "plan_id")


def stg_users(users: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return all users with their latest scores and monthly revenue, which are null if unknown."""
    return users.join(attributes, "user_id", "left").select(
        "user_id",
        F.col("created_at").alias("signup_date"),
        "industry",
        "region",
        "sales_rep",
        "usage_score",
        "nps_score",
        "base_mrr",
    )


def stg_plans(plans: DataFrame) -> DataFrame:
    """Return plans with prices rounded to whole cents."""
    return plans.select(
        "plan_id", "plan_name", F.col("price_usd").cast(MONEY), "billing_period"
    )


def stg_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return subscriptions to known plans with the plan price. Invalid dates and statuses pass through unchanged."""
    return priced_subscriptions(subscriptions, plans).select(
        "subscription_id",
        "user_id",
        "plan_id",
        F.col("start_at").alias("start_date"),
        F.col("end_at").alias("end_date"),
        "status",
        F.col("price_usd").alias("plan_price_usd"),
    )


def stg_events(events: DataFrame) -> DataFrame:
    """Return events with their date and the `feature` extracted from their JSON properties, if present."""
    return events.select(
        "event_id",
        "user_id",
        "event_time",
        to_day("event_time").alias("event_date"),
        "event_name",
        extract_json_field("properties_json", "feature").alias("feature"),
    )


def stg_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices with their issue date and month, and a status of 'paid', 'failed' or 'open'."""
    return invoices.select(
        "invoice_id",
        "subscription_id",
        "amount_usd",
        "issued_at",
        to_day("issued_at").alias("issued_date"),
        month_of("issued_at").alias("month_start"),
        "paid_at",
        "failed_at",
        F.when(is_paid(), "paid")
        .when(is_failed(), "failed")
        .otherwise("open")
        .alias("invoice_status"),
        "failure_reason",
    )


def stg_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets with their creation date and hours to resolution (null for open tickets)."""
    return tickets.select(
        "ticket_id",
        "user_id",
        "created_at",
        to_day("created_at").alias("created_date"),
        "category",
        "resolved_at",
        hours_between("created_at", "resolved_at").alias("resolution_hours"),
        "csat",
    )
