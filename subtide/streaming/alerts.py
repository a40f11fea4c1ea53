"""Alerts for customers who open a support ticket soon after a failed payment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtide.operators.joins import interval_join, lookup_join, union_by_name
from subtide.plans.writes import insert_if_absent
from subtide.session import map_in_parallel
from subtide.sources.tables import (
    INVOICE_ACTIVITY,
    SUBSCRIPTIONS,
    TICKET_ACTIVITY,
    Table,
)
from subtide.sources.warehouse import Transaction, Warehouse
from subtide.streaming.runner import Inbox, start_stream

ALERT_WINDOW = timedelta(hours=72)

PAYMENT_ALERTS = Table(
    "live",
    "failed_payment_tickets",
    """invoice_id string, ticket_id string, user_id string, failed_at timestamp_ntz, ticket_created_at timestamp_ntz,
    category string""",
    key=("invoice_id", "ticket_id"),
    dated_by="failed_at",
)
SEEN_FAILURES = Table(
    "live",
    "alert_seen_failures",
    "invoice_id string, user_id string, failed_at timestamp_ntz",
    key=("invoice_id",),
    dated_by="failed_at",
)
SEEN_TICKETS = Table(
    "live",
    "alert_seen_tickets",
    "ticket_id string, user_id string, ticket_created_at timestamp_ntz, category string",
    key=("ticket_id",),
    dated_by="ticket_created_at",
)


def _join_failures_to_tickets(failures: DataFrame, tickets: DataFrame) -> DataFrame:
    return interval_join(
        failures, tickets, "user_id", "failed_at", "ticket_created_at", ALERT_WINDOW
    )


def _emit_alerts(draft: Transaction, batch: DataFrame) -> None:
    failures = batch.where(F.isnotnull("invoice_id")).select(
        "invoice_id", "subscription_id", "failed_at", "arrival_id"
    )
    subscriptions = draft.read(SUBSCRIPTIONS).select("subscription_id", "user_id")
    incoming = {
        SEEN_FAILURES: lookup_join(failures, subscriptions, "subscription_id"),
        SEEN_TICKETS: batch.where(F.isnotnull("ticket_id")).select(
            *SEEN_TICKETS.columns, "arrival_id"
        ),
    }
    new_failures, new_tickets = map_in_parallel(
        draft.spark,
        lambda table: insert_if_absent(
            draft, table, incoming[table], order=["arrival_id"]
        ),
        incoming,
    )
    [min_time] = batch.agg(
        F.least(F.min("failed_at"), F.min("ticket_created_at"))
    ).first()
    if min_time is None:
        return
    start_date = (min_time - ALERT_WINDOW).date()
    # A pair is emitted in the micro-batch where its second side arrives, so it appears in exactly one of these joins.
    alerts = [
        _join_failures_to_tickets(
            new_failures, draft.read_since(SEEN_TICKETS, start_date)
        ),
        _join_failures_to_tickets(
            draft.base.read_since(SEEN_FAILURES, start_date), new_tickets
        ),
    ]
    draft.append(PAYMENT_ALERTS, union_by_name(alerts))


def start_payment_alerts(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Append to `live.failed_payment_tickets` each ticket opened within 72 hours of its user's failed payment.

    Either side may arrive first, with any delay. Only the first delivery of each failure and ticket is used, so a later
    successful payment does not retract an alert.
    """
    warehouse.create(PAYMENT_ALERTS, SEEN_FAILURES, SEEN_TICKETS)
    failure_columns = ["invoice_id", "subscription_id", "failed_at", "arrival_id"]
    failures = (
        inbox.deliveries(warehouse.spark, INVOICE_ACTIVITY)
        .select(*failure_columns)
        .dropna()
    )
    tickets = inbox.complete_deliveries(warehouse.spark, TICKET_ACTIVITY).select(
        "ticket_id",
        "user_id",
        F.col("created_at").alias("ticket_created_at"),
        "category",
        "arrival_id",
    )
    return start_stream(
        warehouse,
        inbox,
        "payment_alerts",
        union_by_name([failures, tickets]),
        _emit_alerts,
    )
