"""Streaming ingestion into the raw layer. Unlike the bookmark-based batch job, it also loads late-arriving rows."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from subtide.plans.ingest import append_deliveries
from subtide.sources.tables import ACTIVITIES, ActivityType
from subtide.sources.warehouse import Warehouse
from subtide.streaming.runner import Inbox, start_stream


def start_ingest(
    warehouse: Warehouse, inbox: Inbox, activity: ActivityType
) -> StreamingQuery:
    """Start a query that ingests one activity type, appending each ID exactly once and quarantining invalid records.

    Records are deduplicated against the target table rather than streaming state, since batch jobs also write to it.
    """
    deliveries = inbox.deliveries(warehouse.spark, activity)
    query_name = f"ingest_{activity.name}"
    return start_stream(
        warehouse,
        inbox,
        query_name,
        deliveries,
        lambda txn, batch: append_deliveries(txn, activity, batch),
    )


def start_activity_ingest(warehouse: Warehouse, inbox: Inbox) -> list[StreamingQuery]:
    """Start independent ingestion queries for events, invoices and tickets."""
    return [start_ingest(warehouse, inbox, activity) for activity in ACTIVITIES]
