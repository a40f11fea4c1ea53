"""Maintain the current state of every support ticket from a stream of updates.

A *history* is a partial aggregate over consecutive updates of one ticket. Single updates and stored tickets are both
histories, and consecutive histories can be merged. This allows a ticket's updates to be aggregated in chunks,
however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtide.operators.joins import lookup_join, union_by_name
from subtide.plans.writes import lookup_stored_rows, upsert
from subtide.sources.scratch import staged
from subtide.sources.tables import TICKET_ACTIVITY, TICKETS, Table
from subtide.sources.warehouse import Transaction, Warehouse
from subtide.streaming.runner import Inbox, start_stream

LIVE_TICKETS = Table(
    "live",
    "tickets",
    f"{TICKETS.ddl}, ticket_status string, updates bigint, times_reopened bigint, last_arrival_id bigint",
    key=("ticket_id",),
    dated_by="created_at",
)

# Maximum number of updates per ticket that a single task sorts.
_ARRIVALS_PER_CHUNK = 1_000_000


def _merge_histories(histories: DataFrame, *by: str) -> DataFrame:
    was_resolved = (
        F.lag("resolved_at")
        .over(Window.partitionBy(*by).orderBy("last_arrival_id"))
        .isNotNull()
    )
    payload_columns = [name for name in TICKETS.columns if name != "ticket_id"]
    merged = (
        histories.withColumn("reopens", was_resolved & F.col("starts_open"))
        .groupBy(*by)
        .agg(
            F.max_by(
                F.struct(*payload_columns, "last_arrival_id"), "last_arrival_id"
            ).alias("last"),
            F.min_by("starts_open", "last_arrival_id").alias("starts_open"),
            F.sum("updates").alias("updates"),
            (F.sum("times_reopened") + F.count_if("reopens")).alias("times_reopened"),
        )
    )
    return merged.select(
        "ticket_id", "last.*", "starts_open", "updates", "times_reopened"
    )


def apply_ticket_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ticket state after applying `updates`, ignoring duplicates and already processed arrivals."""
    high_water_marks = stored.select(
        "ticket_id", F.col("last_arrival_id").alias("seen_through")
    )
    new_updates = lookup_join(updates, high_water_marks, "ticket_id", "left").where(
        F.isnull("seen_through") | (F.col("arrival_id") > F.col("seen_through"))
    )
    single_updates = new_updates.select(
        *TICKETS.columns,
        F.col("arrival_id").alias("last_arrival_id"),
        F.floor(F.col("arrival_id") / _ARRIVALS_PER_CHUNK).alias("piece"),
        F.isnull("resolved_at").alias("starts_open"),
        F.lit(1).alias("updates"),
        F.lit(0).alias("times_reopened"),
    ).distinct()
    chunk_histories = _merge_histories(single_updates, "ticket_id", "piece")
    status = F.when(F.isnull("resolved_at"), "open").otherwise("resolved")
    return _merge_histories(
        union_by_name([stored, chunk_histories]), "ticket_id"
    ).withColumn("ticket_status", status)


def _upsert_tickets(draft: Transaction, updates: DataFrame) -> None:
    with (
        staged(lookup_stored_rows(draft, LIVE_TICKETS, updates)) as stored,
        staged(apply_ticket_updates(stored, updates)) as updated_tickets,
    ):
        upsert(draft, LIVE_TICKETS, updated_tickets, superseded=stored)


def start_ticket_state(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start the stream that maintains `live.tickets`: each ticket's latest state, with update and reopen counts."""
    warehouse.create(LIVE_TICKETS)
    updates = inbox.complete_deliveries(warehouse.spark, TICKET_ACTIVITY)
    return start_stream(warehouse, inbox, "ticket_state", updates, _upsert_tickets)
