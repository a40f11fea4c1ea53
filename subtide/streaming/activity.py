"""Incrementally update the daily activity fact table and user sessions from the event stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtide.model.vocabulary import SESSION_GAP
from subtide.operators.sessions import build_partial_sessions, merge_into_sessions
from subtide.plans.analytics import increment_daily_activity
from subtide.sources.scratch import staged
from subtide.sources.tables import EVENT_ACTIVITY, FACT_DAILY_ACTIVITY, Table
from subtide.sources.warehouse import Transaction, Warehouse
from subtide.streaming.runner import (
    Inbox,
    first_deliveries,
    start_stream,
    with_delivery_counts,
)

LIVE_DAILY_ACTIVITY = replace(FACT_DAILY_ACTIVITY, layer="live")
LIVE_SESSIONS = Table(
    "live",
    "user_sessions",
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint",
    key=("user_id", "session_start"),
    dated_by="session_end",
)


def _read_events_with_delivery_counts(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    events = inbox.complete_deliveries(warehouse.spark, EVENT_ACTIVITY)
    return with_delivery_counts(
        events.drop("properties_json", "received_at"), "event_id"
    )


def _update_daily_activity(draft: Transaction, batch: DataFrame) -> None:
    increment_daily_activity(
        draft, LIVE_DAILY_ACTIVITY, first_deliveries(batch, "event_id")
    )


def start_daily_activity(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a query that counts deduplicated events, however late, by event date in `live.fact_daily_activity`."""
    warehouse.create(LIVE_DAILY_ACTIVITY)
    return start_stream(
        warehouse,
        inbox,
        "daily_activity",
        _read_events_with_delivery_counts(warehouse, inbox),
        _update_daily_activity,
    )


def _extend_sessions(draft: Transaction, events: DataFrame) -> None:
    [min_time] = events.agg(F.min("event_time")).first()
    if min_time is None:
        return
    new_sessions = build_partial_sessions(
        events, "user_id", "event_time", SESSION_GAP, {"event_count": F.count("*")}
    )
    user_bounds = events.groupBy(F.col("user_id").alias("active_user")).agg(
        (F.min("event_time") - F.lit(SESSION_GAP)).alias("reach_start"),
        (F.max("event_time") + F.lit(SESSION_GAP)).alias("reach_end"),
    )
    overlap_condition = [
        F.col("user_id") == F.col("active_user"),
        F.col("session_end") >= F.col("reach_start"),
        F.col("session_start") <= F.col("reach_end"),
    ]

    def merge_new_sessions(existing_sessions: DataFrame) -> DataFrame:
        intervals = existing_sessions.join(
            user_bounds, overlap_condition, "left_semi"
        ).unionByName(new_sessions)
        merged_sessions = merge_into_sessions(intervals, "user_id", SESSION_GAP).drop(
            "session_number"
        )
        return existing_sessions.join(
            user_bounds, overlap_condition, "left_anti"
        ).unionByName(merged_sessions)

    # Sessions are partitioned by end time, so partitions too old to merge with this batch are pruned.
    recent_sessions = draft.locate(
        LIVE_SESSIONS,
        draft.periods_since(LIVE_SESSIONS, (min_time - SESSION_GAP).date()),
    )
    draft.rewrite(
        LIVE_SESSIONS,
        recent_sessions.join(user_bounds, overlap_condition, "left_semi"),
        merge_new_sessions,
    )


def _update_sessions(draft: Transaction, batch: DataFrame) -> None:
    with staged(first_deliveries(batch, "event_id")) as events:
        _extend_sessions(draft, events)


def start_user_sessions(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a query that updates `live.user_sessions`. A late event may create, extend or merge sessions."""
    warehouse.create(LIVE_SESSIONS)
    return start_stream(
        warehouse,
        inbox,
        "user_sessions",
        _read_events_with_delivery_counts(warehouse, inbox),
        _update_sessions,
    )
