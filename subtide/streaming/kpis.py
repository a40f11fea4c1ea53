"""Streaming daily KPIs: active users, tickets, failed invoices and paid revenue, computed from three streams.

Each micro-batch is converted to per-day deltas. A new invoice version retracts the previous version's contribution, so
daily totals are corrected when an invoice fails, is later paid, or moves to another date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtide.functions.dates import to_day
from subtide.model.vocabulary import is_failed, is_paid
from subtide.operators.joins import union_and_sum, union_by_name
from subtide.operators.keyed import last_per_key
from subtide.plans.writes import insert_if_absent, lookup_stored_rows, upsert
from subtide.session import run_in_parallel
from subtide.sources.scratch import staged
from subtide.sources.tables import (
    EVENT_ACTIVITY,
    INVOICE_ACTIVITY,
    TICKET_ACTIVITY,
    ActivityType,
    Table,
)
from subtide.sources.warehouse import Transaction, Warehouse
from subtide.streaming.runner import (
    Inbox,
    first_deliveries,
    start_stream,
    with_delivery_counts,
)

LIVE_KPIS = Table(
    "live",
    "kpi_daily",
    """date_day date, dau bigint, tickets_created bigint, invoices_failed bigint, paid_revenue_usd decimal(20,2),
    invoices_issued bigint""",
    key=("date_day",),
)
COUNTED_USERS = Table(
    "live",
    "kpi_counted_users",
    "date_day date, user_id string",
    key=("date_day", "user_id"),
    dated_by="date_day",
    partitioned_by_date=True,
)
COUNTED_INVOICES = Table(
    "live",
    "kpi_counted_invoices",
    """row_id string, arrival_id bigint, date_day date, invoices_issued int, invoices_failed int,
    paid_revenue_usd decimal(10,2)""",
    key=("row_id",),
    dated_by="date_day",
)
_INVOICE_MEASURES = ("invoices_issued", "invoices_failed", "paid_revenue_usd")


def _filter_by_activity(batch: DataFrame, activity: ActivityType) -> DataFrame:
    return batch.where(F.col("kind") == activity.name)


def _first_deliveries_for_activity(
    batch: DataFrame, activity: ActivityType
) -> DataFrame:
    return first_deliveries(_filter_by_activity(batch, activity), "row_id")


def _compute_dau_deltas(draft: Transaction, batch: DataFrame) -> DataFrame:
    with staged(
        COUNTED_USERS.conform(
            _first_deliveries_for_activity(batch, EVENT_ACTIVITY)
        ).distinct()
    ) as user_days:
        return insert_if_absent(draft, COUNTED_USERS, user_days).select(
            "date_day", F.lit(1).alias("dau")
        )


def _compute_invoice_deltas(draft: Transaction, batch: DataFrame) -> DataFrame:
    versions = COUNTED_INVOICES.conform(_filter_by_activity(batch, INVOICE_ACTIVITY))
    with (
        staged(lookup_stored_rows(draft, COUNTED_INVOICES, versions)) as superseded,
        staged(
            last_per_key(
                union_by_name([versions, superseded]),
                COUNTED_INVOICES.key,
                ["arrival_id"],
            )
        ) as latest,
    ):
        upsert(draft, COUNTED_INVOICES, latest, superseded)
    before = draft.base.read_unshared(COUNTED_INVOICES, draft)
    after = draft.read_unshared(COUNTED_INVOICES, draft.base)
    retractions = before.select(
        "date_day", *((-F.col(name)).alias(name) for name in _INVOICE_MEASURES)
    )
    return retractions.union(after.select("date_day", *_INVOICE_MEASURES))


def _compute_ticket_deltas(batch: DataFrame) -> DataFrame:
    return _first_deliveries_for_activity(batch, TICKET_ACTIVITY).select(
        "date_day", F.lit(1).alias("tickets_created")
    )


def _update_kpis(draft: Transaction, batch: DataFrame) -> None:
    deltas = run_in_parallel(
        draft.spark,
        lambda: _compute_dau_deltas(draft, batch),
        lambda: _compute_invoice_deltas(draft, batch),
    )
    daily_kpis = union_and_sum(
        [draft.read(LIVE_KPIS), _compute_ticket_deltas(batch), *deltas], ["date_day"]
    )
    draft.replace(
        LIVE_KPIS,
        daily_kpis.where(F.greatest("dau", "tickets_created", "invoices_issued") > 0),
    )


def start_daily_kpis(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Maintain `live.kpi_daily` using the first delivery of each event or ticket and the latest of each invoice."""

    def read_activity_stream(
        activity: ActivityType, *columns: Column | str
    ) -> DataFrame:
        return inbox.complete_deliveries(warehouse.spark, activity).select(
            F.lit(activity.name).alias("kind"),
            F.col(activity.id_column).alias("row_id"),
            "arrival_id",
            to_day(activity.time_column).alias("date_day"),
            *columns,
        )

    warehouse.create(LIVE_KPIS, COUNTED_USERS, COUNTED_INVOICES)
    invoices = read_activity_stream(
        INVOICE_ACTIVITY,
        F.lit(1).alias("invoices_issued"),
        is_failed().cast("int").alias("invoices_failed"),
        F.when(is_paid(), F.col("amount_usd")).alias("paid_revenue_usd"),
    )
    events_and_tickets = union_by_name(
        [
            read_activity_stream(EVENT_ACTIVITY, "user_id"),
            read_activity_stream(TICKET_ACTIVITY),
        ]
    )
    with_counts = with_delivery_counts(events_and_tickets, "kind", "row_id")
    return start_stream(
        warehouse,
        inbox,
        "daily_kpis",
        union_by_name([with_counts, invoices]),
        _update_kpis,
    )
