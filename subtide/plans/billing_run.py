"""Billing job that issues the monthly invoices that are due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from subtide.defaults import LOOKBACK_DAYS
from subtide.model.billing import billing_schedule
from subtide.plans.bookmarks import BILLING_RUN, pending_days, set_bookmark
from subtide.plans.writes import insert_if_absent
from subtide.sources.scratch import staged
from subtide.sources.tables import INVOICES, PLANS, SUBSCRIPTIONS
from subtide.sources.warehouse import Warehouse


def issue_due_invoices(
    warehouse: Warehouse, run_day: date, *, lookback_days: int | None = LOOKBACK_DAYS
) -> int:
    """Insert the invoices due since the last run as open, skipping existing ones. Returns the number inserted.

    The invoices and the updated bookmark are committed atomically.
    """
    days = pending_days(warehouse.current(), BILLING_RUN, run_day, lookback_days)
    if days.empty:
        return 0
    null_payment_cols = dict.fromkeys(
        ("paid_at", "failed_at", "failure_reason"), F.lit(None)
    )
    with warehouse.change() as txn:
        subscriptions = txn.read(SUBSCRIPTIONS)
        plans = txn.read(PLANS)
        with staged(
            billing_schedule(
                subscriptions, plans, days.first, days.last, incremental=days.resumed
            )
        ) as due_df:
            issued_df = insert_if_absent(
                txn, INVOICES, due_df.withColumns(null_payment_cols)
            )
        set_bookmark(txn, BILLING_RUN, run_day)
        return issued_df.count()
