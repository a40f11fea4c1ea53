"""Jobs that ingest events, invoices and tickets into the raw layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.defaults import LOOKBACK_DAYS
from subtide.operators.constraints import get_rejected_rows
from subtide.operators.keyed import last_per_key
from subtide.plans.bookmarks import (
    ACTIVITY_INGEST,
    delete_bookmarks,
    pending_days,
    set_bookmark,
)
from subtide.plans.writes import insert_if_absent, upsert
from subtide.quality.deliveries import screened_deliveries
from subtide.session import Result, map_in_parallel, run_in_parallel
from subtide.sources.folders import TableSource
from subtide.sources.scratch import staged
from subtide.sources.tables import ACTIVITIES, ACTIVITY_TABLES, ActivityType
from subtide.sources.warehouse import Transaction, Warehouse


def _validate_and_store(
    txn: Transaction,
    activity: ActivityType,
    incoming_df: DataFrame,
    write_func: Callable[[DataFrame], Result],
) -> Result:
    """Pass valid records to `write_func` and quarantine the rest. Redelivered records are quarantined only once."""
    with screened_deliveries(
        activity, incoming_df, txn.read(activity.owners)
    ) as validated_df:
        valid_df = validated_df.where(F.isnull("reason")).select(
            *activity.stored.columns, "arrival_id"
        )
        rejected_df = get_rejected_rows(validated_df).distinct()
        result, _ = run_in_parallel(
            txn.spark,
            lambda: write_func(valid_df),
            lambda: insert_if_absent(txn, activity.rejected, rejected_df),
        )
        return result


def append_deliveries(
    txn: Transaction, activity: ActivityType, incoming_df: DataFrame
) -> DataFrame:
    """Insert the first valid record for each new ID, including late-arriving records. Returns the inserted rows."""
    append = partial(insert_if_absent, txn, activity.stored, order=["arrival_id"])
    return _validate_and_store(txn, activity, incoming_df, append)


def append_batch(
    warehouse: Warehouse, activity: ActivityType, incoming_df: DataFrame
) -> int:
    """Run `append_deliveries` in its own transaction and return the number of rows inserted."""
    with warehouse.change() as txn:
        return append_deliveries(txn, activity, incoming_df).count()


def upsert_batch(
    warehouse: Warehouse, activity: ActivityType, incoming_df: DataFrame
) -> int:
    """Upsert the latest valid record for each ID, by arrival order. Returns the number of IDs upserted."""

    def upsert_latest(txn: Transaction, valid_df: DataFrame) -> int:
        with staged(
            last_per_key(valid_df, activity.stored.key, ["arrival_id"])
        ) as latest_df:
            upsert(txn, activity.stored, latest_df)
            return latest_df.count()

    with warehouse.change() as txn:
        return _validate_and_store(
            txn, activity, incoming_df, partial(upsert_latest, txn)
        )


def reset_activity(warehouse: Warehouse) -> None:
    """Truncate the three activity tables and delete the ingest bookmark, so the next run is an initial load."""
    with warehouse.change() as txn:
        for table in ACTIVITY_TABLES:
            txn.truncate(table)
        delete_bookmarks(txn, ACTIVITY_INGEST)


def ingest_activity(
    warehouse: Warehouse,
    inbox: TableSource,
    run_day: date,
    *,
    lookback_days: int | None = LOOKBACK_DAYS,
    force_rebuild: bool = False,
    parallel: bool = True,
) -> dict[str, int]:
    """Append the activity dated after the bookmark through `run_day`. Returns the number of rows inserted per table.

    Tables are loaded concurrently if `parallel`, otherwise sequentially, and each is committed as soon as it is written.
    The bookmark advances only after all three succeed. An interrupted run is safe to retry: it processes the same date
    range and skips existing IDs.

    Rows that arrive after their date has been bookmarked are never picked up. Pass the last complete day as `run_day`,
    and use `append_batch` or the streaming job for late-arriving data.
    """
    if force_rebuild:
        reset_activity(warehouse)
    days = pending_days(warehouse.current(), ACTIVITY_INGEST, run_day, lookback_days)
    if days.empty:
        return {table.name: 0 for table in ACTIVITY_TABLES}

    def load_activity(activity: ActivityType) -> tuple[str, int]:
        # Rows with a null timestamp never match a date range. Include them so they are quarantined.
        predicate = days.hold(activity.time_column) | F.isnull(activity.time_column)
        return activity.stored.name, append_batch(
            warehouse, activity, inbox.read(activity.incoming).where(predicate)
        )

    counts = dict(
        map_in_parallel(warehouse.spark, load_activity, ACTIVITIES)
        if parallel
        else map(load_activity, ACTIVITIES)
    )
    with warehouse.change() as txn:
        set_bookmark(txn, ACTIVITY_INGEST, run_day)
    return counts
