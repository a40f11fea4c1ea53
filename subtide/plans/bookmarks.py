"""Job bookmarks: the last date processed by each incremental job, stored in the run log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.functions.dates import to_day, on_or_after, on_or_before
from subtide.sources.tables import RUN_LOG
from subtide.sources.warehouse import Transaction, Release

ACTIVITY_INGEST = "activity_ingest"
BILLING_RUN = "billing_run"


@dataclass(frozen=True)
class PendingDays:
    """Inclusive date range to process. `first` is None if unbounded; `resumed` is true if it came from a bookmark."""

    first: date | None
    last: date
    resumed: bool

    @property
    def empty(self) -> bool:
        return self.first is not None and self.first > self.last

    def hold(self, time_col: str) -> Column:
        """Return a predicate for timestamps within this range. The bounds are literals to allow predicate pushdown."""
        upper_bound_filter = on_or_before(time_col, self.last)
        return (
            upper_bound_filter
            if self.first is None
            else upper_bound_filter & on_or_after(time_col, self.first)
        )


def read_bookmark(snapshot: Release, job: str) -> date | None:
    """Return the last date processed by a job, or None if it has never run."""
    if not snapshot.exists(RUN_LOG):
        return None
    entry = (
        snapshot.read(RUN_LOG)
        .where(F.col("pipeline") == job)
        .select(to_day("last_run_at"))
        .first()
    )
    return entry[0] if entry else None


def pending_days(
    snapshot: Release, job: str, run_day: date, lookback_days: int | None
) -> PendingDays:
    """Return the days after a job's bookmark through `run_day`. A first run uses `lookback_days` (unbounded if None)."""
    bookmark = read_bookmark(snapshot, job)
    if bookmark is not None:
        return PendingDays(bookmark + timedelta(days=1), run_day, resumed=True)
    first_day = (
        None if lookback_days is None else run_day - timedelta(days=lookback_days)
    )
    return PendingDays(first_day, run_day, resumed=False)


def set_bookmark(txn: Transaction, job: str, last_run_at: date) -> None:
    """Upsert a job's bookmark. `last_run_at` may be a date or a datetime."""
    entry = txn.spark.range(1, numPartitions=1).select(
        F.lit(job).alias("pipeline"),
        F.lit(last_run_at.isoformat()).cast("timestamp_ntz").alias("last_run_at"),
    )
    txn.create([RUN_LOG])
    txn.replace(
        RUN_LOG, txn.read(RUN_LOG).where(F.col("pipeline") != job).unionByName(entry)
    )


def delete_bookmarks(txn: Transaction, *jobs: str) -> None:
    """Delete the given jobs' bookmarks so they start from scratch. Other jobs are unaffected."""
    if txn.has_rows(RUN_LOG):
        txn.replace(RUN_LOG, txn.read(RUN_LOG).where(~F.col("pipeline").isin(*jobs)))
