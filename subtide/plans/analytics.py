"""Full and incremental builds of the analytics layer from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.errors import AlreadyBuiltError
from subtide.model import kpis, marts, star
from subtide.model.layers import StagingLayer
from subtide.operators.constraints import get_rejected_rows
from subtide.plans.ingest import append_deliveries
from subtide.plans.writes import (
    audit_tables,
    rebuild_tables,
    replace_tables,
    lookup_stored_rows,
)
from subtide.sources import tables
from subtide.sources.scratch import staged
from subtide.sources.warehouse import Transaction, Warehouse


def build_analytics(warehouse: Warehouse, *, rebuild: bool = True) -> dict[str, int]:
    """Rebuild the three dimensions, four facts, daily KPIs and cohort retention. Returns each table's row count.

    All nine tables are written, audited and then committed atomically, so a failed build leaves the old ones in place.
    If `rebuild` is false, raises when any of them has rows. The staging views remain registered for Spark SQL.
    """
    snapshot = warehouse.current()
    if not rebuild and (
        non_empty := [
            table.name for table in tables.ANALYTICS_TABLES if snapshot.has_rows(table)
        ]
    ):
        raise AlreadyBuiltError(
            f"not asked to rebuild, but these tables hold rows: {', '.join(non_empty)}"
        )
    stg = StagingLayer(snapshot)
    stg.register_views()
    churn = star.fact_churn(stg.subscriptions)
    star_schema = {
        tables.FACT_DAILY_ACTIVITY: star.fact_daily_activity(stg.events),
        tables.FACT_MONTHLY_BILLING: star.fact_monthly_billing(
            stg.invoices, stg.subscriptions
        ),
        tables.FACT_DAILY_SUPPORT: star.fact_daily_support(stg.tickets),
        tables.FACT_CHURN: churn,
        tables.DIM_USER: star.dim_user(stg.users),
        tables.DIM_PLAN: star.dim_plan(stg.plans),
    }

    # Downstream tables read the materialized activity fact, so the events are scanned only once per build.
    def build_activity_metrics(activity: DataFrame) -> dict[tables.Table, DataFrame]:
        daily_kpis = kpis.kpi_daily(
            stg.signups, stg.subscriptions, stg.invoices, stg.tickets, activity, churn
        )
        retention = kpis.cohort_retention(stg.signups, activity)
        return {
            tables.KPI_DAILY: daily_kpis,
            tables.RETENTION_COHORT_MONTHLY: retention,
        }

    downstream_builders = {
        tables.FACT_DAILY_ACTIVITY: build_activity_metrics,
        tables.KPI_DAILY: lambda daily_kpis: {
            tables.DIM_DATE: star.build_calendar(daily_kpis)
        },
    }
    with warehouse.change() as txn:
        counts = rebuild_tables(txn, star_schema, downstream_builders)
    return {table.name: counts[table.name] for table in tables.ANALYTICS_TABLES}


def increment_daily_activity(
    txn: Transaction, fact: tables.Table, new_events: DataFrame
) -> None:
    """Merge events into a daily activity fact, rewriting only the affected files. They must not already be counted."""
    with staged(star.fact_daily_activity(new_events)) as increment:
        txn.rewrite(
            fact,
            lookup_stored_rows(txn, fact, increment),
            lambda df: star.merge_daily_activity(df, increment),
        )


def refresh_daily_activity(warehouse: Warehouse, incoming_df: DataFrame) -> int:
    """Insert new events and update the daily activity fact. Returns the number of events inserted.

    The events and the fact are committed atomically, so a rerun or retry cannot double-count an event. Events inserted
    by other jobs are not counted until the next full build.
    """
    with warehouse.change() as txn:
        new_events = append_deliveries(txn, tables.EVENT_ACTIVITY, incoming_df)
        increment_daily_activity(txn, tables.FACT_DAILY_ACTIVITY, new_events)
        return new_events.count()


def build_churn_summary(warehouse: Warehouse, *, strict: bool = False) -> int:
    """Rebuild the churn mart directly from the raw layer and return its row count.

    Users with multiple subscriptions or NPS responses would violate its unique key, so they are quarantined. With
    `strict`, they fail the build instead, leaving the existing table in place.
    """
    with warehouse.change() as txn:
        raw_dfs = [
            txn.read(table)
            for table in (tables.USERS, tables.SUBSCRIPTIONS, tables.PLANS, tables.NPS)
        ]
        with staged(marts.churn_summary_candidates(*raw_dfs)) as candidates:
            outputs = {
                tables.AMBIGUOUS_CUSTOMERS: get_rejected_rows(
                    candidates, strict=strict
                ),
                tables.CUSTOMER_CHURN_SUMMARY: candidates.where(F.isnull("reason")),
            }
            replace_tables(txn, outputs)
        [row_count] = audit_tables(txn, [tables.CUSTOMER_CHURN_SUMMARY]).values()
        return row_count
