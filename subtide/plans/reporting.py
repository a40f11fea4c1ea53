"""Build the BI layer from the analytics layer and export it as CSV."""

from __future__ import annotations

from datetime import date, timedelta

from subtide.defaults import DAYS_BACK
from subtide.errors import AlreadyBuiltError
from subtide.model import marts
from subtide.plans.writes import count_table_rows, replace_tables
from subtide.session import map_in_parallel
from subtide.sources import tables
from subtide.sources.csv_files import write_csv
from subtide.sources.storage import join
from subtide.sources.warehouse import Release, Warehouse

# The daily user table is excluded because it is orders of magnitude larger than all the others combined.
STANDARD_EXPORTS = (
    tables.BI_SUBSCRIPTION_MONTHLY,
    tables.BI_KPI_DAILY,
    tables.BI_COHORT_RETENTION,
)


def build_bi_report(
    warehouse: Warehouse,
    run_date: date,
    *,
    days_back: int = DAYS_BACK,
    rebuild: bool = True,
) -> dict[str, int]:
    """Rebuild the four BI tables from the stored analytics tables in one transaction and return their row counts.

    Raises `AlreadyBuiltError` if `rebuild` is false and any BI table already exists.
    """
    with warehouse.change() as txn:
        if not rebuild and (
            existing := [table.name for table in tables.BI_TABLES if txn.exists(table)]
        ):
            raise AlreadyBuiltError(
                f"not asked to rebuild, but these tables exist: {', '.join(existing)}"
            )
        start_date = run_date - timedelta(days=days_back)
        table_dfs = {
            tables.BI_USER_DAILY: marts.bi_user_daily(
                txn.read(tables.DIM_DATE),
                txn.read(tables.DIM_USER),
                txn.read_since(tables.FACT_DAILY_ACTIVITY, start_date),
                txn.read_since(tables.FACT_DAILY_SUPPORT, start_date),
                run_date,
                days_back,
            ),
            tables.BI_SUBSCRIPTION_MONTHLY: marts.bi_subscription_monthly(
                txn.read(tables.FACT_MONTHLY_BILLING),
                txn.read(tables.DIM_PLAN),
                txn.read(tables.FACT_CHURN),
            ),
            tables.BI_KPI_DAILY: txn.read(tables.KPI_DAILY),
            tables.BI_COHORT_RETENTION: txn.read(tables.RETENTION_COHORT_MONTHLY),
        }
        replace_tables(txn, table_dfs)
        return count_table_rows(txn, tables.BI_TABLES)


def export_table(
    snapshot: Release, table: tables.Table, out_dir: str, *, limit: int | None = None
) -> str:
    """Export a table to a folder of CSV files with headers and return the folder's path.

    A positive `limit` exports only the first `limit` rows, ordered by primary key, as a preview.
    """
    df = snapshot.read(table)
    if limit is not None and limit > 0:
        df = df.orderBy(*table.key).limit(limit)
    path = join(out_dir, table.flat_name)
    write_csv(df, path)
    return path


def export_bi_report(
    warehouse: Warehouse,
    out_dir: str,
    *,
    include_user_daily: bool = False,
    user_daily_limit: int | None = None,
) -> dict[str, str]:
    """Export the BI tables from a single snapshot for a dashboard tool and return the paths keyed by export name."""
    snapshot = warehouse.current()
    limits = dict.fromkeys(STANDARD_EXPORTS)
    if include_user_daily:
        limits[tables.BI_USER_DAILY] = user_daily_limit

    def export(table: tables.Table) -> tuple[str, str]:
        return table.flat_name, export_table(
            snapshot, table, out_dir, limit=limits[table]
        )

    return dict(map_in_parallel(warehouse.spark, export, limits))
