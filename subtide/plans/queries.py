"""Dry runs: each runs a job on a sandbox clone of a warehouse or table folder and returns the output.

The source is never modified, so a job can be previewed before it runs on real tables. `inbox` is the folder containing
the incoming tables and defaults to `location`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.defaults import DEFAULT_END_DATE, DAYS_BACK
from subtide.functions.measures import MONEY_TOTAL
from subtide.model import queries as model
from subtide.operators.constraints import profile_columns
from subtide.operators.joins import with_join_hint, union_by_name
from subtide.operators.keyed import classify_changes, filter_by_batch_keys
from subtide.plans import analytics, ingest, reporting
from subtide.plans.writes import replace_tables
from subtide.sources import tables
from subtide.sources.csv_files import read_csv
from subtide.sources.folders import TableFolder, create_sandbox
from subtide.sources.scratch import materialize, create_scratch_folder
from subtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ANALYTICS_INPUTS = tuple(table for table in tables.RAW_TABLES if table != tables.NPS)


def _read_deliveries(
    spark: SparkSession, inbox: str, activity: tables.ActivityType
) -> DataFrame:
    return TableFolder(spark, inbox).read(activity.incoming)


def _control_totals(
    warehouse: Warehouse, totals: Mapping[tables.Table, Column], total_type: str
) -> DataFrame:
    return union_by_name(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(total, F.lit(0)).cast(total_type).alias("control_total"),
        )
        for table, total in totals.items()
    )


def build_analytics_layer(spark: SparkSession, location: str) -> DataFrame:
    """Build the nine analytics tables and return each table's row count and control total for reconciliation."""
    warehouse = create_sandbox(spark, location, _ANALYTICS_INPUTS)
    analytics.build_analytics(warehouse)
    totals = {
        tables.DIM_USER: F.sum("base_mrr"),
        tables.DIM_PLAN: F.sum("price_usd"),
        tables.DIM_DATE: F.sum("week"),
        tables.FACT_DAILY_ACTIVITY: F.sum("feature_used_count"),
        tables.FACT_DAILY_SUPPORT: F.sum("tickets_created"),
        tables.FACT_MONTHLY_BILLING: F.sum("amount_paid_usd"),
        tables.FACT_CHURN: F.count_distinct("user_id"),
        tables.KPI_DAILY: F.sum("active_customers"),
        tables.RETENTION_COHORT_MONTHLY: F.sum("active_users"),
    }
    return _control_totals(warehouse, totals, MONEY_TOTAL)


def build_bi_report(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = DEFAULT_END_DATE,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Build the analytics layer and the four BI tables, and return each BI table's row count and control total."""
    warehouse = create_sandbox(spark, location, _ANALYTICS_INPUTS)
    analytics.build_analytics(warehouse)
    reporting.build_bi_report(warehouse, as_of, days_back=days_back)
    totals = {
        tables.BI_USER_DAILY: F.sum("event_count"),
        tables.BI_SUBSCRIPTION_MONTHLY: F.sum("churned_flag"),
        tables.BI_KPI_DAILY: F.sum("dau"),
        tables.BI_COHORT_RETENTION: F.sum("active_users"),
    }
    return _control_totals(warehouse, totals, "bigint")


def export_bi_csv(spark: SparkSession, location: str) -> DataFrame:
    """Write and export the three standard BI tables, then read the CSV files back and profile every column."""
    warehouse = create_sandbox(spark, location)
    table_dfs = {
        tables.BI_SUBSCRIPTION_MONTHLY: model.bi_subscription_monthly(spark, location),
        tables.BI_KPI_DAILY: model.kpi_daily(spark, location),
        tables.BI_COHORT_RETENTION: model.retention_cohort_monthly(spark, location),
    }
    with warehouse.change() as txn:
        replace_tables(txn, table_dfs)
    paths = reporting.export_bi_report(
        warehouse, create_scratch_folder(spark, "export")
    )
    logger.info("exported %s", paths)

    def profile_export(table: tables.Table) -> DataFrame:
        exported_df = read_csv(spark, paths[table.flat_name], table.schema)
        return profile_columns(exported_df).select(
            F.lit(table.flat_name).alias("export_name"), "*"
        )

    return union_by_name(map(profile_export, table_dfs))


def export_user_daily_csv(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = DEFAULT_END_DATE,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Write and export the daily user table, then read the CSV files back and aggregate by day, industry and region."""
    warehouse = create_sandbox(spark, location)
    with warehouse.change() as txn:
        txn.replace(
            tables.BI_USER_DAILY,
            model.bi_user_daily(spark, location, as_of=as_of, days_back=days_back),
        )
    path = reporting.export_table(
        warehouse.current(),
        tables.BI_USER_DAILY,
        create_scratch_folder(spark, "export"),
    )
    logger.info("exported %s", path)
    return (
        read_csv(spark, path, tables.BI_USER_DAILY.schema)
        .groupBy("date_day", "industry", "region")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("active_flag").alias("active_users"),
            F.sum("event_count").alias("event_count"),
            F.sum("tickets_created").alias("tickets_created"),
        )
    )


def customer_churn_summary(spark: SparkSession, location: str) -> DataFrame:
    """Build and return the churn mart: each subscribed customer with plan, price, status and NPS."""
    warehouse = create_sandbox(spark, location, tables.CUSTOMER_TABLES)
    row_count = analytics.build_churn_summary(warehouse)
    logger.info("the churn mart has %d rows", row_count)
    return warehouse.read(tables.CUSTOMER_CHURN_SUMMARY)


def append_new_events(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Append incoming events whose ID is not already stored and return the full events table."""
    events = tables.EVENT_ACTIVITY
    warehouse = create_sandbox(spark, location, [events.stored, events.owners])
    inserted_count = ingest.append_batch(
        warehouse, events, _read_deliveries(spark, inbox or location, events)
    )
    logger.info("inserted %d events", inserted_count)
    return warehouse.read(events.stored)


def upsert_invoices(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Upsert all incoming invoices and return the full invoices table with each row's `outcome`."""
    invoices = tables.INVOICE_ACTIVITY
    warehouse = create_sandbox(spark, location, [invoices.stored, invoices.owners])
    before = warehouse.current()
    key = list(invoices.stored.key)
    batch_df = _read_deliveries(spark, inbox or location, invoices)
    ingest.upsert_batch(warehouse, invoices, batch_df)
    after = warehouse.current()
    new_df = after.read_unshared(invoices.stored, before)
    old_df = before.read_unshared(invoices.stored, after)
    outcomes_df = classify_changes(
        filter_by_batch_keys(new_df, batch_df, key),
        filter_by_batch_keys(old_df, batch_df, key),
        key,
    )
    changed_df = materialize(
        outcomes_df.where(F.col("outcome") != "unchanged").select(*key, "outcome")
    )
    return (
        after.read(invoices.stored)
        .join(with_join_hint(changed_df), key, "left")
        .fillna("unchanged", ["outcome"])
    )


def refresh_daily_activity(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Build the daily activity fact table, refresh it with incoming events, and return the inserted or updated rows."""
    events = tables.EVENT_ACTIVITY
    fact = tables.FACT_DAILY_ACTIVITY
    warehouse = create_sandbox(spark, location, [events.stored, events.owners])
    with warehouse.change() as txn:
        txn.replace(fact, model.fact_daily_activity(spark, location))
    before = warehouse.current()
    analytics.refresh_daily_activity(
        warehouse, _read_deliveries(spark, inbox or location, events)
    )
    after = warehouse.current()
    old_df = before.read_unshared(fact, after).select(
        *fact.key, F.col("event_count").alias("previous_event_count")
    )
    joined_df = after.read_unshared(fact, before).join(old_df, list(fact.key), "left")
    return joined_df.fillna(0, ["previous_event_count"]).where(
        F.col("event_count") != F.col("previous_event_count")
    )
