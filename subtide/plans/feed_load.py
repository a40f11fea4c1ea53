"""Jobs that load the customer feed into the raw layer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtide.model import feed as model
from subtide.operators.constraints import get_rejected_rows, require_columns
from subtide.plans.bookmarks import ACTIVITY_INGEST, BILLING_RUN, delete_bookmarks
from subtide.plans.writes import count_table_rows, replace_tables
from subtide.sources.csv_files import CsvFiles
from subtide.sources.scratch import staged
from subtide.sources.tables import (
    ACTIVITY_TABLES,
    CUSTOMER_FEED,
    CUSTOMER_TABLES,
    NPS,
    PLANS,
    REJECTED_ATTRIBUTES,
    REJECTED_CUSTOMERS,
    SUBSCRIPTIONS,
    USER_ATTRIBUTES,
    USERS,
)
from subtide.sources.warehouse import Warehouse


def open_feed(
    spark: SparkSession, path: str, date_format: str | None = None
) -> AbstractContextManager[DataFrame]:
    """Parse the feed CSV once for reuse within a `with` block. Dates are ISO unless `date_format` is given.

    Raises before any job can run if a required column is missing or the CSV is malformed.
    """
    files = CsvFiles.inspect(spark, path)
    require_columns(files.header, CUSTOMER_FEED.columns)

    @contextmanager
    def read_feed() -> Iterator[DataFrame]:
        with files.rows() as raw_df:
            yield model.with_parsed_feed_dates(
                model.select_feed_columns(raw_df), date_format
            )

    return read_feed()


def validate_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Validate the feed without loading it. Quarantines and returns the full rejected rows with their reasons."""
    with staged(
        model.validate_customers(feed)
    ) as customer_checks, warehouse.change() as txn:
        txn.replace(
            REJECTED_CUSTOMERS, get_rejected_rows(model.validate_plans(customer_checks))
        )
        return txn.read(REJECTED_CUSTOMERS)


def load_customers(
    warehouse: Warehouse, feed: DataFrame, *, force: bool = False, strict: bool = False
) -> dict[str, int]:
    """Load the feed into the users, plans, subscriptions and NPS tables. Returns the number of rows written to each.

    The load is skipped if users already exist, unless `force` is set. It replaces all customers, so the same transaction
    truncates the activity tables that reference them and deletes the bookmarks of the jobs that populate those tables.
    Invalid rows are quarantined. With `strict`, they fail the load before anything is written.
    """
    if not force and warehouse.current().has_rows(USERS):
        return {table.name: 0 for table in CUSTOMER_TABLES}
    with staged(
        model.validate_customers(feed)
    ) as customer_checks, warehouse.change() as txn:
        validated_df = model.validate_plans(customer_checks)
        customers = model.parse_valid_customers(validated_df)
        outputs = {
            REJECTED_CUSTOMERS: get_rejected_rows(validated_df, strict=strict),
            USERS: model.raw_users(customers),
            PLANS: model.raw_plans(customers),
            SUBSCRIPTIONS: model.raw_subscriptions(customers),
            NPS: model.raw_nps(customers),
        }
        replace_tables(txn, outputs)
        for table in ACTIVITY_TABLES:
            txn.truncate(table)
        delete_bookmarks(txn, ACTIVITY_INGEST, BILLING_RUN)
        return count_table_rows(txn, CUSTOMER_TABLES)


def refresh_attributes(
    warehouse: Warehouse, feed: DataFrame, run_time: datetime, *, strict: bool = False
) -> int:
    """Overwrite all scores and revenue from the feed and return the row count. Unlike `load_customers`, always runs."""
    validated_df = model.validate_attributes(feed)
    outputs = {
        REJECTED_ATTRIBUTES: get_rejected_rows(validated_df, strict=strict),
        USER_ATTRIBUTES: model.raw_user_attributes(
            model.parse_valid_customers(validated_df), run_time
        ),
    }
    with warehouse.change() as txn:
        replace_tables(txn, outputs)
        return txn.read(USER_ATTRIBUTES).count()
