"""Data quality reports for the stored and incoming tables at a location.

Reports that need both accept `inbox`, the folder containing the feed and incoming tables. It defaults to `location`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.functions.parsing import empty_as_null
from subtide.operators import constraints
from subtide.operators.joins import union_by_name
from subtide.quality import audits, deliveries
from subtide.session import map_in_parallel
from subtide.sources.folders import TableFolder, TableSource, open_tables, read_tables
from subtide.sources.tables import (
    ACTIVITIES,
    CUSTOMER_FEED,
    EVENTS,
    FOREIGN_KEYS,
    INVOICES,
    RAW_TABLES,
    SUBSCRIPTIONS,
    TICKETS,
    USERS,
    ActivityType,
    Table,
)

_REQUIRED_FEED_COLUMNS = ("customer_id", "signup_date", "plan_type", "churned")


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")


def _read_feed_fields(inbox: TableFolder) -> DataFrame:
    feed_df = inbox.read_as_delivered(CUSTOMER_FEED)
    return feed_df.select(
        *(empty_as_null(name).alias(name) for name in feed_df.columns)
    )


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find null and duplicate IDs in the four inputs. Rows differing only in arrival metadata count as one version."""
    inbox = TableFolder(spark, location)
    inputs = [(CUSTOMER_FEED, _read_feed_fields(inbox), "customer_id")]
    inputs += [
        (a.incoming, inbox.read(a.incoming).select(*a.stored.columns), a.id_column)
        for a in ACTIVITIES
    ]
    return union_by_name(
        _with_table_name(
            table,
            constraints.find_key_violations(df, [key]).withColumnRenamed(
                key, "key_value"
            ),
        )
        for table, df, key in inputs
    )


def check_required_values(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in each input column that the warehouse requires."""
    inbox = TableFolder(spark, location)
    inputs = [(CUSTOMER_FEED, _read_feed_fields(inbox), _REQUIRED_FEED_COLUMNS)]
    inputs += [
        (a.incoming, inbox.read(a.incoming), a.stored.required) for a in ACTIVITIES
    ]
    counts_df = union_by_name(
        _with_table_name(table, constraints.count_nulls(df, required))
        for table, df, required in inputs
    )
    return counts_df.withColumn("passed", F.col("null_count") == 0)


def check_foreign_keys(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Find foreign keys in stored or incoming rows that have no match in the parent table."""
    stored = open_tables(spark, location)
    incoming = TableFolder(spark, inbox or location)

    def find_orphans(source: TableSource, child: Table, parent: Table) -> DataFrame:
        (key,) = parent.key
        return _with_table_name(
            child,
            constraints.find_orphan_keys(source.read(child), stored.read(parent), key),
        ).select(
            "table_name",
            F.lit(key).alias("column_name"),
            F.col(key).alias("key_value"),
            F.lit(parent.name).alias("parent_table"),
            "row_count",
        )

    violations = [find_orphans(stored, child, parent) for child, parent in FOREIGN_KEYS]
    return union_by_name(
        violations + [find_orphans(incoming, a.incoming, a.owners) for a in ACTIVITIES]
    )


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each raw table."""
    source = open_tables(spark, location)
    return constraints.row_counts(
        {table.name: source.read(table) for table in RAW_TABLES}
    )


def audit_inconsistent_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find stored rows that satisfy every constraint but are inconsistent internally or with other rows."""
    return audits.find_inconsistent_rows(
        *read_tables(spark, location, USERS, SUBSCRIPTIONS, EVENTS, INVOICES, TICKETS)
    )


def double_counted_events(spark: SparkSession, location: str) -> DataFrame:
    """Count stored events that duplicate another event under a different ID."""
    return audits.double_counted_events(*read_tables(spark, location, EVENTS))


def delivery_outcomes(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Count the incoming rows that an append would insert, skip or reject, so that every row is accounted for."""
    stored = open_tables(spark, location)
    incoming = TableFolder(spark, inbox or location)

    def count_outcomes(activity: ActivityType) -> DataFrame:
        inputs = (
            incoming.read(activity.incoming),
            stored.read(activity.owners),
            stored.read(activity.stored),
        )
        return _with_table_name(
            activity.incoming, deliveries.delivery_outcomes(activity, *inputs)
        )

    return union_by_name(map_in_parallel(spark, count_outcomes, ACTIVITIES))


def late_arrival_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report delivery counts and arrival delays per activity type and received date."""
    inbox = TableFolder(spark, location)
    return union_by_name(
        _with_table_name(
            a.incoming, deliveries.arrival_delays(a, inbox.read(a.incoming))
        )
        for a in ACTIVITIES
    )


def feed_changes(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Return the users that a forced reload of the feed would add, remove or update."""
    feed_df = TableFolder(spark, inbox or location).read(CUSTOMER_FEED)
    return audits.feed_changes(feed_df, *read_tables(spark, location, USERS))
