"""Definitions of all tables that the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's location, schema and primary key.

    `dated_by` names the column whose day, week or month determines a row's partition. It is set for tables that grow
    over time and are updated incrementally. If `partitioned_by_date`, that column is a date and is itself the partition
    column, so any filter on it prunes partitions; otherwise the warehouse's partition grain applies.
    """

    layer: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partitioned_by_date: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def flat_name(self) -> str:
        """The full name as one identifier, for views and export folders."""
        return f"{self.layer}_{self.name.removeprefix(self.layer + '_')}"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.schema if not field.nullable]

    @cached_property
    def key_index(self) -> Table:
        """The index table that maps each of this table's keys to its partition."""
        key_ddl = ", ".join(
            f"{name} {self.schema[name].dataType.simpleString()}" for name in self.key
        )
        return Table(self.layer, f"{self.name}_keys", f"{key_ddl}, period string")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name, in schema order, and cast them to the schema's types."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's columns."""
        return self.conform(
            spark.range(1).select(*(F.lit(None).alias(name) for name in self.columns))
        ).limit(0)


# Raw layer: ingested data, with key and not-null constraints enforced.

USERS = Table(
    "raw",
    "raw_users",
    "user_id string not null, created_at date not null, industry string, region string, sales_rep string",
    key=("user_id",),
)
PLANS = Table(
    "raw",
    "raw_plans",
    """plan_id string not null, plan_name string not null, price_usd decimal(10,2) not null,
    billing_period string not null""",
    key=("plan_id",),
)
SUBSCRIPTIONS = Table(
    "raw",
    "raw_subscriptions",
    """subscription_id string not null, user_id string not null, plan_id string not null, start_at date not null,
    end_at date, status string not null, cancel_reason string""",
    key=("subscription_id",),
)
NPS = Table(
    "raw",
    "raw_nps",
    "nps_id string not null, user_id string not null, survey_at date not null, nps_score int",
    key=("nps_id",),
)
USER_ATTRIBUTES = Table(
    "raw",
    "raw_user_attributes",
    "user_id string not null, usage_score int, base_mrr decimal(10,2), nps_score int, updated_at timestamp_ntz",
    key=("user_id",),
)
EVENTS = Table(
    "raw",
    "raw_events",
    """event_id string not null, user_id string not null, event_time timestamp_ntz not null,
    event_name string not null, properties_json string""",
    key=("event_id",),
    dated_by="event_time",
)
INVOICES = Table(
    "raw",
    "raw_invoices",
    """invoice_id string not null, subscription_id string not null, amount_usd decimal(10,2) not null,
    issued_at timestamp_ntz not null, paid_at timestamp_ntz, failed_at timestamp_ntz, failure_reason string""",
    key=("invoice_id",),
    dated_by="issued_at",
)
TICKETS = Table(
    "raw",
    "raw_tickets",
    """ticket_id string not null, user_id string not null, created_at timestamp_ntz not null, category string,
    resolved_at timestamp_ntz, csat int""",
    key=("ticket_id",),
    dated_by="created_at",
)
RUN_LOG = Table(
    "raw",
    "raw_etl_run_log",
    "pipeline string not null, last_run_at timestamp_ntz",
    key=("pipeline",),
)

CUSTOMER_TABLES = (USERS, PLANS, SUBSCRIPTIONS, NPS)
ACTIVITY_TABLES = (EVENTS, INVOICES, TICKETS)
RAW_TABLES = (*CUSTOMER_TABLES, USER_ATTRIBUTES, *ACTIVITY_TABLES)

# Inbox: incoming records awaiting validation. Quarantine: rejected records with their rejection reasons.

CUSTOMER_FEED = Table(
    "inbox",
    "customer_feed",
    """customer_id string, industry string, region string, signup_date string, plan_type string,
    monthly_revenue string, churned string, renewal_date string, sales_rep string, usage_score string,
    nps_score string""",
    key=("customer_id",),
)
REJECTED_CUSTOMERS = Table(
    "quarantine",
    "rejected_customers",
    f"{CUSTOMER_FEED.ddl}, other_fields map<string,string>, reason string not null",
)
REJECTED_ATTRIBUTES = replace(REJECTED_CUSTOMERS, name="rejected_attributes")
AMBIGUOUS_CUSTOMERS = Table(
    "quarantine",
    "ambiguous_customers",
    "user_id string not null, subscriptions bigint not null, surveys bigint not null, reason string not null",
    key=("user_id",),
)


@dataclass(frozen=True)
class ActivityType:
    """An activity type, with its target table (`stored`) and the parent table that its rows reference (`owners`).

    An incoming record has the target table's columns, all nullable, plus two metadata columns added on receipt.
    `arrival_id` is its arrival sequence number; rows with the same value are exact duplicates.
    """

    name: str
    stored: Table
    owners: Table

    @property
    def id_column(self) -> str:
        return self.stored.key[0]

    @property
    def time_column(self) -> str:
        return self.stored.dated_by

    @property
    def owner_column(self) -> str:
        return self.owners.key[0]

    @cached_property
    def incoming(self) -> Table:
        payload_ddl = self.stored.ddl.replace(" not null", "")
        ddl = f"{payload_ddl}, arrival_id bigint not null, received_at timestamp_ntz not null"
        return Table("inbox", f"incoming_{self.name}", ddl)

    @cached_property
    def rejected(self) -> Table:
        ddl = f"{self.incoming.ddl}, reason string not null"
        # Each `arrival_id` has a single `received_at`, so including it in the key lets lookups prune partitions.
        key = ("arrival_id", "received_at")
        return Table(
            "quarantine", f"rejected_{self.name}", ddl, key=key, dated_by="received_at"
        )


EVENT_ACTIVITY = ActivityType("events", EVENTS, owners=USERS)
INVOICE_ACTIVITY = ActivityType("invoices", INVOICES, owners=SUBSCRIPTIONS)
TICKET_ACTIVITY = ActivityType("tickets", TICKETS, owners=USERS)
ACTIVITIES = (EVENT_ACTIVITY, INVOICE_ACTIVITY, TICKET_ACTIVITY)

# Foreign keys as (child, parent). The child column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (SUBSCRIPTIONS, USERS),
    (SUBSCRIPTIONS, PLANS),
    (NPS, USERS),
    *((activity.stored, activity.owners) for activity in ACTIVITIES),
)

# Analytics layer: the star schema and the metrics derived from it.

DIM_USER = Table(
    "analytics",
    "dim_user",
    """user_id string not null, signup_date date not null, industry string, region string, sales_rep string,
    usage_score int, nps_score int, base_mrr decimal(10,2)""",
    key=("user_id",),
)
DIM_PLAN = replace(PLANS, layer="analytics", name="dim_plan")
DIM_DATE = Table(
    "analytics",
    "dim_date",
    """date_day date not null, year int not null, month int not null, month_start date not null, week int not null,
    day_of_week int not null""",
    key=("date_day",),
)
FACT_DAILY_ACTIVITY = Table(
    "analytics",
    "fact_daily_activity",
    """activity_date date not null, user_id string not null, event_count bigint not null, active_flag int not null,
    feature_used_count bigint not null""",
    key=("activity_date", "user_id"),
    dated_by="activity_date",
    partitioned_by_date=True,
)
FACT_DAILY_SUPPORT = Table(
    "analytics",
    "fact_daily_support",
    """support_date date not null, user_id string not null, tickets_created bigint not null,
    avg_resolution_hours double, avg_csat double""",
    key=("support_date", "user_id"),
    dated_by="support_date",
)
FACT_MONTHLY_BILLING = Table(
    "analytics",
    "fact_monthly_billing",
    """month_start date not null, subscription_id string not null, user_id string not null, plan_id string not null,
    mrr_usd decimal(10,2) not null, invoices_issued bigint not null, invoices_paid bigint not null,
    invoices_failed bigint not null, amount_paid_usd decimal(20,2) not null,
    amount_failed_usd decimal(20,2) not null""",
    key=("month_start", "subscription_id"),
    dated_by="month_start",
    partitioned_by_date=True,
)
FACT_CHURN = Table(
    "analytics",
    "fact_churn",
    "churn_date date not null, subscription_id string not null, user_id string not null, plan_id string not null",
    key=("subscription_id",),
)
KPI_DAILY = Table(
    "analytics",
    "kpi_daily",
    """date_day date not null, dau bigint not null, active_customers bigint not null, new_signups bigint not null,
    churned_users bigint not null, churn_rate double, tickets_created bigint not null,
    invoices_failed bigint not null, paid_revenue_usd decimal(20,2) not null""",
    key=("date_day",),
)
RETENTION_COHORT_MONTHLY = Table(
    "analytics",
    "retention_cohort_monthly",
    """cohort_month date not null, active_month date not null, months_since_signup int not null,
    cohort_size bigint not null, active_users bigint not null, retention_rate double not null""",
    key=("cohort_month", "active_month"),
)
ANALYTICS_TABLES = (
    DIM_USER,
    DIM_PLAN,
    DIM_DATE,
    FACT_DAILY_ACTIVITY,
    FACT_DAILY_SUPPORT,
    FACT_MONTHLY_BILLING,
    FACT_CHURN,
    KPI_DAILY,
    RETENTION_COHORT_MONTHLY,
)

CUSTOMER_CHURN_SUMMARY = Table(
    "analytics",
    "customer_churn_summary",
    """user_id string not null, industry string, region string, signup_date date, sales_rep string, plan_name string,
    monthly_revenue decimal(10,2), status string, is_churned int, subscription_start date, subscription_end date,
    nps_score int""",
    key=("user_id",),
)

# BI layer: denormalized tables that dashboards can query without joins.

BI_USER_DAILY = Table(
    "bi_report",
    "user_daily",
    """date_day date, user_id string, industry string, region string, sales_rep string, signup_date date,
    usage_score int, nps_score int, base_mrr decimal(10,2), event_count bigint, active_flag int,
    feature_used_count bigint, tickets_created bigint, avg_resolution_hours double, avg_csat double""",
    key=("date_day", "user_id"),
    dated_by="date_day",
    partitioned_by_date=True,
)
BI_SUBSCRIPTION_MONTHLY = Table(
    "bi_report",
    "subscription_monthly",
    """month_start date, subscription_id string, user_id string, plan_id string, plan_name string,
    plan_price_usd decimal(10,2), mrr_usd decimal(10,2), invoices_issued bigint, invoices_paid bigint,
    invoices_failed bigint, amount_paid_usd decimal(20,2), amount_failed_usd decimal(20,2), churned_flag int,
    churn_date date""",
    key=("month_start", "subscription_id"),
    dated_by="month_start",
    partitioned_by_date=True,
)
BI_KPI_DAILY = replace(KPI_DAILY, layer="bi_report")
BI_COHORT_RETENTION = replace(
    RETENTION_COHORT_MONTHLY, layer="bi_report", name="cohort_retention"
)
BI_TABLES = (BI_USER_DAILY, BI_SUBSCRIPTION_MONTHLY, BI_KPI_DAILY, BI_COHORT_RETENTION)

# Pre-aggregated sketches that roll up to longer periods without rescanning the events.

DAILY_USER_SKETCHES = Table(
    "analytics",
    "daily_user_sketches",
    "date_day date not null, region string, event_count bigint not null, user_sketch binary not null",
)
