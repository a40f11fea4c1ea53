"""Entry points that run the business reports on raw tables in a warehouse or a directory of Parquet tables.

See the underlying transforms for each report's output and how it is computed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.defaults import DEFAULT_END_DATE
from subtide.metrics import (
    churn,
    customers,
    engagement,
    features,
    journeys,
    paid_revenue,
    payments,
    plan_usage,
    recurring_revenue,
    sketches,
    support,
)
from subtide.model import staging
from subtide.model.kpis import cohort_retention
from subtide.model.layers import StagingLayer
from subtide.model.star import fact_daily_activity, fact_daily_support
from subtide.sources.folders import open_tables, read_tables, create_sandbox
from subtide.sources.tables import (
    DAILY_USER_SKETCHES,
    EVENTS,
    INVOICES,
    NPS,
    PLANS,
    SUBSCRIPTIONS,
    TICKETS,
    USER_ATTRIBUTES,
    USERS,
)
from subtide.sources.warehouse import Warehouse


def mrr_movements_monthly(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Build the monthly MRR bridge: new, reactivation, expansion, contraction and churn."""
    return recurring_revenue.mrr_movements_monthly(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), as_of
    )


def revenue_retention_cohorts(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute net and gross MRR retention per cohort of paying customers."""
    return recurring_revenue.revenue_retention_cohorts(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), as_of
    )


def active_customers_by_plan(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute active subscriptions, customers and MRR per plan and day."""
    return recurring_revenue.active_customers_by_plan(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), as_of
    )


def plan_migrations(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Count month-over-month plan transitions: staying on a plan, switching to another or churning."""
    return recurring_revenue.plan_migrations(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), as_of
    )


def cohort_lifetime_revenue(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute cumulative paid revenue per signed-up user, by cohort and months since signup."""
    return paid_revenue.cohort_lifetime_revenue(
        *read_tables(spark, location, USERS, SUBSCRIPTIONS, INVOICES), as_of
    )


def revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank customers by paid revenue and compute the cumulative revenue share."""
    return paid_revenue.revenue_concentration(
        *read_tables(spark, location, INVOICES, SUBSCRIPTIONS)
    )


def sales_rep_ranking(
    spark: SparkSession, location: str, *, top: int = 10
) -> DataFrame:
    """Return the top sales reps by paid revenue per region and quarter."""
    return paid_revenue.sales_rep_ranking(
        *read_tables(spark, location, USERS, SUBSCRIPTIONS, INVOICES), top
    )


def invoice_reconciliation(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Find subscription-months with a missing invoice, an unexpected invoice or an incorrect amount."""
    return payments.invoice_reconciliation(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS, INVOICES), as_of
    )


def failed_payment_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Compute the recovery rate and median recovery time of failed invoices."""
    return payments.failed_payment_recovery(*read_tables(spark, location, INVOICES))


def payment_failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Find subscriptions with payment failures in consecutive months, and flag those then canceled."""
    return payments.payment_failure_streaks(
        *read_tables(spark, location, INVOICES, SUBSCRIPTIONS)
    )


def receivables_aging(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Summarize unpaid invoices by aging bucket at each month end."""
    return payments.receivables_aging(*read_tables(spark, location, INVOICES), as_of)


def risk_score_calibration(spark: SparkSession, location: str) -> DataFrame:
    """Compare rule-based payment failure risk scores with observed failure rates."""
    return payments.risk_score_calibration(
        *read_tables(spark, location, INVOICES, SUBSCRIPTIONS, USER_ATTRIBUTES)
    )


def rolling_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts."""
    return engagement.rolling_active_users(
        fact_daily_activity(*read_tables(spark, location, EVENTS))
    )


def growth_accounting_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return engagement.growth_accounting_weekly(
        fact_daily_activity(*read_tables(spark, location, EVENTS))
    )


def dau_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Flag drops and spikes in daily active users relative to the same weekday in recent weeks."""
    return engagement.dau_anomalies(
        fact_daily_activity(*read_tables(spark, location, EVENTS))
    )


def feature_adoption_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Count users and first-time users per feature and month."""
    return features.feature_adoption_monthly(
        staging.stg_events(*read_tables(spark, location, EVENTS))
    )


def feature_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Compute lift for pairs of features used by the same customers."""
    return features.feature_affinity(
        staging.stg_events(*read_tables(spark, location, EVENTS))
    )


def user_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return journeys.user_sessions(*read_tables(spark, location, EVENTS))


def activation_funnel(
    spark: SparkSession, location: str, *, days: int = 14
) -> DataFrame:
    """Count new users who reach each funnel step in their first days: login, feature use, export."""
    return journeys.activation_funnel(
        *read_tables(spark, location, USERS, EVENTS), days
    )


def usage_by_plan(spark: SparkSession, location: str) -> DataFrame:
    """Summarize monthly usage by plan, including usage without an active subscription."""
    events, subscriptions = read_tables(spark, location, EVENTS, SUBSCRIPTIONS)
    return plan_usage.usage_by_plan(fact_daily_activity(events), subscriptions)


def dormant_paying_customers(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Return paying customers who have been inactive for at least 30 days, with the MRR at risk."""
    subscriptions, plans, events = read_tables(
        spark, location, SUBSCRIPTIONS, PLANS, EVENTS
    )
    return plan_usage.dormant_paying_customers(
        subscriptions, plans, fact_daily_activity(events), as_of
    )


def churn_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Compute churn by industry, region and plan, with all subtotals."""
    return churn.churn_by_segment(
        *read_tables(spark, location, USERS, SUBSCRIPTIONS, PLANS)
    )


def subscription_survival(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Estimate subscription survival probability by plan and tenure in days."""
    return churn.subscription_survival(
        *read_tables(spark, location, SUBSCRIPTIONS), as_of
    )


def customer_win_backs(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Count churned customers who reactivated, and measure the time to reactivation."""
    return churn.customer_win_backs(*read_tables(spark, location, SUBSCRIPTIONS), as_of)


def activity_before_churn(spark: SparkSession, location: str) -> DataFrame:
    """Summarize product usage and support activity in the weeks around a cancellation."""
    subscriptions, events, tickets = read_tables(
        spark, location, SUBSCRIPTIONS, EVENTS, TICKETS
    )
    return churn.activity_before_churn(
        subscriptions, fact_daily_activity(events), fact_daily_support(tickets)
    )


def ticket_resolution_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact resolution time percentiles and satisfaction per month and category."""
    return support.ticket_resolution_percentiles(
        staging.stg_tickets(*read_tables(spark, location, TICKETS))
    )


def ticket_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Report the open ticket count and the oldest open ticket per category and day."""
    return support.ticket_backlog_daily(
        staging.stg_tickets(*read_tables(spark, location, TICKETS))
    )


def nps_by_industry(spark: SparkSession, location: str) -> DataFrame:
    """Compute the net promoter score per quarter and industry."""
    return support.nps_by_industry(*read_tables(spark, location, NPS, USERS))


def customer_360(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Build one denormalized row per customer from the source tables."""
    tables = read_tables(
        spark, location, USERS, SUBSCRIPTIONS, PLANS, EVENTS, INVOICES, TICKETS, NPS
    )
    return customers.customer_360(*tables, as_of)


def kpi_monthly_by_region(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Build the monthly KPI scorecard for each region."""
    tables = read_tables(
        spark, location, USERS, SUBSCRIPTIONS, EVENTS, INVOICES, TICKETS
    )
    return customers.kpi_monthly_by_region(*tables, as_of)


def approx_active_users(
    spark: SparkSession, location: str, *, sketch_store: str | None = None
) -> DataFrame:
    """Estimate active users per region by day, week, month and quarter from stored daily sketches.

    Sketches are written to the warehouse at `sketch_store`. If it is None, they last only until the application exits.
    """
    store = (
        create_sandbox(spark, location)
        if sketch_store is None
        else Warehouse(spark, sketch_store)
    )
    events, users = read_tables(spark, location, EVENTS, USERS)
    with store.change() as transaction:
        transaction.replace(
            DAILY_USER_SKETCHES,
            sketches.daily_user_sketches(fact_daily_activity(events), users),
        )
    return sketches.active_users_from_sketches(store.read(DAILY_USER_SKETCHES))


def approx_weekly_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly cohort retention for dashboards that tolerate a 5% error in counts.

    The counts are in fact exact. Events must be reduced to user-weeks before the join anyway, and counting those is
    cheaper than building sketches.
    """
    stg = StagingLayer(open_tables(spark, location))
    return cohort_retention(stg.signups, fact_daily_activity(stg.events), "week")


def approx_payment_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and tail percentiles of payment delay per plan and month."""
    return sketches.approx_payment_delay_quantiles(
        *read_tables(spark, location, INVOICES, SUBSCRIPTIONS)
    )


def approx_heavy_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find each month's heavy-hitter accounts, with estimated event counts."""
    return sketches.approx_heavy_accounts(*read_tables(spark, location, EVENTS))
