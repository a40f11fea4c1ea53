"""Queries that compute model tables directly from raw tables, without persisting intermediate layers.

`location` is a warehouse or a directory of Parquet tables. See the underlying transforms for details on each table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.defaults import DEFAULT_END_DATE, DAYS_BACK, DEFAULT_START_DATE
from subtide.model import billing, feed, kpis, marts, scoring, star
from subtide.model.layers import StagingLayer
from subtide.operators.sampling import sample_exact_size
from subtide.sources.folders import TableFolder, open_tables, read_tables
from subtide.sources.scratch import materialize
from subtide.sources.tables import (
    CUSTOMER_FEED,
    PLANS,
    SUBSCRIPTIONS,
    USER_ATTRIBUTES,
    USERS,
)


def _staging(spark: SparkSession, location: str) -> StagingLayer:
    return StagingLayer(open_tables(spark, location))


def stg_users(spark: SparkSession, location: str) -> DataFrame:
    """Return users with their latest scores."""
    return _staging(spark, location).users


def stg_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    """Return subscriptions with their plan price."""
    return _staging(spark, location).subscriptions


def stg_events(spark: SparkSession, location: str) -> DataFrame:
    """Return events with their date and feature."""
    return _staging(spark, location).events


def stg_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return invoices with their issue date, month and payment status."""
    return _staging(spark, location).invoices


def stg_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Return tickets with their creation date and hours to resolution."""
    return _staging(spark, location).tickets


def dim_user(spark: SparkSession, location: str) -> DataFrame:
    """Build the user dimension."""
    return star.dim_user(_staging(spark, location).users)


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Build the date dimension spanning all signups and events."""
    stg = _staging(spark, location)
    return star.dim_date(stg.signups, stg.events)


def fact_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate product usage per user and day."""
    return star.fact_daily_activity(_staging(spark, location).events)


def fact_daily_support(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate support tickets per user and day."""
    return star.fact_daily_support(_staging(spark, location).tickets)


def fact_monthly_billing(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate invoices per subscription and month."""
    stg = _staging(spark, location)
    return star.fact_monthly_billing(stg.invoices, stg.subscriptions)


def fact_churn(spark: SparkSession, location: str) -> DataFrame:
    """Return canceled subscriptions with their churn date."""
    return star.fact_churn(_staging(spark, location).subscriptions)


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Count users with at least one event per day."""
    return kpis.daily_active_users(fact_daily_activity(spark, location))


def daily_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Count users with a subscription in effect on each calendar day."""
    stg = _staging(spark, location)
    return kpis.daily_active_customers(
        star.dim_date(stg.signups, stg.events), stg.subscriptions
    )


def daily_signups(spark: SparkSession, location: str) -> DataFrame:
    """Count new users per day."""
    return kpis.daily_signups(_staging(spark, location).signups)


def daily_churned_users(spark: SparkSession, location: str) -> DataFrame:
    """Count users whose canceled subscription ends on each day. Unlike `kpi_daily`, this includes future dates."""
    return kpis.daily_churned_users(fact_churn(spark, location))


def daily_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Count new tickets per day."""
    return kpis.daily_tickets(_staging(spark, location).tickets)


def daily_billing(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate failed invoices and paid revenue by issue date."""
    return kpis.daily_billing(_staging(spark, location).invoices)


def kpi_daily(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily KPIs for usage, customers, signups, churn, support and revenue."""
    stg = _staging(spark, location)
    activity = star.fact_daily_activity(stg.events)
    churn = star.fact_churn(stg.subscriptions)
    return kpis.kpi_daily(
        stg.signups, stg.subscriptions, stg.invoices, stg.tickets, activity, churn
    )


def retention_cohort_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of each signup cohort that is active in each month since signup."""
    stg = _staging(spark, location)
    return kpis.cohort_retention(stg.signups, star.fact_daily_activity(stg.events))


def bi_user_daily(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = DEFAULT_END_DATE,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Return profile, usage and support data for every user and day in the lookback window."""
    stg = _staging(spark, location)
    return marts.bi_user_daily(
        star.dim_date(stg.signups, stg.events),
        star.dim_user(stg.users),
        star.fact_daily_activity(stg.events),
        star.fact_daily_support(stg.tickets),
        as_of,
        days_back,
    )


def bi_subscription_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly billing per subscription, with plan details and a flag for the churn month."""
    stg = _staging(spark, location)
    return marts.bi_subscription_monthly(
        star.fact_monthly_billing(stg.invoices, stg.subscriptions),
        star.dim_plan(stg.plans),
        star.fact_churn(stg.subscriptions),
    )


def plan_median_prices(
    spark: SparkSession, location: str, *, inbox: str | None = None
) -> DataFrame:
    """Compare median plan prices from the unvalidated feed with stored prices to preview the effect of a reload."""
    feed_df = feed.with_parsed_feed_dates(
        TableFolder(spark, inbox or location).read(CUSTOMER_FEED)
    )
    stored = (
        open_tables(spark, location)
        .read(PLANS)
        .select("plan_id", F.col("price_usd").alias("stored_price_usd"))
    )
    return feed.raw_plans(feed.parse_feed(feed_df)).join(stored, "plan_id", "left")


def impute_user_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's scores and revenue, filling missing values with defaults."""
    return scoring.impute_user_profile(
        *read_tables(spark, location, USERS, USER_ATTRIBUTES)
    )


def customer_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute rule-based usage, payment, ticket and satisfaction scores per user."""
    return scoring.customer_scores(impute_user_profile(spark, location))


def sample_users_with_subscriptions(
    spark: SparkSession, location: str, *, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of users with their priced subscriptions, or nulls if they have none."""
    users, subscriptions, plans = read_tables(
        spark, location, USERS, SUBSCRIPTIONS, PLANS
    )
    sample = materialize(
        sample_exact_size(users.select("user_id"), "user_id", size, seed)
    )
    return billing.sampled_subscriptions(subscriptions, plans, sample)


def billing_schedule(
    spark: SparkSession,
    location: str,
    *,
    start: date = DEFAULT_START_DATE,
    as_of: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Generate the monthly invoices due from `start` through `as_of`."""
    return billing.billing_schedule(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), start, as_of
    )
