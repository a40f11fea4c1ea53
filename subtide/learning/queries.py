"""Entry points that fit each model to the raw tables at a location (a warehouse or a folder of Parquet tables).

`model_dir` is a new directory for the model and its evaluation report. If omitted, they are written to a scratch
directory that lasts for the lifetime of the application.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtide.defaults import DEFAULT_END_DATE, TRAINING_END_DATE
from subtide.learning import (
    churn,
    forecast,
    hazard,
    markov,
    payments,
    satisfaction,
    segments,
)
from subtide.model.staging import stg_tickets
from subtide.model.star import fact_daily_activity
from subtide.sources.folders import read_tables
from subtide.sources.scratch import create_scratch_folder
from subtide.sources.tables import (
    EVENTS,
    INVOICES,
    NPS,
    PLANS,
    SUBSCRIPTIONS,
    TICKETS,
    USER_ATTRIBUTES,
    USERS,
)

_FORECAST_DAYS = 28


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or create_scratch_folder(spark, "model")


def _load_customer_tables(spark: SparkSession, location: str) -> churn.CustomerTables:
    tables = read_tables(
        spark, location, USERS, SUBSCRIPTIONS, PLANS, EVENTS, INVOICES, TICKETS, NPS
    )
    return churn.CustomerTables(*tables)


def plan_lifetime_value(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute the expected discounted future revenue of a customer on each plan."""
    return markov.plan_lifetime_value(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS), as_of
    )


def engagement_steady_state(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Compute the steady-state distribution of idle, light, regular and heavy users in each region."""
    return markov.engagement_steady_state(
        *read_tables(spark, location, USERS, EVENTS), as_of
    )


def churn_hazard_model(
    spark: SparkSession, location: str, *, as_of: date = DEFAULT_END_DATE
) -> DataFrame:
    """Estimate the effects of usage, NPS and plan price on the cancellation hazard."""
    return hazard.churn_hazard_model(
        *read_tables(spark, location, SUBSCRIPTIONS, PLANS, USER_ATTRIBUTES), as_of
    )


def churn_prediction(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = TRAINING_END_DATE,
    max_quarters: int = churn.MAX_TRAINING_QUARTERS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each customer's probability of having churned three months after `as_of`, with the actual outcome.

    The model is trained on the most recent complete quarters, up to `max_quarters`.
    """
    tables = _load_customer_tables(spark, location)
    return churn.churn_prediction(
        tables, as_of, _resolve_model_dir(spark, model_dir), max_quarters=max_quarters
    ).predictions


def churn_risk_reasons(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = DEFAULT_END_DATE,
    top: int = 3,
    max_quarters: int = churn.MAX_TRAINING_QUARTERS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the customers at risk on `as_of`, each with their `top` usage, billing or support risk factors."""
    tables = _load_customer_tables(spark, location)
    return churn.churn_risk_reasons(
        tables,
        as_of,
        _resolve_model_dir(spark, model_dir),
        top=top,
        max_quarters=max_quarters,
    )


def payment_failure_prediction(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = TRAINING_END_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the payment failure probability and actual outcome of each invoice issued after `as_of`."""
    tables = read_tables(spark, location, INVOICES, SUBSCRIPTIONS, USER_ATTRIBUTES)
    return payments.payment_failure_prediction(
        *tables, as_of, _resolve_model_dir(spark, model_dir)
    ).predictions


def csat_prediction(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = TRAINING_END_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the predicted and actual CSAT of each resolved ticket created after `as_of`."""
    tickets, attributes = read_tables(spark, location, TICKETS, USER_ATTRIBUTES)
    return satisfaction.csat_prediction(
        stg_tickets(tickets), attributes, as_of, _resolve_model_dir(spark, model_dir)
    ).predictions


def customer_segments(
    spark: SparkSession, location: str, *, count: int = 4, model_dir: str | None = None
) -> DataFrame:
    """Cluster users by event type distribution and return each user's usage profile and segment."""
    return segments.customer_segments(
        *read_tables(spark, location, EVENTS),
        count,
        _resolve_model_dir(spark, model_dir),
    )


def dau_forecast(
    spark: SparkSession,
    location: str,
    *,
    as_of: date = DEFAULT_END_DATE - timedelta(days=_FORECAST_DAYS),
    days: int = _FORECAST_DAYS,
    half_life_days: int = forecast.HALF_LIFE_DAYS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily active users per region for the days after `as_of`."""
    users, events = read_tables(spark, location, USERS, EVENTS)
    activity = fact_daily_activity(events)
    return forecast.dau_forecast(
        users,
        activity,
        as_of,
        days,
        _resolve_model_dir(spark, model_dir),
        half_life_days,
    ).predictions
