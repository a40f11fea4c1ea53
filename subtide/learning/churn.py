"""Predict customer churn over a three-month horizon and explain the risk factors.

The model trains on point-in-time snapshots: each customer's features as of a past date, labelled with whether they had
churned three months later. It then scores the current snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import to_day, month_end, on_or_before
from subtide.functions.measures import as_money_total, null_if_out_of_range
from subtide.learning.supervised import (
    LinearModel,
    ModelRun,
    evaluate_classification,
    fit_classifier,
    report_metrics,
)
from subtide.model.scoring import PROFILE_DEFAULTS
from subtide.model.vocabulary import CSAT_SCALE, NPS_SCALE, ever_failed, is_live_on
from subtide.operators.joins import lookup_join
from subtide.sources.scratch import materialize

HORIZON_MONTHS = 3
MAX_TRAINING_QUARTERS = 40

_MONTH = timedelta(days=30)
_QUARTER = timedelta(days=90)


@dataclass(frozen=True)
class CustomerTables:
    """Raw source tables for customer snapshots. User attributes are excluded because they have no history."""

    users: DataFrame
    subscriptions: DataFrame
    plans: DataFrame
    events: DataFrame
    invoices: DataFrame
    tickets: DataFrame
    nps: DataFrame


def _in_lookback_window(timestamp_col: str, lookback: timedelta, day: date) -> Column:
    return on_or_before(timestamp_col, day) & ~on_or_before(
        timestamp_col, day - lookback
    )


def _subscription_aggregates(day: date) -> dict[str, Column]:
    return {
        "snapshot_day": F.lit(day),
        "is_customer": F.bool_or(is_live_on(day)),
        "churned": (~F.bool_or(is_live_on(month_end(day, HORIZON_MONTHS)))).cast("int"),
        "mrr_usd": F.sum(F.when(is_live_on(day), F.col("price_usd"))),
        "tenure_days": F.datediff(F.lit(day), F.min("start_at")),
        "ended_subscriptions": F.count_if(
            (F.col("start_at") <= day) & (F.col("end_at") <= day)
        ),
    }


def _usage_aggregates(day: date) -> dict[str, Column]:
    is_observed = on_or_before("event_time", day)
    return {
        "events_ever": F.count_if(is_observed),
        "events_in_quarter": F.count_if(
            _in_lookback_window("event_time", _QUARTER, day)
        ),
        "events_in_month": F.count_if(_in_lookback_window("event_time", _MONTH, day)),
        "idle_days": F.datediff(
            F.lit(day), to_day(F.max(F.when(is_observed, F.col("event_time"))))
        ),
    }


def _billing_aggregates(day: date) -> dict[str, Column]:
    return {
        "failures_ever": F.count_if(on_or_before("known_at", day)),
        "failures_in_quarter": F.count_if(
            _in_lookback_window("known_at", _QUARTER, day)
        ),
    }


def _support_aggregates(day: date) -> dict[str, Column]:
    is_resolved = on_or_before("created_at", day) & on_or_before("resolved_at", day)
    rating = F.when(is_resolved, null_if_out_of_range("csat", CSAT_SCALE))
    return {
        "tickets_in_quarter": F.count_if(
            _in_lookback_window("created_at", _QUARTER, day)
        ),
        "ratings": F.count(rating),
        "rating_sum": F.sum(rating),
    }


def _nps_aggregates(day: date) -> dict[str, Column]:
    is_valid = (F.col("survey_at") <= day) & F.col("nps_score").between(*NPS_SCALE)
    return {
        "latest_nps": F.max(
            F.when(is_valid, F.struct("survey_at", "nps_id", "nps_score"))
        )["nps_score"]
    }


def build_customer_snapshots(
    tables: CustomerTables, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return point-in-time features and the `churned` label for each active customer on each snapshot date.

    Each table is aggregated by user in a single pass covering all snapshot dates.
    """

    def aggregate_by_user(
        df: DataFrame, agg_fn: Callable[[date], dict[str, Column]], name: str
    ) -> DataFrame:
        structs = [
            F.struct(*(expr.alias(field) for field, expr in agg_fn(day).items()))
            for day in snapshot_dates
        ]
        return df.groupBy("user_id").agg(F.array(*structs).alias(name))

    # To avoid leakage, a payment failure counts only once its invoice is issued and its subscription has started.
    failures = lookup_join(
        tables.invoices.where(ever_failed()).select(
            "subscription_id", "issued_at", "failed_at"
        ),
        tables.subscriptions.select("subscription_id", "user_id", "start_at"),
        "subscription_id",
    ).withColumn(
        "known_at",
        F.greatest("issued_at", "failed_at", F.col("start_at").cast("timestamp_ntz")),
    )
    sources = {
        "subscription": (
            lookup_join(tables.subscriptions, tables.plans, "plan_id", "left"),
            _subscription_aggregates,
        ),
        "usage": (
            tables.events.where(on_or_before("event_time", max(snapshot_dates))),
            _usage_aggregates,
        ),
        "billing": (failures, _billing_aggregates),
        "support": (tables.tickets, _support_aggregates),
        "sentiment": (tables.nps, _nps_aggregates),
    }
    users = tables.users.select("user_id", F.col("created_at").alias("signup_date"))
    for name, (df, agg_fn) in sources.items():
        users = users.join(aggregate_by_user(df, agg_fn, name), "user_id", "left")
    snapshots = users.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(len(snapshot_dates) - 1)))
    )
    snapshots = snapshots.withColumns({name: F.get(name, "place") for name in sources})
    return snapshots.select(
        "user_id", "signup_date", *(f"{name}.*" for name in sources)
    ).where("is_customer")


def _features_by_reason() -> dict[tuple[str, str], dict[str, Column]]:
    """Return the model's features, grouped by the (area, reason) labels shown to account managers."""
    neutral_rating = sum(CSAT_SCALE) / 2
    return {
        ("usage", "low_overall_use"): {
            "events_ever": F.log1p("events_ever"),
            "never_active": F.isnull("idle_days"),
        },
        ("usage", "little_recent_use"): {
            "events_in_quarter": F.log1p("events_in_quarter"),
            "events_in_month": F.log1p("events_in_month"),
            "idle_days": F.log1p(F.coalesce("idle_days", "tenure_days")),
        },
        ("billing", "failed_payments"): {
            "failures_in_quarter": F.log1p("failures_in_quarter"),
            "failures_per_month": F.log1p(
                F.col("failures_ever") / (F.col("tenure_days") / _MONTH.days + 3)
            ),
        },
        ("billing", "plan_price"): {"mrr": F.log1p(F.greatest("mrr_usd", F.lit(0)))},
        ("billing", "subscription_history"): {
            "tenure": F.log1p("tenure_days"),
            "ended_subscriptions": F.log1p("ended_subscriptions"),
        },
        ("support", "ticket_volume"): {
            "tickets_in_quarter": F.log1p("tickets_in_quarter")
        },
        ("support", "low_satisfaction"): {
            "satisfaction": (F.col("rating_sum") - neutral_rating * F.col("ratings"))
            / (F.col("ratings") + 1),
            "has_rated": F.col("ratings") > 0,
        },
        ("support", "low_nps"): {
            "nps": F.col("latest_nps") - PROFILE_DEFAULTS["nps_score"]
        },
    }


def get_training_dates(
    subscriptions: DataFrame, as_of: date, max_quarters: int
) -> list[date]:
    """Return the day before each quarter completed by `as_of`, latest first, back to the first subscription."""
    last_full_month = as_of if as_of == month_end(as_of) else month_end(as_of, -1)
    [first_start] = subscriptions.agg(F.min("start_at")).first()
    candidate_dates = (
        month_end(last_full_month, -HORIZON_MONTHS * offset)
        for offset in range(1, max_quarters + 1)
    )
    return [day for day in candidate_dates if first_start and day >= first_start]


def _train_and_score(
    tables: CustomerTables, as_of: date, model_dir: str, max_quarters: int
) -> tuple[LinearModel, DataFrame]:
    training_dates = get_training_dates(tables.subscriptions, as_of, max_quarters)
    snapshots = materialize(build_customer_snapshots(tables, [as_of, *training_dates]))
    features = {
        name: feature
        for group in _features_by_reason().values()
        for name, feature in group.items()
    }
    train_df = snapshots.where(
        (F.col("snapshot_day") < as_of) & (F.col("signup_date") <= as_of)
    )
    model = fit_classifier(train_df, features, "churned", model_dir)
    return model, snapshots.where(F.col("snapshot_day") == as_of).withColumn(
        "churn_probability", model.probability()
    )


def churn_prediction(
    tables: CustomerTables,
    as_of: date,
    model_dir: str,
    *,
    max_quarters: int = MAX_TRAINING_QUARTERS,
) -> ModelRun:
    """Predict the probability that each customer active on `as_of` has churned at the end of the third month after it.

    Trains on all complete quarters since the first subscription, limited to the latest `max_quarters`. Data after
    `as_of` never affects the predictions. `churned` is the actual outcome according to the available data.
    """
    _, scored = _train_and_score(tables, as_of, model_dir, max_quarters)
    metrics = evaluate_classification(scored, "churned", {"model": "churn_probability"})
    return ModelRun(
        scored.select("user_id", "churn_probability", "churned"),
        report_metrics(metrics, model_dir),
    )


def churn_risk_reasons(
    tables: CustomerTables,
    as_of: date,
    model_dir: str,
    *,
    risk_multiple: float = 1.5,
    top: int = 3,
    max_quarters: int = MAX_TRAINING_QUARTERS,
) -> DataFrame:
    """Return the `top` reasons for each customer whose churn probability is at least `risk_multiple` times the average.

    A reason's `odds_multiplier` is the factor by which its features raise the customer's churn odds relative to an
    average customer. These factors are exact because the model is linear. Reasons that lower the odds are omitted.
    Uses the same model as `churn_prediction`.
    """
    model, scored = _train_and_score(tables, as_of, model_dir, max_quarters)
    terms = {
        label: sum(map(model.term, features))
        for label, features in _features_by_reason().items()
    }
    mean_probability, *mean_terms = scored.agg(
        F.avg("churn_probability"), *map(F.avg, terms.values())
    ).first()
    reasons = [
        F.struct(
            F.exp(term - F.lit(mean)).alias("odds_multiplier"),
            F.lit(area).alias("area"),
            F.lit(name).alias("reason"),
        )
        for ((area, name), term), mean in zip(terms.items(), mean_terms, strict=True)
    ]
    top_reasons = F.slice(F.sort_array(F.array(*reasons), asc=False), 1, top)
    return (
        scored.where(
            F.col("churn_probability") >= F.lit(mean_probability) * risk_multiple
        )
        .select("user_id", "churn_probability", "mrr_usd", F.posexplode(top_reasons))
        .where(F.col("col.odds_multiplier") > 1)
        .select(
            "user_id",
            "churn_probability",
            as_money_total("mrr_usd").alias("mrr_usd"),
            (F.col("pos") + 1).alias("reason_rank"),
            "col.area",
            "col.reason",
            "col.odds_multiplier",
        )
    )
