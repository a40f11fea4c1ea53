"""Invoice payment failure prediction, using a trained model instead of the rule-based heuristic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import month_of, on_or_before
from subtide.learning.supervised import (
    ModelRun,
    build_attribute_features,
    evaluate_classification,
    aggregate_prior_outcomes,
    fit_classifier,
    report_metrics,
)
from subtide.model.scoring import PAYMENT_FAILURE
from subtide.model.vocabulary import ever_failed
from subtide.operators.joins import lookup_join
from subtide.sources.scratch import materialize

# A subscription's failure rate is smoothed towards the rule-based risk, with a prior weight of this many invoices.
_PRIOR_WEIGHT = 6


def _build_features() -> dict[str, Column]:
    rule_risk = PAYMENT_FAILURE.risk()
    smoothed_rate = (F.col("earlier_sum") + _PRIOR_WEIGHT * rule_risk) / (
        F.col("earlier_count") + _PRIOR_WEIGHT
    )
    return {
        **build_attribute_features(),
        "nothing_to_collect": F.col("amount_usd") <= 0,
        "record_against_rule": F.log(smoothed_rate / rule_risk),
        "record_length": F.log1p("earlier_count"),
    }


def payment_failure_prediction(
    invoices: DataFrame,
    subscriptions: DataFrame,
    attributes: DataFrame,
    as_of: date,
    model_dir: str,
) -> ModelRun:
    """Predict the probability of a failed payment attempt for each invoice issued after `as_of`.

    The model is trained on all earlier invoices. Later outcomes are returned as `failed` for comparison, but never
    leak into the predictions.
    """
    labelled = invoices.select(
        "invoice_id",
        "subscription_id",
        "amount_usd",
        month_of("issued_at").alias("month"),
        on_or_before("issued_at", as_of).alias("is_past"),
        ever_failed().cast("int").alias("failed"),
    )
    scores = attributes.select("user_id", "usage_score", "nps_score")
    subscriber_scores = lookup_join(
        subscriptions.select("subscription_id", "user_id"), scores, "user_id"
    ).drop("user_id")
    payment_history = aggregate_prior_outcomes(
        labelled, "subscription_id", F.when(F.col("is_past"), F.col("failed"))
    )
    feature_inputs = payment_history.join(subscriber_scores, "subscription_id", "left")
    examples = materialize(
        lookup_join(labelled, feature_inputs, ["subscription_id", "month"]).drop(
            "subscription_id"
        )
    )
    model = fit_classifier(
        examples.where("is_past"), _build_features(), "failed", model_dir
    )
    scored = examples.where(~F.col("is_past")).select(
        "invoice_id",
        model.probability().alias("failure_probability"),
        "failed",
        PAYMENT_FAILURE.risk().alias("rule_risk"),
    )
    metrics = evaluate_classification(
        scored, "failed", {"model": "failure_probability", "rule": "rule_risk"}
    )
    return ModelRun(scored.drop("rule_risk"), report_metrics(metrics, model_dir))
