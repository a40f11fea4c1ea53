"""Customer satisfaction (CSAT) prediction for resolved tickets, including unrated ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import month_of
from subtide.functions.measures import clamp, null_if_out_of_range
from subtide.functions.parsing import strip
from subtide.learning.supervised import (
    ModelRun,
    build_attribute_features,
    aggregate_prior_outcomes,
    fit_regression,
    evaluate_regression,
    report_metrics,
)
from subtide.model.scoring import baseline_csat
from subtide.model.vocabulary import CSAT_SCALE
from subtide.operators.joins import lookup_join
from subtide.sources.scratch import materialize

# A category's mean rating is shrunk towards the global mean, with a prior weight of this many tickets.
_CATEGORY_PRIOR_TICKETS = 20


def _build_features() -> dict[str, Column]:
    attribute_features = build_attribute_features()
    neutral_rating = sum(CSAT_SCALE) / 2
    user_bias = (F.col("earlier_sum") - neutral_rating * F.col("earlier_count")) / (
        F.col("earlier_count") + 1
    )
    return {
        **attribute_features,
        "wait": F.log(
            F.when(F.col("resolution_hours") >= 0, F.col("resolution_hours") + 0.1)
        ),
        "wait_unknown": F.col("resolution_hours") < 0,
        "has_rated": F.col("earlier_count") > 0,
        "earlier_ratings": user_bias,
        "earlier_ratings_without_nps": F.when(
            attribute_features["nps"].isNull(), user_bias
        ),
        "category": F.col("category_effect"),
    }


def _compute_category_effects(tickets: DataFrame) -> DataFrame:
    """Target-encode the free-text category as a single feature: its smoothed deviation from the global mean rating."""
    global_mean = tickets.agg(F.avg("csat")).scalar()
    category_totals = tickets.groupBy("category").agg(
        F.sum("csat").alias("total"), F.count("csat").alias("ratings")
    )
    effect = (F.col("total") - global_mean * F.col("ratings")) / (
        F.col("ratings") + _CATEGORY_PRIOR_TICKETS
    )
    return category_totals.select("category", effect.alias("category_effect"))


def csat_prediction(
    stg_tickets: DataFrame, attributes: DataFrame, as_of: date, model_dir: str
) -> ModelRun:
    """Predict the rating of each resolved ticket created after `as_of`, and include its actual `csat` if valid.

    The model is trained on all earlier rated tickets. Later ratings never leak into the predictions.
    """
    resolved = stg_tickets.where(F.isnotnull("resolved_at")).select(
        "ticket_id",
        "user_id",
        "resolution_hours",
        F.coalesce(F.lower(strip("category")), F.lit("")).alias("category"),
        month_of("created_date").alias("month"),
        (F.col("created_date") <= as_of).alias("is_past"),
        null_if_out_of_range("csat", CSAT_SCALE).alias("csat"),
    )
    rating_history = aggregate_prior_outcomes(
        resolved, "user_id", F.when(F.col("is_past"), F.col("csat"))
    )
    feature_inputs = rating_history.join(
        attributes.select("user_id", "usage_score", "nps_score"), "user_id", "left"
    )
    encoded = lookup_join(
        resolved,
        materialize(_compute_category_effects(resolved.where("is_past"))),
        "category",
        "left",
    )
    examples = materialize(lookup_join(encoded, feature_inputs, ["user_id", "month"]))
    model = fit_regression(
        examples.where("is_past").dropna(subset="csat"),
        _build_features(),
        "csat",
        CSAT_SCALE,
        model_dir,
    )
    scored = examples.where(~F.col("is_past")).select(
        "ticket_id",
        clamp(model.score(), *CSAT_SCALE).alias("predicted_csat"),
        "csat",
        baseline_csat().alias("rule_csat"),
    )
    metrics = evaluate_regression(
        scored, "csat", {"model": "predicted_csat", "rule": "rule_csat"}
    )
    return ModelRun(scored.drop("rule_csat"), report_metrics(metrics, model_dir))
