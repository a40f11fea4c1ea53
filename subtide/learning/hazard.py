"""A Cox proportional hazards model of cancellation.

The partial likelihood needs sums over the risk set at each duration, i.e. all subscriptions that lasted at least that
long. Spark aggregates by duration in one pass over the data. The collected result has one row per day of duration,
regardless of the number of subscriptions, and the driver computes the next Newton step from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.errors import ModelFitError
from subtide.functions.measures import null_if_out_of_range
from subtide.metrics.churn import subscription_lifetimes
from subtide.model.scoring import PROFILE_DEFAULTS
from subtide.model.staging import priced_subscriptions
from subtide.model.vocabulary import NPS_SCALE, USAGE_SCALE
from subtide.operators.joins import lookup_join
from subtide.sources.scratch import staged

# Newton's method converges quadratically, so after a step this small only rounding error remains.
_STEP_TOLERANCE = 1e-6


class _Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _penalised_log_likelihood(
    counts_df: DataFrame, covariates: Sequence[str], beta: np.ndarray
) -> _Objective:
    n_covariates = len(covariates)
    risk = F.col("subjects") * F.exp(
        sum(F.col(name) * b for name, b in zip(covariates, beta.tolist(), strict=True))
    )
    terms = [F.lit(1.0), *map(F.col, covariates)]
    per_duration = counts_df.groupBy("duration_days").agg(
        F.array(*(F.sum(F.col("churns") * term) for term in terms)).alias("churned"),
        F.array(
            *(F.sum(risk * (left * right)) for left in terms for right in terms)
        ).alias("moments"),
    )
    rows_desc = sorted(per_duration.collect(), reverse=True)
    churned = np.array([row["churned"] for row in rows_desc]).reshape(
        -1, n_covariates + 1
    )
    at_risk = (
        np.array([row["moments"] for row in rows_desc])
        .reshape(-1, n_covariates + 1, n_covariates + 1)
        .cumsum(axis=0)
    )

    churns = churned[:, 0]
    churned_sums = churned[:, 1:].sum(axis=0)
    total_risk = at_risk[:, 0, 0]
    means = at_risk[:, 0, 1:] / total_risk[:, None]
    covariances = (
        at_risk[:, 1:, 1:] / total_risk[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    return _Objective(
        value=churned_sums @ beta - churns @ np.log(total_risk) - beta @ beta / 2,
        gradient=churned_sums - churns @ means - beta,
        curvature=np.tensordot(churns, covariances, axes=1) + np.eye(n_covariates),
    )


def fit_cox(
    lifetimes: DataFrame, covariates: Sequence[str], max_passes: int = 40
) -> dict[str, float]:
    """Fit an L2-regularised Cox model with Breslow ties and return its coefficients by covariate.

    Maximises the partial log-likelihood minus half the sum of squared coefficients. `lifetimes` must contain
    `duration_days`, `churned` and the covariates. Raises `ModelFitError` if the fit does not converge.
    """
    grouped = lifetimes.groupBy("duration_days", *covariates)
    with staged(
        grouped.agg(
            F.count("*").alias("subjects"), F.count_if("churned").alias("churns")
        )
    ) as counts_df:
        beta = step = np.zeros(len(covariates))
        best_value = -np.inf
        for _ in range(max_passes):
            trial = _penalised_log_likelihood(counts_df, covariates, beta + step)
            if trial.value > best_value or np.isclose(
                trial.value, best_value, rtol=1e-10
            ):
                beta, best_value, step = (
                    beta + step,
                    trial.value,
                    np.linalg.solve(trial.curvature, trial.gradient),
                )
                if np.abs(step).max() < _STEP_TOLERANCE:
                    return dict(zip(covariates, (beta + step).tolist(), strict=True))
            else:
                step = step / 2
    raise ModelFitError(f"the hazard model has not converged after {max_passes} passes")


def churn_hazard_model(
    subscriptions: DataFrame, plans: DataFrame, attributes: DataFrame, as_of: date
) -> DataFrame:
    """Estimate cancellation hazard ratios for usage and NPS (each scaled to 0..1) and log plan price."""

    def normalize_score(name: str, scale: tuple[int, int]) -> Column:
        return F.coalesce(
            null_if_out_of_range(name, scale), F.lit(PROFILE_DEFAULTS[name])
        ) / max(scale)

    covariates = {
        "usage": normalize_score("usage_score", USAGE_SCALE),
        "nps": normalize_score("nps_score", NPS_SCALE),
        "log_price": F.log1p(F.greatest("price_usd", F.lit(0))),
    }
    observed = subscription_lifetimes(priced_subscriptions(subscriptions, plans), as_of)
    scores = attributes.select("user_id", "usage_score", "nps_score")
    lifetimes = lookup_join(observed, scores, "user_id", "left").withColumns(covariates)
    fitted = [
        F.struct(F.lit(name), F.lit(value))
        for name, value in fit_cox(lifetimes, list(covariates)).items()
    ]
    coefficients = subscriptions.sparkSession.tvf.inline(F.array(*fitted)).toDF(
        "covariate", "coefficient"
    )
    return coefficients.withColumn("hazard_ratio", F.exp("coefficient"))
