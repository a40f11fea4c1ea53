"""What the predictive models share: leak-free history, fitting and saving, and the quality report.

All are regularised linear models. They are cheap to fit, come out calibrated, and can be explained signal by signal.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.measures import null_if_out_of_range, safe_divide
from subtide.model.scoring import PROFILE_DEFAULTS
from subtide.model.vocabulary import NPS_SCALE, USAGE_SCALE
from subtide.operators.ranking import with_running_totals
from subtide.sources.scratch import staged
from subtide.sources.storage import StoragePath, join

logger = logging.getLogger(__name__)

# Named model inputs. A null counts as 0, so each is written so that 0 means "nothing special known".
Features = Mapping[str, Column]

_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions for a period that it did not learn from, and how good they were."""

    predictions: DataFrame
    quality: dict[str, dict[str, float]]


@dataclass(frozen=True)
class LinearModel:
    """A saved model's weights. It scores by a column expression, so that scoring stays inside generated code."""

    signals: Features
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def load(
        cls,
        kind: type[LinearRegressionModel | LogisticRegressionModel],
        model_dir: str,
        signals: Features,
    ) -> LinearModel:
        """Read a model that was fitted to these signals, in this order."""
        saved = kind.load(join(model_dir, "model"))
        return cls(
            signals,
            dict(zip(signals, saved.coefficients.toArray().tolist(), strict=True)),
            saved.intercept,
        )

    def term(self, name: str) -> Column:
        """What one signal adds to the score."""
        return self.weights[name] * _as_feature_value(self.signals[name])

    def score(self) -> Column:
        return sum(map(self.term, self.signals), F.lit(self.intercept))

    def probability(self) -> Column:
        """The score read as log-odds."""
        return 1 / (1 + F.exp(-self.score()))


def _as_feature_value(signal: Column) -> Column:
    return F.coalesce(signal.cast("double"), F.lit(0.0))


def _build_training_data(
    examples: DataFrame, signals: Features, label: str, prior_labels: Sequence[int]
) -> DataFrame:
    # One neutral example per prior label, as in Laplace's rule, keeps a fit defined with no history or one outcome.
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(signals)),
        F.explode(F.array(*map(F.lit, prior_labels))),
    )
    return (
        examples.select(F.array(*map(_as_feature_value, signals.values())), label)
        .union(prior)
        .toDF("features", "label")
    )


def _vectorize_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.col("features")))


def fit_classifier(
    examples: DataFrame, signals: Features, label: str, model_dir: str
) -> LinearModel:
    """Fit a logistic regression to a 0/1 label, save it in the new folder `model_dir`, and return it as saved."""
    # The solver passes over its rows dozens of times, so equal examples become one weighted row first.
    with staged(
        _build_training_data(examples, signals, label, (0, 1))
        .groupBy("features", "label")
        .count()
    ) as distinct:
        fitted = LogisticRegression(regParam=_L2_PENALTY, weightCol="count").fit(
            _vectorize_features(distinct)
        )
    fitted.save(join(model_dir, "model"))
    return LinearModel.load(LogisticRegressionModel, model_dir, signals)


def fit_regression(
    examples: DataFrame,
    signals: Features,
    label: str,
    scale: tuple[int, int],
    model_dir: str,
) -> LinearModel:
    """Fit a linear regression to a label on a scale, save it in the new folder `model_dir`, and return it as saved."""
    rows = _vectorize_features(_build_training_data(examples, signals, label, scale))
    fitted = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(rows)
    fitted.save(join(model_dir, "model"))
    return LinearModel.load(LinearRegressionModel, model_dir, signals)


def build_attribute_features() -> dict[str, Column]:
    """The user's two scores, as distances from what is assumed of an unknown user."""
    return {
        "usage": null_if_out_of_range("usage_score", USAGE_SCALE)
        - PROFILE_DEFAULTS["usage_score"],
        "nps": null_if_out_of_range("nps_score", NPS_SCALE)
        - PROFILE_DEFAULTS["nps_score"],
    }


def aggregate_prior_outcomes(rows: DataFrame, key: str, outcome: Column) -> DataFrame:
    """Per key and `month`: `earlier_count` and `earlier_sum` of the non-null outcomes in the key's earlier months.

    A row's own month is left out, so its outcome can never be among its signals.
    """
    monthly = rows.groupBy(key, "month").agg(
        F.count(outcome).alias("count"), F.sum(outcome).alias("sum")
    )
    before = (
        Window.partitionBy(key)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = [
        F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"earlier_{name}")
        for name in ("count", "sum")
    ]
    return monthly.select(key, "month", *totals)


def _unpivot_scores(
    scored: DataFrame, actual: str, scores: Mapping[str, str]
) -> DataFrame:
    named = [
        F.struct(
            F.lit(name).alias("scorer"), F.col(column).cast("double").alias("score")
        )
        for name, column in scores.items()
    ]
    return scored.where(F.isnotnull(actual)).select(
        F.col(actual).alias("actual"), F.inline(F.array(*named))
    )


def evaluate_classification(
    scored: DataFrame, actual: str, scores: Mapping[str, str]
) -> DataFrame:
    """Per named probability column: `cases`, the area under the ROC curve, and mean predicted and actual outcomes."""
    hits, misses = F.col("hits"), F.col("misses")
    levels = (
        _unpivot_scores(scored, actual, scores)
        .groupBy("scorer", "score")
        .agg(F.sum("actual").alias("hits"), F.sum(1 - F.col("actual")).alias("misses"))
    )
    ranked = with_running_totals(
        levels, [F.col("scorer"), F.col("score")], {"misses_so_far": misses}
    )
    of_other_scorers = F.min(F.col("misses_so_far") - misses)
    outranked = (
        safe_divide(F.sum(hits * (F.col("misses_so_far") - misses / 2)), F.sum(hits))
        - of_other_scorers
    )
    cases = F.sum(hits + misses)
    return ranked.groupBy("scorer").agg(
        cases.alias("cases"),
        safe_divide(outranked, F.sum(misses)).alias("roc_auc"),
        safe_divide(F.sum(F.col("score") * (hits + misses)), cases).alias(
            "mean_predicted"
        ),
        safe_divide(F.sum(hits), cases).alias("mean_actual"),
    )


def evaluate_regression(
    scored: DataFrame, actual: str, scores: Mapping[str, str]
) -> DataFrame:
    """Per named prediction column: `cases` with a known outcome, and the root mean squared and mean absolute error."""
    error = F.col("score") - F.col("actual")
    return (
        _unpivot_scores(scored, actual, scores)
        .groupBy("scorer")
        .agg(
            F.count("*").alias("cases"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def report_metrics(quality: DataFrame, model_dir: str) -> dict[str, dict[str, float]]:
    """Log a quality table, which has one row per scorer, and store it beside its model. Returns it by scorer."""
    report = {
        scorer: dict(zip(quality.columns[1:], measures, strict=True))
        for scorer, *measures in quality.collect()
    }
    StoragePath(quality.sparkSession, join(model_dir, "quality.json")).write_text(
        json.dumps(report, indent=2)
    )
    logger.info("held-out quality in %s: %s", model_dir, report)
    return report
