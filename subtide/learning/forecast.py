"""Forecast daily active users (DAU) as a per-region trend multiplied by weekly seasonality shared across regions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.measures import safe_divide
from subtide.learning.supervised import ModelRun, evaluate_regression, report_metrics
from subtide.operators.joins import union_and_sum
from subtide.operators.timeline import fill_timeline
from subtide.sources.scratch import materialize

HALF_LIFE_DAYS = 42

_BASELINE_WINDOW = timedelta(days=28)
# Variance in day offsets below this threshold is treated as rounding error.
_MIN_SPREAD = 1e-3
# Days deviating from their weekday median by more than this fraction (outages, campaigns) are excluded from the fit.
_OUTLIER_THRESHOLD = 0.4


def _build_regional_series(
    users: DataFrame, activity: DataFrame, as_of: date, end_date: date
) -> DataFrame:
    active_user_days = (
        activity.where(F.col("activity_date") <= end_date)
        .join(users, "user_id")
        .select(
            "region",
            F.col("activity_date").alias("date_day"),
            F.lit(1).alias("actual_dau"),
            (F.greatest("activity_date", "created_at") <= as_of)
            .cast("int")
            .alias("known_dau"),
        )
    )
    regions = users.select(
        "region", F.lit(as_of - _BASELINE_WINDOW + timedelta(days=1)).alias("date_day")
    )
    sparse_series = materialize(
        union_and_sum([active_user_days, regions], ["region", "date_day"])
    )
    [start_date] = sparse_series.agg(F.min("date_day")).first()
    return fill_timeline(
        sparse_series, "date_day", start_date or as_of, end_date, by=["region"]
    )


def _estimate_weekly_seasonality(series: DataFrame, as_of: date) -> DataFrame:
    """Return each date's weekday `factor` relative to the weekly mean, and an `ordinary` flag for non-outliers."""
    is_past = F.col("date_day") <= as_of
    week_window = Window.partitionBy(F.floor(F.datediff(F.lit(as_of), "date_day") / 7))
    totals = series.groupBy("date_day").agg(F.sum("known_dau").alias("dau"))
    normalized = totals.withColumn(
        "relative", F.when(is_past, safe_divide("dau", F.avg("dau").over(week_window)))
    )
    factor = F.percentile("relative", 0.5).over(
        Window.partitionBy(F.weekday("date_day"))
    )
    is_inlier = F.abs(safe_divide("relative", "factor") - 1) <= _OUTLIER_THRESHOLD
    return normalized.withColumn("factor", factor).select(
        "date_day", "factor", is_inlier.alias("ordinary")
    )


def _weighted_trend(level: Column, day: Column, weight: Column) -> Column:
    """Fit a weighted least-squares line to each region's non-null levels. The slope is 0 if only one day has data."""

    def mean(value: Column) -> Column:
        region_window = Window.partitionBy("region")
        valid_weight = F.when(level.isNotNull(), weight)
        return safe_divide(
            F.sum(valid_weight * value).over(region_window),
            F.sum(valid_weight).over(region_window),
        )

    variance = mean(day * day) - mean(day) * mean(day)
    slope = F.when(
        variance > _MIN_SPREAD, (mean(day * level) - mean(day) * mean(level)) / variance
    ).otherwise(0)
    return mean(level) + slope * (day - mean(day))


def dau_forecast(
    users: DataFrame,
    activity: DataFrame,
    as_of: date,
    horizon_days: int,
    model_dir: str,
    half_life_days: int = HALF_LIFE_DAYS,
) -> ModelRun:
    """Return forecast and actual DAU per region for the `horizon_days` days after `as_of`.

    Fits on all days from the first event through `as_of`; later events never affect the forecast. Trend weights decay
    exponentially with a half-life of `half_life_days`. Metrics compare the model with a trailing 28-day mean baseline.
    """
    series = _build_regional_series(
        users, activity, as_of, as_of + timedelta(days=horizon_days)
    )
    region_window = Window.partitionBy("region")
    days_ahead = F.datediff("date_day", F.lit(as_of))
    level = F.when(F.col("ordinary"), safe_divide("known_dau", "factor"))
    trend = _weighted_trend(
        level, days_ahead.cast("double"), F.pow(2.0, days_ahead / half_life_days)
    )
    forecasts = {
        "forecast_dau": F.greatest(trend * F.col("factor"), F.lit(0.0)),
        "yardstick_dau": F.avg(
            F.when(
                days_ahead.between(1 - _BASELINE_WINDOW.days, 0), F.col("actual_dau")
            )
        ).over(region_window),
    }
    with_seasonality = series.join(
        _estimate_weekly_seasonality(series, as_of), "date_day"
    )
    scored = materialize(with_seasonality.withColumns(forecasts).where(days_ahead > 0))
    metrics = evaluate_regression(
        scored, "actual_dau", {"model": "forecast_dau", "yardstick": "yardstick_dau"}
    )
    predictions = scored.select("region", "date_day", "forecast_dau", "actual_dau")
    return ModelRun(predictions, report_metrics(metrics, model_dir))
