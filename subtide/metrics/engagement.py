"""Active user metrics and trends. All counts are exact.

Every report reads the daily activity fact, which has one row per user and day, so high-volume accounts cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import week_from_index, week_index
from subtide.functions.measures import count_sum, safe_divide
from subtide.model.kpis import daily_active_users
from subtide.operators.timeline import fill_timeline, global_window_agg

# Window length in days for each rolling metric.
ROLLING_WINDOWS = {"wau": 7, "mau": 30}


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Count distinct users per day and over trailing 7-day and 30-day windows. `stickiness` is `dau` / `mau`.

    For an n-day window, a user counts from each active day until their next one, capped at n days. Only the gap to the
    next active day is needed, which avoids exploding each user-day by the window length.
    """
    next_active_date = F.lead("activity_date").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    gap_days = F.datediff(next_active_date, "activity_date")
    gap_counts = (
        activity.select(
            "activity_date",
            F.least(gap_days, F.lit(max(ROLLING_WINDOWS.values()))).alias("wait"),
        )
        .groupBy("activity_date", "wait")
        .agg(F.count("*").alias("users"))
    )
    change_points = [
        F.struct(F.col("activity_date").alias("date_day"), F.lit("dau").alias("what"))
    ]
    for name, days in ROLLING_WINDOWS.items():
        expiry_date = F.date_add("activity_date", F.least("wait", F.lit(days)))
        change_points.append(
            F.struct(
                expiry_date.alias("date_day"), F.lit(f"{name}_expired").alias("what")
            )
        )
    count_cols = ["dau", *(f"{name}_expired" for name in ROLLING_WINDOWS)]
    daily = (
        gap_counts.select("users", F.inline(F.array(*change_points)))
        .groupBy("date_day")
        .agg(
            *(
                count_sum("users", F.col("what") == name).alias(name)
                for name in count_cols
            )
        )
    )
    filled = fill_timeline(
        daily,
        "date_day",
        last=global_window_agg(F.max(F.when(F.col("dau") > 0, F.col("date_day")))),
        running={
            name: F.sum(F.col("dau") - F.col(f"{name}_expired"))
            for name in ROLLING_WINDOWS
        },
    )
    return filled.select(
        "date_day",
        "dau",
        *ROLLING_WINDOWS,
        safe_divide("dau", "mau").alias("stickiness"),
    )


def growth_accounting_weekly(activity: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained from the previous week and returning, and count lapsed users."""
    gap_weeks = F.col("week") - F.lag("week").over(
        Window.partitionBy("user_id").orderBy("week")
    )
    weekly = (
        activity.select("user_id", week_index("activity_date").alias("week"))
        .distinct()
        .withColumn("weeks_away", gap_weeks)
        .groupBy("week")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.isnull("weeks_away")).alias("new_users"),
            F.count_if(F.col("weeks_away") == 1).alias("retained_users"),
            F.count_if(F.col("weeks_away") > 1).alias("returning_users"),
        )
    )
    previous_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week")
    )
    return fill_timeline(weekly, "week").select(
        week_from_index("week").alias("week_start"),
        "active_users",
        "new_users",
        "retained_users",
        "returning_users",
        (previous_active_users - F.col("retained_users")).alias("lapsed_users"),
    )


def dau_anomalies(
    activity: DataFrame, weeks: int = 8, tolerance: float = 0.5
) -> DataFrame:
    """Compare daily active users with the median for the same weekday over the previous `weeks` weeks.

    `anomaly` is 'drop' or 'spike' if the relative deviation from that `baseline` exceeds `tolerance`, and 'none'
    otherwise. It is null until the lookback window is complete, and when the baseline is 0.
    """
    history = F.array(
        *(
            F.lag("dau", 7 * week).over(Window.orderBy("date_day"))
            for week in range(1, weeks + 1)
        )
    )
    median = (F.col("history")[(weeks - 1) // 2] + F.col("history")[weeks // 2]) / 2
    anomaly_type = (
        F.when(F.col("dau") < (1 - tolerance) * F.col("baseline"), "drop")
        .when(F.col("dau") > (1 + tolerance) * F.col("baseline"), "spike")
        .otherwise("none")
    )
    return (
        fill_timeline(daily_active_users(activity), "date_day")
        .withColumn("history", F.sort_array(history))
        .withColumn("baseline", F.when(F.col("history")[0].isNotNull(), median))
        .select(
            "date_day",
            "dau",
            "baseline",
            F.when(F.col("baseline") > 0, anomaly_type).alias("anomaly"),
        )
    )
