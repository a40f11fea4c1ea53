"""Monthly Markov chain models: Spark counts state transitions, and small linear systems give long-run values."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import month_index, steps
from subtide.functions.measures import count_sum, safe_divide
from subtide.metrics.recurring_revenue import plan_migrations
from subtide.operators.joins import union_and_sum
from subtide.sources.scratch import materialize

# Minimum monthly event count for each engagement level.
ENGAGEMENT_LEVELS = {"idle": 0, "light": 1, "regular": 5, "heavy": 20}


def _solve_values_by_doubling(
    prices: DataFrame, weights: DataFrame, discount: float
) -> DataFrame:
    """Solve V = prices + weights * V with joins, doubling the horizon each step until the remainder is negligible."""
    values, tail_factor = prices, discount
    while tail_factor > sys.float_info.epsilon:
        next_values = weights.join(values.toDF("next_plan_id", "value"), "next_plan_id")
        discounted_values = next_values.select(
            "plan_id", (F.col("weight") * F.col("value")).alias("value")
        )
        values = materialize(union_and_sum([values, discounted_values], ["plan_id"]))
        paths = weights.toDF("plan_id", "via", "first").join(
            weights.toDF("via", "next_plan_id", "second"), "via"
        )
        squared = F.sum(F.col("first") * F.col("second")).alias("weight")
        weights = materialize(paths.groupBy("plan_id", "next_plan_id").agg(squared))
        tail_factor = tail_factor**2
    return values


def plan_lifetime_value(
    subscriptions: DataFrame, plans: DataFrame, as_of: date, discount: float = 0.99
) -> DataFrame:
    """Compute a customer's expected revenue until churn per plan, discounted monthly and including the current month.

    A plan's value is its price plus the discounted expected value of its customers' state in the next month.
    """
    if not 0 <= discount < 1:
        raise ValueError(f"discount must be at least 0 and below 1, not {discount}")
    transitions = materialize(plan_migrations(subscriptions, plans, as_of))
    prices = plans.select("plan_id", F.col("price_usd").cast("double").alias("value"))
    weights = transitions.dropna().select(
        "plan_id", "next_plan_id", (discount * F.col("share")).alias("weight")
    )
    values = _solve_values_by_doubling(prices, weights, discount)
    return (
        values.join(transitions, "plan_id", "left")
        .groupBy("plan_id")
        .agg(
            count_sum("moves").alias("observed_months"),
            safe_divide(
                count_sum("moves", F.isnull("next_plan_id")), count_sum("moves")
            ).alias("exit_rate"),
            F.any_value("value").alias("lifetime_value_usd"),
        )
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        [[*row[:j], *row[j + 1 :]] for row in other_rows] for j in range(len(first_row))
    )
    return sum(
        (-1) ** j * first_row[j] * _determinant(minor) for j, minor in enumerate(minors)
    )


def count_engagement_transitions(
    users: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Count month-to-month user transitions (`moves`) from `level` to `next_level` since signup, per region.

    Levels are indices into `ENGAGEMENT_LEVELS`. A region whose users are all too new to have a transition gets a row
    with null levels.
    """
    level = (
        sum(
            (F.count("*") >= min_events).cast("int")
            for min_events in ENGAGEMENT_LEVELS.values()
        )
        - 1
    )
    # The map has one entry per active month, so its size is bounded by the date range.
    levels = (
        events.groupBy("user_id", month_index("event_time").alias("month"))
        .agg(level.alias("level"))
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "level"))).alias(
                "levels"
            )
        )
    )

    def get_level(month: Column) -> Column:
        return F.when(
            month.isNotNull(), F.coalesce(F.try_element_at("levels", month), F.lit(0))
        )

    return (
        users.join(levels, "user_id", "left")
        .withColumn(
            "month",
            F.explode_outer(steps(month_index("created_at"), month_index(as_of) - 1)),
        )
        .groupBy(
            "region",
            get_level(F.col("month")).alias("level"),
            get_level(F.col("month") + 1).alias("next_level"),
        )
        .agg(F.count("month").alias("moves"))
    )


def engagement_steady_state(
    users: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Compute each region's stationary distribution over engagement levels from the observed transitions.

    Add-one smoothing of the transition counts makes each region's stationary distribution unique. By the Markov chain
    tree theorem, a level's share is proportional to the determinant of I - P without that level's row and
    column.
    """
    states = range(len(ENGAGEMENT_LEVELS))
    matrix_rows = (
        count_engagement_transitions(users, events, as_of)
        .withColumn("place", F.explode(F.lit(list(states))))
        .withColumn("moves", F.when(F.col("level") == F.col("place"), F.col("moves")))
        .groupBy("region", "place")
        .agg(
            count_sum("moves").alias("transitions"),
            F.array(
                *(count_sum("moves", F.col("next_level") == state) for state in states)
            ).alias("seen"),
        )
        .withColumn(
            "chances",
            F.transform(
                "seen", lambda count: (count + 1) / (F.col("transitions") + len(states))
            ),
        )
    )
    region_window = Window.partitionBy("region")
    ordered_window = region_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    other_states = [(F.col("place") + offset) % len(states) for offset in states[1:]]
    minor = [
        [(i == j).cast("double") - F.col("matrix")[i][j] for j in other_states]
        for i in other_states
    ]
    return (
        matrix_rows.withColumn("matrix", F.collect_list("chances").over(ordered_window))
        .withColumn("weight", _determinant(minor))
        .select(
            "region",
            F.lit(list(ENGAGEMENT_LEVELS))[F.col("place")].alias("engagement_level"),
            "transitions",
            F.col("chances")[F.col("place")].alias("stay_probability"),
            safe_divide("weight", F.sum("weight").over(region_window)).alias(
                "long_run_share"
            ),
        )
    )
