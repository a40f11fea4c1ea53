"""Exact order statistics without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import MICROS_PER_HOUR, micros_between
from subtide.operators.joins import null_safe_join
from subtide.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total (`<name>`) and a grand total (`<name>_overall`) for each entry in `amounts`.

    Use the constant 1 as an amount to get row numbers. `order` must not have ties.

    Rows are range-partitioned by `order`, and each partition's running total is offset by the totals of the preceding
    partitions. The partitioned data is materialized first because range boundaries are sampled, and both downstream
    reads must see the same boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_window = Window.orderBy("_range")
    global_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(global_window).alias(f"{name}_overall") for name in amounts),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_before_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of data size.
    totals_df = partitioned_df.join(F.broadcast(offsets), "_range").withColumns(totals)
    return totals_df.select(
        *df.columns, *amounts, *(f"{name}_overall" for name in amounts)
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    bucket_width: int,
    frequency: Column | None = None,
) -> DataFrame:
    """Compute exact quantiles of an integer `value` per group, interpolating linearly at position q * (n - 1).

    Nulls are ignored and groups with no values are omitted. Each row is weighted by `frequency`, which defaults to 1.

    Spark's `percentile` holds all of a group's values in one task's memory. This function instead counts each distinct
    value, builds a histogram with buckets of `bucket_width`, and sorts only the buckets containing a target position.
    No task joins or sorts more than `bucket_width` rows of one bucket, or more than one row per bucket of one group.
    """
    occurrences = F.count("*") if frequency is None else F.sum(frequency)
    value_counts = (
        df.groupBy(*by, value.alias("_value"))
        .agg(occurrences.alias("count"))
        .where(F.isnotnull("_value"))
    )
    value_counts = value_counts.withColumn(
        "_bucket", F.floor(F.col("_value") / bucket_width)
    )
    positions = {
        name: (F.col("_size") - 1) * quantile for name, quantile in quantiles.items()
    }
    target_positions = [
        round_func(position)
        for position in positions.values()
        for round_func in (F.floor, F.ceil)
    ]

    def contains_position(position: Column) -> Column:
        return (position >= F.col("_before")) & (
            position < F.col("_before") + F.col("count")
        )

    group_window = Window.partitionBy(*by)
    histogram = value_counts.groupBy(*by, "_bucket").agg(F.sum("count").alias("count"))
    histogram = histogram.withColumns(
        {
            "_size": F.sum("count").over(group_window),
            "_before": F.sum("count").over(group_window.orderBy("_bucket"))
            - F.col("count"),
        }
    )
    target_buckets = histogram.where(
        F.exists(F.array(*target_positions), contains_position)
    ).drop("count")

    candidates = null_safe_join(value_counts, target_buckets, [*by, "_bucket"])
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("_value")
    ranked_df = candidates.withColumn(
        "_before",
        F.col("_before") + F.sum("count").over(bucket_window) - F.col("count"),
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(F.when(contains_position(round_func(position)), F.col("_value")))
            for round_func in (F.floor, F.ceil)
        )
        return low + (high - low) * (position - F.floor(position))

    quantile_exprs = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked_df.groupBy(*by, "_size").agg(*quantile_exprs).drop("_size")


def duration_quantiles(
    df: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact per-group quantiles of the duration between two timestamp columns, in fractional hours."""
    one_minute = MICROS_PER_HOUR // 60
    micros_df = exact_quantiles(
        df, by, micros_between(start_col, end_col), quantiles, bucket_width=one_minute
    )
    return micros_df.withColumns(
        {name: F.col(name) / MICROS_PER_HOUR for name in quantiles}
    )
