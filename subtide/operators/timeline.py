"""Time series computed from change points.

Counting the active intervals per day with a range join costs O(intervals * days). Instead, each interval is converted
to a start and an end delta, and a running sum gives the same result. A *step* is a date, or a week or month index.
All windows here run over one row per step, so their size is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.columns import Expression, as_column
from subtide.functions.dates import steps


def level_changes(
    intervals: DataFrame,
    by: Sequence[str],
    start: Expression,
    end: Expression,
    amount: Expression = 1,
) -> DataFrame:
    """Compute the changes in the total `amount` of active intervals for each group.

    Intervals are half-open, [`start`, `end`). A null `end` is open-ended; intervals with `end` <= `start` are ignored.
    Returns the `by` columns and each `step` where the total changes, with `previous`, `delta` and the new `level`.
    """
    start = as_column(start)
    end = as_column(end)
    amount = as_column(amount)
    start_delta = F.struct(start.alias("step"), amount.alias("delta"))
    end_delta = F.struct(end.alias("step"), (-amount).alias("delta"))
    deltas = intervals.where(end.isNull() | (end > start)).select(
        *by, F.inline(F.array(start_delta, end_delta))
    )
    net_deltas = (
        deltas.where(F.col("step").isNotNull())
        .groupBy(*by, "step")
        .agg(F.sum("delta").alias("delta"))
    )
    running_window = (
        Window.partitionBy(*by)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    levels = net_deltas.where(F.col("delta") != 0).withColumn(
        "level", F.sum("delta").over(running_window)
    )
    return levels.select(
        *by,
        "step",
        (F.col("level") - F.col("delta")).alias("previous"),
        "delta",
        "level",
    )


def presence_change() -> Column:
    """For a `level_changes` row, return 1 if the level becomes positive, -1 if it stops being positive, else 0."""
    return (F.col("level") > 0).cast("int") - (F.col("previous") > 0).cast("int")


def coverage_changes(
    intervals: DataFrame, by: Sequence[str], start: Expression, end: Expression
) -> DataFrame:
    """Return the steps where a group starts (`change` = 1) or stops (`change` = -1) having an active interval.

    Overlapping and adjacent intervals are merged, so summing `change` across groups counts distinct groups.
    """
    changes = level_changes(intervals, by, start, end).select(
        *by, "step", presence_change().alias("change")
    )
    return changes.where(F.col("change") != 0)


def global_window_agg(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window. Use only on DataFrames with one row per step."""
    return aggregate.over(Window.partitionBy())


def fill_timeline(
    sparse_df: DataFrame,
    step_col: str,
    first: Expression | None = None,
    last: Expression | None = None,
    *,
    by: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fill in each group's missing steps from `first` through `last`, which default to the group's min and max step.

    `sparse_df` must have at most one row per group and step. In added rows, other columns are 0, or null if non-numeric.
    `running` adds cumulative aggregates per group, which include rows before `first`.
    Each row is exploded up to the next row's step, so the input is read once and no calendar join is needed.
    """
    running = running or {}
    measures = [name for name in sparse_df.columns if name not in (*by, step_col)]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(step_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bounded_df = sparse_df.withColumns(
        {
            "_first": (
                F.min(step_col).over(group_window)
                if first is None
                else as_column(first)
            ),
            "_last": (
                F.max(step_col).over(group_window) if last is None else as_column(last)
            ),
        }
    )
    fill_ranges = bounded_df.withColumns(
        {
            "_from": F.greatest(
                F.when(F.row_number().over(ordered_window) > 1, F.col(step_col)),
                "_first",
            ),
            "_through": F.least(F.lead(step_col).over(ordered_window) - 1, "_last"),
            **{
                name: aggregate.over(running_window)
                for name, aggregate in running.items()
            },
        }
    )
    has_range = F.col("_first") <= F.col("_last")
    filled_df = fill_ranges.withColumn(
        "_at", F.explode(F.when(has_range, steps("_from", "_through")))
    )
    return filled_df.select(
        F.col("_at").alias(step_col),
        *by,
        *(
            F.when(F.col("_at") == F.col(step_col), F.col(name)).alias(name)
            for name in measures
        ),
        *(
            F.when(F.col("_at") >= F.col(step_col), F.col(name)).alias(name)
            for name in running
        ),
    ).fillna(0, [*measures, *running])
