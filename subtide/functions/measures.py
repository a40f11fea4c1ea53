"""Sum and ratio helpers that keep result types and empty-input behaviour consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.functions.columns import Expression, as_column

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


def as_money_total(amount: Expression) -> Column:
    """Cast an amount to the wider decimal type used for totals, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Expression, condition: Column | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching the optional condition, or 0 if there are none."""
    amount = as_column(amount)
    return as_money_total(
        F.sum(amount if condition is None else F.when(condition, amount))
    )


def count_sum(count: Expression, condition: Column | None = None) -> Column:
    """Return the sum of partial counts over rows matching the optional condition, or 0 if there are none."""
    count = as_column(count)
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
    )


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles without rounding, returning null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def null_if_out_of_range(score: Expression, bounds: tuple[int, int]) -> Column:
    """Return the score if it is within the inclusive bounds, otherwise null."""
    score = as_column(score)
    return F.when(score.between(*bounds), score)


def clamp(value: Expression, low: Expression, high: Expression) -> Column:
    """Clamp a value to the range [`low`, `high`]."""
    return F.least(F.greatest(as_column(value), as_column(low)), as_column(high))
