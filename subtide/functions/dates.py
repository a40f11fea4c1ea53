"""Date and time arithmetic that is independent of the session time zone.

Weeks and months can also be represented as consecutive integer indexes, so that offsets and differences are plain
addition and subtraction.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.functions.columns import Expression, as_column

MICROS_PER_HOUR = 3_600_000_000

# The Unix epoch is a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def to_day(moment: Expression) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def period_start(moment: Expression, grain: str) -> Column:
    """Truncate a timestamp to the start date of its 'day', 'week', 'month' or 'quarter'. Weeks start on Monday."""
    return to_day(moment) if grain == "day" else F.trunc(to_day(moment), grain)


def month_of(moment: Expression) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return period_start(moment, "month")


def month_index(moment: Expression) -> Column:
    """Return the number of whole months from January of year 0 to a timestamp."""
    day = to_day(moment)
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: Expression) -> Column:
    """Convert a month index to the first day of that month."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def week_index(moment: Expression) -> Column:
    """Return the index of the Monday-to-Sunday week containing a timestamp."""
    return F.floor((F.unix_date(to_day(moment)) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_from_index(index: Expression) -> Column:
    """Convert a week index to the Monday of that week."""
    return F.date_from_unix_date(as_column(index) * 7 - _EPOCH_WEEKDAY)


def micros_between(start: Expression, end: Expression) -> Column:
    """Return the microseconds from `start` to `end`, treating every day as 24 hours.

    Uses subtraction because `timestamp_diff` converts through the session time zone and is off by an hour inside a
    daylight-saving gap.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: Expression, end: Expression) -> Column:
    """Return the fractional hours from `start` to `end`; negative if `end` is earlier."""
    return micros_between(start, end) / MICROS_PER_HOUR


def time_bucket(moment: Expression, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp. `duration` is truncated to whole seconds."""
    seconds = (as_column(moment) - as_column(datetime.min)).cast("long")
    return F.floor(seconds / int(duration.total_seconds()))


def steps(start: Expression, end: Expression) -> Column:
    """Return an ascending array of dates or indexes from `start` to `end` inclusive, or null if `end` is earlier."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end))


def coalesce_end_date(end: Expression) -> Column:
    """Replace a null (open-ended) end date with a far-future sentinel so that end dates can be compared."""
    return F.coalesce(as_column(end), F.date_add(F.lit(date.max), 1))


def interval_contains(start: Expression, end: Expression, day: Expression) -> Column:
    """Check whether `day` is in the half-open interval [`start`, `end`). A null `end` means no upper bound."""
    day = as_column(day)
    return (as_column(start) <= day) & (
        as_column(end).isNull() | (as_column(end) > day)
    )


def on_or_after(moment: Expression, day: date) -> Column:
    """Check whether a timestamp is on or after `day`, in a form that supports Parquet predicate pushdown."""
    return as_column(moment) >= as_column(datetime.combine(day, time.min))


def on_or_before(moment: Expression, day: date) -> Column:
    """Check whether a timestamp is on or before `day`, in a form that supports Parquet predicate pushdown."""
    return as_column(moment) <= as_column(datetime.combine(day, time.max))


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date, months: int = 0) -> date:
    """Return the last day of the month that is `months` months after `day`."""
    return shift_month(day, months + 1) - timedelta(days=1)
