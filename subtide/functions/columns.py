"""Helpers for building expressions from columns, column names and literals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str | date | int | float

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def as_column(value: Expression) -> Column:
    """Treat a string as a column name and other Python values as literals. A `datetime` becomes `timestamp_ntz`."""
    if isinstance(value, str):
        return F.col(value)
    if isinstance(value, datetime):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def first_matching_label(cases: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def all_matching_labels(cases: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )


def row_digest() -> Column:
    """Hash all columns into a 128-bit `digest`. Unlike an id, it is never null and only identical rows share it."""
    return F.unhex(F.md5(F.to_json(F.struct("*"), _FULL_PRECISION_OPTIONS))).alias(
        "digest"
    )
