"""Sessionization based on an inactivity gap.

A window over each key's rows would send a hot key's entire history to one task. Instead, rows are first aggregated into
*partial sessions*, one per key and time bucket of width `gap`, which allows map-side aggregation. This leaves at most
one row per key and bucket, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import time_bucket


def build_partial_sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `measures` per key and time bucket, with the min and max times as `session_start` and `session_end`.

    A key's rows within one bucket are less than `gap` apart, so they always belong to the same session.
    """
    partial_sessions = df.groupBy(key, time_bucket(time_col, gap).alias("_slot")).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return partial_sessions.drop("_slot")


def merge_into_sessions(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart, summing the remaining columns.

    Accepts partial sessions, existing sessions or both. `session_number` numbers each key's sessions from 1 by time.
    """
    measures = [
        name
        for name in intervals.columns
        if name not in (key, "session_start", "session_end")
    ]
    window = Window.partitionBy(key).orderBy("session_start")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("session_start") <= latest_end + F.lit(gap), 0
    ).otherwise(1)
    numbered_df = intervals.withColumn("_opens", is_new_session).withColumn(
        "session_number", F.sum("_opens").over(window)
    )
    return numbered_df.groupBy(key, "session_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in measures),
    )
