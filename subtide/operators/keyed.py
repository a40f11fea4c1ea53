"""Key-based deduplication, filtering, upserts and change detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.operators.joins import with_join_hint


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Unlike a window, an aggregate deduplicates before the shuffle, so one task never receives all of a key's duplicates.
    value_cols = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key according to the `order` columns."""
    return _select_row_per_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key according to the `order` columns."""
    return _select_row_per_key(df, key, order, F.max_by)


def filter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in the batch."""
    return existing_df.join(
        with_join_hint(batch_df.select(*key).distinct()), list(key), "left_semi"
    )


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the batch rows with new keys. Pass `order` to deduplicate the batch, keeping the first row per key."""
    candidates = first_per_key(batch_df, key, order) if order else batch_df
    return candidates.join(existing_df, list(key), "left_anti")


def upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `existing_df` with new keys inserted and matched rows fully replaced. `updates_df` must have unique keys."""
    unmatched_df = existing_df.join(
        with_join_hint(updates_df.select(*key)), list(key), "left_anti"
    )
    return unmatched_df.unionByName(updates_df.select(*existing_df.columns))


def classify_changes(
    after_df: DataFrame, before_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an `outcome` column to `after_df`: 'inserted', 'updated' or 'unchanged' relative to `before_df`."""
    values = F.struct(*(name for name in after_df.columns if name not in key))
    joined_df = after_df.join(
        before_df.select(*key, values.alias("_before")), list(key), "left"
    )
    outcome = F.when(F.col("_before").isNull(), "inserted").when(
        F.col("_before") == values, "unchanged"
    )
    return joined_df.select(
        *after_df.columns, outcome.otherwise("updated").alias("outcome")
    )
