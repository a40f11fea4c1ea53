"""Join and union helpers, including size-based join hints and skew handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.dates import time_bucket
from subtide.session import get_shuffle_partitions

# A key is hot if it may account for this fraction of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.002

# Maximum on-disk size of the lookup data that a single task may load into a hash table.
_MAX_HASH_JOIN_BYTES_PER_TASK = 16 * 2**20

# Target number of right-side rows per tile (a salted split of a time bucket) in an interval join.
_ROWS_PER_TILE = 128


def _fits_size_limit(lookup: DataFrame, limit: int) -> bool:
    """Return whether Spark's size estimate for `lookup`, derived from file sizes, is at most `limit` bytes."""
    return (
        int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table with one row per key is within the session's broadcast threshold."""
    return _fits_size_limit(
        lookup, lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _hint_shuffle_hash_if_small(lookup: DataFrame) -> DataFrame:
    fits = _fits_size_limit(
        lookup,
        _MAX_HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(lookup.sparkSession),
    )
    return lookup.hint("shuffle_hash") if fits else lookup


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy for a table with one row per key, based on its size.

    Uses a broadcast join if the whole table is small and a shuffle hash join if each partition is. Otherwise falls back
    to a sort-merge join, which can spill. Keys are unique, so the table is evenly distributed across partitions.
    """
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup)
        else _hint_shuffle_hash_if_small(lookup)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed data to a lookup table with one row per key.

    A lookup within the broadcast threshold is broadcast. Otherwise, one pass over the join key finds the hot keys. Rows
    with hot or null keys are salted across all tasks, and only the matching lookup rows are replicated. The salt comes
    from the input partition ID, so it also distributes identical rows and is stable across task retries.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. For composite keys, only the first column is checked for skew.
    Prefer aggregating before the join where possible.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), [key, *other_keys], how)
    [hot_keys] = (
        rows.where(F.col(key).isNotNull()).stat.freqItems([key], HOT_KEY_SHARE).first()
    )
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(
        _hint_shuffle_hash_if_small(replicated_df), [key, *other_keys, "_salt"], how
    ).drop("_salt")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    limit: timedelta,
) -> DataFrame:
    """Join each left row to the right rows with the same key that occur from 0 to `limit` later, inclusive.

    Joins on the key and a time bucket of width `limit`. Each left row is matched only against its own bucket and the
    next, so distant rows are never compared. Right rows in skewed buckets are salted into tiles to spread the work.
    """
    join_keys = [key, "_slot"]
    left_bucket = time_bucket(left_time_col, limit)
    left_bucketed = left.withColumn(
        "_slot", F.explode(F.array(left_bucket, left_bucket + 1))
    )
    right_bucketed = right.withColumn("_slot", time_bucket(right_time_col, limit))
    tile_counts = right_bucketed.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _ROWS_PER_TILE).alias("_tiles")
    )
    skewed_buckets = tile_counts.where(F.col("_tiles") > 1)
    num_tiles = F.coalesce("_tiles", F.lit(1))

    def repartition_by_tile(df: DataFrame, tile_id: Column) -> DataFrame:
        salted_df = (
            df.join(skewed_buckets, join_keys, "left")
            .withColumn("_tile", tile_id)
            .drop("_tiles")
        )
        # Use a fixed partition count, because AQE would size partitions by the join's input rather than its output.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys, "_tile"
        )

    left_replicated = repartition_by_tile(
        left_bucketed, F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    right_salted = repartition_by_tile(
        right_bucketed, F.pmod(F.xxhash64(*right.columns), num_tiles)
    )
    candidates = left_replicated.join(right_salted, [*join_keys, "_tile"]).drop(
        "_slot", "_tile"
    )
    return candidates.where(
        F.col(right_time_col).between(
            F.col(left_time_col), F.col(left_time_col) + F.lit(limit)
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `by` columns using null-safe equality. `how` is 'inner' or 'left'."""
    right_aliases = {name: f"_right_{name}" for name in by}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Union DataFrames of additive measures and sum them per group, filling missing measures with 0.

    This acts as a full outer join of any number of DataFrames in a single shuffle.
    """
    unioned_df = union_by_name(dfs)
    measures = [name for name in unioned_df.columns if name not in by]
    return (
        unioned_df.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna(0, measures)
    )
