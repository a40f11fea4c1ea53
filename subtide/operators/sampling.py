"""Reproducible random sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.operators.ranking import with_running_totals

# Largest sample size that a single task can select with a top-N query.
_TOP_ROWS_LIMIT = 10_000


def _prefilter_sample_candidates(
    df: DataFrame, key_hash: Column, size: int
) -> DataFrame:
    """Keep rows whose hash is below a conservative threshold, or all rows if fewer than `size` would remain."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    if fraction >= 1:
        return df
    candidates = df.where(key_hash < int(fraction * 2**64) - 2**63)
    return candidates if candidates.count() >= size else df


def sample_exact_size(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly without replacement. Returns all rows if there are at most `size`, or if `size` <= 0.

    Selects the rows with the lowest seeded hash of `key`, which must be unique. The sample therefore depends only on
    the seed and the keys, and a smaller sample is always a subset of a larger one.
    """
    if size <= 0:
        return df
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    candidates = _prefilter_sample_candidates(df, key_hash, size)
    order = [key_hash, F.col(key)]
    if size <= _TOP_ROWS_LIMIT:
        return candidates.orderBy(*order).limit(size)
    return (
        with_running_totals(candidates, order, {"_draw": F.lit(1)})
        .where(F.col("_draw") <= size)
        .select(*df.columns)
    )
