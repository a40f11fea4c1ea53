"""Row-level helpers for fold assignment, sampling and replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import row_digest

_COPIES_PER_BATCH = 2**16


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Sample up to `max_ids` ids from `labels` by hash and return the matching documents' `doc_id` and `text`.

    The limit keeps the ids small enough to broadcast, so the join does not shuffle document text.
    """
    ids = (
        labels.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(ids), "doc_id", "left_semi"
    )


def explode_copies(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, numbered from 0 in `index_col`. Explode in batches to avoid one huge array."""
    start = F.col(index_col)
    batch_starts = F.sequence(
        F.lit(0).cast("long"), count - 1, F.lit(_COPIES_PER_BATCH)
    )
    batches = df.where(count > 0).withColumn(index_col, F.explode(batch_starts))
    return batches.withColumn(
        index_col,
        F.explode(F.sequence(start, F.least(start + _COPIES_PER_BATCH, count) - 1)),
    )


def replicate_rows(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row according to `copy_counts`, which holds one `copies` value per `digest`.

    Rows are shuffled once. Identical rows are deduplicated before the shuffle, so they cannot create a hot key.
    """
    deduplicated = df.select(row_digest(), F.struct("*").alias("row")).dropDuplicates(
        ["digest"]
    )
    with_counts = deduplicated.join(copy_counts.select("digest", "copies"), "digest")
    return explode_copies(with_counts, F.col("copies"), "copy").select("row.*")
