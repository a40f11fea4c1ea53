"""Exact token counts, with large documents split into overlapping chunks, encoded in parallel and merged.

A chunk's first and last tokens can be wrong because chunk boundaries may split words. However, a tokenizer splits text
into pieces from left to right and encodes each piece independently, so two encodings that start a piece at the same
character stay aligned from then on. An *anchor* is such a position inside an overlap, away from its edges: both chunks
have the same pieces before and after it, with the same offsets and token ids. The left chunk is correct up to an anchor
and the right chunk from there on. If an overlap has no anchor, the document is retried with wider overlaps, in the
worst case as a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import as_numpy, map_texts, sanitize_text, split_text_batches
from subtide.llm.encoders import ENCODING_SLICE_BYTES, Encoder, TokensWithOffsets
from subtide.operators.joins import with_join_hint, union_by_name
from subtide.session import get_shuffle_partitions
from subtide.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 4
_VOTE_COLUMNS = ("row", "seam", "anchor", "votes", "tokens")


def _find_anchors(
    tokens: TokensWithOffsets, overlap_start: int, overlap_length: int, margin: int
) -> Iterator[tuple[int, int]]:
    """Yield a hash of the adjacent pieces and the preceding token count for each candidate anchor in an overlap."""
    piece_starts = tokens.piece_openers
    offsets = tokens.starts[piece_starts] - overlap_start
    interior_pieces = np.flatnonzero(
        (offsets > margin) & (offsets < overlap_length - margin)
    )
    for i in interior_pieces[1:-1]:
        signature = np.concatenate(
            [
                offsets[i - 1 : i + 2],
                tokens.ids[piece_starts[i - 1] : piece_starts[i + 1]],
            ]
        )
        yield xxhash.xxh3_64_intdigest(signature.tobytes()) >> 1, piece_starts[i]


def _splice(texts: DataFrame, encoder: Encoder, stride: int, overlap: int) -> DataFrame:
    """Return `n_tokens` for each `row`, or null if any of its seams has no anchor.

    Seam i is the boundary between chunks i - 1 and i. Both chunks emit one vote per candidate anchor, along with their
    token count before it (negated for the right chunk). The last chunk casts both votes for the final seam.
    """

    def split_into_chunks(full_texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + stride + overlap]
                for start in range(0, max(1, len(text) - overlap), stride)
            ]
            for text in as_numpy(full_texts)
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def get_chunk_votes(
        row: int, index: int, n_chunks: int, text: str
    ) -> Iterator[tuple[int, ...]]:
        tokens = encoder.locate(text)
        margin = encoder.longest_special()
        if index > 0:
            yield from (
                (row, index, anchor, 1, -n_before)
                for anchor, n_before in _find_anchors(tokens, 0, overlap, margin)
            )
        if index + 1 < n_chunks:
            for anchor, n_before in _find_anchors(tokens, stride, overlap, margin):
                yield row, index + 1, anchor, 1, n_before
        else:
            yield row, n_chunks, 0, 2, len(tokens.ids)

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            votes = np.array(
                [
                    vote
                    for chunk in batch.to_pylist()
                    for vote in get_chunk_votes(**chunk)
                ],
                np.int64,
            )
            yield pa.record_batch(
                list(votes.reshape(-1, len(_VOTE_COLUMNS)).T), list(_VOTE_COLUMNS)
            )

    chunked = texts.select(
        "row", map_texts("text", split_into_chunks, "array<string>").alias("chunks")
    )
    chunks = chunked.withColumn("n_chunks", F.size("chunks"))
    chunks = chunks.select(
        "row", "n_chunks", F.posexplode("chunks").alias("index", "text")
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "index"
    )
    votes = repartitioned.mapInArrow(
        emit_votes, ", ".join(f"{name} long" for name in _VOTE_COLUMNS)
    )

    anchors = votes.groupBy("row", "seam", "anchor").agg(
        F.sum("votes").alias("votes"), F.sum("tokens").alias("tokens")
    )
    seams = (
        anchors.where(F.col("votes") == 2)
        .groupBy("row", "seam")
        .agg(F.min_by("tokens", "anchor").alias("tokens"))
    )
    return seams.groupBy("row").agg(
        F.when(F.count("*") == F.max("seam"), F.sum("tokens")).alias("n_tokens")
    )


def count_tokens(
    documents: DataFrame,
    encoder: Encoder,
    *,
    chunk_chars: int = 2**14,
    overlap_chars: int = 192,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, exactly as if it were encoded in one call.

    Chunks start every `chunk_chars` characters and overlap by `overlap_chars`. Texts that fit in one chunk are counted
    without a shuffle.

    Returns one row per input row, including those with duplicate or null ids. A null text is treated as empty, with
    zero bytes and tokens. Other columns are ignored.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must have at least one character")

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts).value_lengths().cast(pa.int64())

    texts = documents.select("doc_id", sanitize_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = F.length("text") > chunk_chars + overlap_chars
    n_tokens = map_texts("text", count_unchunked, "long", ENCODING_SLICE_BYTES)
    results = [
        texts.where(~needs_chunking).select(
            "doc_id", "n_bytes", n_tokens.alias("n_tokens")
        )
    ]

    # Assign row ids at write time so they stay stable if later stages are recomputed.
    pending = materialize(
        texts.where(needs_chunking).withColumn("row", F.monotonically_increasing_id())
    )
    while True:
        row_counts = materialize(
            _splice(pending, encoder, max(chunk_chars, overlap_chars), overlap_chars)
        )
        results.append(
            pending.join(row_counts.dropna(), "row").select(
                "doc_id", "n_bytes", "n_tokens"
            )
        )
        unaligned = row_counts.where(F.col("n_tokens").isNull()).select("row")
        if unaligned.isEmpty():
            return union_by_name(results)
        pending = materialize(
            pending.join(with_join_hint(materialize(unaligned)), "row", "left_semi")
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
