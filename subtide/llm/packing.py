"""Pack tokenized documents into fixed-capacity sequences using shortest-pack-first histogram packing.

The packing plan is computed from the histogram of chunk lengths (Krell et al., 2021), whose size depends on the
capacity rather than the corpus size. Chunks are then assigned to slots in the plan by their rank in length order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_list_array,
    as_numpy,
    as_struct_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from subtide.llm.encoders import ENCODING_SLICE_BYTES, Encoder
from subtide.operators.ranking import with_running_totals
from subtide.sources.scratch import materialize

# Token ids are stored as contiguous little-endian uint32 values, the layout that training code memory-maps.
ID_TYPE = np.dtype("<u4")


class PackingPattern(NamedTuple):
    """A group of `count` consecutive sequences with the same chunk lengths, each holding `filled` tokens."""

    filled: int
    first_sequence: int
    count: int


class Placement(NamedTuple):
    """An assignment of `count` consecutively ranked chunks to `count` consecutive sequences at the same offset."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign chunks, longest first, to the least filled pattern, splitting the pattern if there are too few chunks.

    If no pattern has room, allocate the minimum number of new sequences for the remaining chunks of that length.
    """
    patterns: list[PackingPattern] = []
    rank = n_sequences = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if patterns and patterns[0].filled + length <= capacity:
                filled, first_sequence, count = heapq.heappop(patterns)
            else:
                filled = 0
                first_sequence = n_sequences
                count = -(-n_remaining // (capacity // length))
                n_sequences += count
            n_placed = min(n_remaining, count)
            yield Placement(length, rank, n_placed, first_sequence, filled)
            heapq.heappush(
                patterns, PackingPattern(filled + length, first_sequence, n_placed)
            )
            if n_placed < count:
                heapq.heappush(
                    patterns,
                    PackingPattern(filled, first_sequence + n_placed, count - n_placed),
                )
            rank = rank + n_placed
            n_remaining = n_remaining - n_placed


def chunk_documents(
    documents: DataFrame, encoder: Encoder, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `ids` (see `ID_TYPE`) and
    `doc_tokens`. A null or empty text yields only `end_id`. Rows are chunked independently, even if their `doc_id` is
    duplicated or null. Other columns are ignored.
    """

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        doc_tokens = as_numpy(encoded.value_lengths()).astype(np.int64) + 1
        ids = np.insert(
            as_numpy(encoded.flatten()), lengths_to_offsets(doc_tokens - 1)[1:], end_id
        ).astype(ID_TYPE, copy=False)
        n_chunks = -(-doc_tokens // capacity)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
        totals = np.repeat(doc_tokens, n_chunks)
        lengths = np.minimum(capacity, totals - starts)
        offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        id_bytes = pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        return as_list_array(
            n_chunks,
            as_struct_array(
                start=starts, length=lengths, ids=id_bytes, doc_tokens=totals
            ),
        )

    chunk_schema = "struct<start: long, length: long, ids: binary, doc_tokens: long>"
    # Every document has at least one chunk. `inline_outer` only stops Spark from tokenizing again to filter empty arrays.
    return documents.select(
        "doc_id",
        F.inline_outer(
            map_texts(
                "text", chunk_batch, f"array<{chunk_schema}>", ENCODING_SLICE_BYTES
            )
        ),
    )


def pack_chunks(chunks: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Both start at 0 and leave no gaps.

    Chunks must have `doc_id`, `start` and a `length` from 1 to `capacity`; any other length raises `ValueError`. Ties
    in length are broken by `doc_id` and `start`, so reruns are deterministic, and each duplicate row gets its own slot.
    Other columns are shuffled once and pass through, except `sequence_id`, `offset` and `piece_number`. Empty input
    gives empty output.
    """
    # Materialize the generated row ids so that they stay stable if later stages are recomputed.
    numbered = chunks.drop("sequence_id", "offset").withColumn(
        "piece_number", F.monotonically_increasing_id()
    )
    staged = materialize(numbered)
    length = F.col("length")
    histogram = dict(
        staged.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(list(shortest_pack_first(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), list(Placement._fields))
    )

    order = [length.desc(), F.col("doc_id"), F.col("start"), F.col("piece_number")]
    ranked = with_running_totals(
        staged.select("length", "doc_id", "start", "piece_number"),
        order,
        {"rank": F.lit(1)},
    )
    slot_index = F.col("rank") - 1 - F.col("first_rank")
    # Safe to broadcast at any corpus size: each length adds at most two patterns of at most `capacity` chunks.
    assigned = ranked.join(F.broadcast(placements), "length").where(
        (slot_index >= 0) & (slot_index < F.col("count"))
    )
    slots = assigned.select(
        "piece_number",
        (F.col("first_sequence") + slot_index).alias("sequence_id"),
        "offset",
    )
    return staged.join(slots, "piece_number").drop("piece_number")


def assemble_sequences(packed: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into training sequences with `sequence_id`, ordered `piece_lengths` and `ids`.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is already a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("filled")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = F.when(F.bit_count("filled") == 1, F.col("filled")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )
