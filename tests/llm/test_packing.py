"""Test the packing plan against a chunk-by-chunk reference, and a lossless round trip through the packed sequences."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from subtide.llm import packing, queries
from subtide.llm.encoders import open_encoder
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_fills, remaining = [], Counter(lengths)
    for length in sorted(lengths, reverse=True):
        if not bin_fills or bin_fills[0] + length > capacity:
            for _ in range(-(-remaining[length] // (capacity // length))):
                heapq.heappush(bin_fills, 0)
        heapq.heapreplace(bin_fills, bin_fills[0] + length)
        remaining[length] -= 1
    return sorted(bin_fills)


@pytest.mark.parametrize("seed", range(20))
def test_shortest_pack_first_matches_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64])
    lengths = [
        rng.choice([1, capacity, rng.randint(1, capacity), capacity // 3 + 1])
        for _ in range(400)
    ]
    bin_fills, rank = defaultdict(int), 0
    for placement in packing.shortest_pack_first(Counter(lengths), capacity):
        assert placement.first_rank == rank
        rank += placement.count
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.count
        ):
            assert bin_fills[sequence_id] == placement.offset
            bin_fills[sequence_id] += placement.length
    assert sorted(bin_fills) == list(range(len(bin_fills)))
    assert sorted(bin_fills.values()) == reference_bin_fills(lengths, capacity)


def test_plan_size_is_independent_of_corpus_size():
    plan = list(packing.shortest_pack_first({100: 10**12}, 4096))
    assert len(plan) == 40 and {placement.count for placement in plan} == {10**12 // 40}


@pytest.mark.usefixtures("no_broadcast")
def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(14)
    capacity = 100
    pad_id = 70_000
    rows = (
        [(doc_id, generate_text(rng, rng.randrange(90))) for doc_id in range(150)]
        + make_edge_case_rows()
        + [(5, "a " * 99)] * 200
    )
    corpus = with_conflicting_columns(documents(spark, rows))
    encode = load_reference_tokenizer(queries.TOKENIZER_FILE)
    chunks = packing.chunk_documents(
        corpus, open_encoder(queries.TOKENIZER_FILE), capacity=capacity, end_id=2
    )
    assert get_physical_plan(chunks).count("ArrowEvalPython") == 1
    packed = packing.pack_chunks(chunks, capacity=capacity)
    sequences = {}
    for row in packing.assemble_sequences(
        packed, capacity=capacity, pad_id=pad_id
    ).collect():
        ids, n_tokens = np.frombuffer(row.ids, "<u4").tolist(), sum(row.piece_lengths)
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [pad_id] * (capacity - n_tokens)
        )
        sequences[row.sequence_id] = ids

    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ]
    encoded = [(doc_id, [*encode(text or ""), 2]) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, start, len(ids), ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    assert_rows_equal(actual, expected)


def test_rejects_chunks_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(
            create_df(
                spark, "doc_id long, start long, length long", "1,0,9\n2,0,\n3,0,8"
            ),
            capacity=8,
        )


def test_sample_documents_are_packed_tightly_and_without_gaps(spark, samples):
    folder = str(samples / "sf0.01")
    encode = load_reference_tokenizer(queries.TOKENIZER_FILE)
    token_ids = {
        row.doc_id: [*encode(row.text), 2]
        for row in queries.read_table(spark, folder, "documents").collect()
    }
    bin_fills = defaultdict(int)
    for row in sorted(
        queries.packed_pieces(spark, folder).collect(), key=lambda row: row.offset
    ):
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.offset == bin_fills[row.sequence_id]
        bin_fills[row.sequence_id] += row.length
    assert max(bin_fills.values()) <= 4096
    assert (
        sum(bin_fills.values())
        == sum(map(len, token_ids.values()))
        >= 0.99 * 4096 * len(bin_fills)
    )
