"""Dictionary-encoded token blocks, so a corpus is tokenized once and is cheap to read in each language model pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_numpy,
    as_single_row,
    lengths_to_offsets,
    sanitize_text,
    split_text_batches,
)
from subtide.llm.words import TokenizedTexts, hash_strings
from subtide.sources.scratch import materialize

# Code of the end-of-document token, which also marks the start of the next document.
BOUNDARY = 0

_BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>, symbols array<long>, codes binary"


@dataclass(frozen=True)
class TokenBlock:
    """Complete documents, concatenated. Each token code indexes `symbols`, the 64-bit hashes of the block's words."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, documents: pa.RecordBatch) -> TokenBlock:
        words = TokenizedTexts.of(pc.ascii_lower(documents["text"]))
        # Words are never empty, so the empty string is a safe sentinel for the boundary token.
        symbols = np.concatenate(
            [hash_strings(pa.array([""])), hash_strings(words.vocabulary)]
        )
        codes = np.insert(
            words.codes + 1, lengths_to_offsets(words.per_text())[1:], BOUNDARY
        )
        return cls(
            documents["doc_id"],
            as_numpy(documents["trains"]),
            words.per_text() + 1,
            symbols,
            codes,
        )

    def to_row(self) -> pa.RecordBatch:
        symbols = self.symbols.view(np.int64)
        columns = as_single_row(
            doc_ids=self.doc_ids,
            trains=self.trains,
            lengths=self.lengths,
            symbols=symbols,
        )
        # Split into byte planes: most codes are small, so their high bytes compress very well when contiguous.
        byte_planes = self.codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.record_batch(
            columns | {"codes": [pa.compress(byte_planes, "zstd", asbytes=True)]}
        )

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, TokenBlock]]:
        """Deserialize stored rows into (block id, block) pairs."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            trains, lengths, symbols = (
                as_numpy(row[name].values) for name in ("trains", "lengths", "symbols")
            )
            byte_planes = pa.decompress(
                row["codes"].as_buffer(), 4 * lengths.sum(), "zstd"
            )
            codes = (
                np.frombuffer(byte_planes, np.uint8)
                .reshape(4, -1)
                .T.copy()
                .view("<i4")
                .ravel()
            )
            yield row["block"].as_py(), cls(
                row["doc_ids"].values, trains, lengths, symbols.view(np.uint64), codes
            )

    def training_part(self) -> TokenBlock:
        mask = self.trains
        codes = self.codes[np.repeat(self.trains, self.lengths)]
        return TokenBlock(
            self.doc_ids.filter(mask),
            self.trains[mask],
            self.lengths[mask],
            self.symbols,
            codes,
        )


def store_blocks(
    documents: DataFrame, trains: Column, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Materialize one row per `block` of complete texts, each as ASCII-lowercased words plus a boundary token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            TokenBlock.of(batch).to_row()
            for batch in split_text_batches(batches, block_bytes)
        )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text(),
        trains.eqNullSafe(True).alias("trains"),
    )
    # Assign block ids at write time so they stay stable if later stages are recomputed.
    return materialize(
        texts.mapInArrow(encode, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def count_block_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the total token count and the training token count."""
    documents = blocks.select(F.inline(F.arrays_zip("trains", "lengths")))
    totals = documents.agg(
        F.sum("lengths"), F.sum(F.when(F.col("trains"), F.col("lengths")))
    ).first()
    return totals[0] or 0, totals[1] or 0
