"""Compressed binary encoding of non-negative integer columns, for tables with one entry per corpus token."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from subtide.llm.batches import lengths_to_offsets

_SIZE_BYTES = 8


def pack(columns: Sequence[np.ndarray], sizes: Sequence[int] | None = None) -> pa.Array:
    """Compress the columns into one binary block per row count in `sizes`, or a single block by default.

    Values are split into byte planes (bytes of equal significance are stored together) to improve compression.
    """
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    codec = pa.Codec("zstd")
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for column, (plane_start, plane_end) in zip(
        columns, pairwise(lengths_to_offsets(widths)), strict=True
    ):
        planes[plane_start:plane_end] = (
            column.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T[: plane_end - plane_start]
        )

    def compress_block(block: np.ndarray) -> bytes:
        header = block.shape[1].to_bytes(_SIZE_BYTES) + bytes([len(widths), *widths])
        return header + codec.compress(block.tobytes(), asbytes=True)

    offsets = lengths_to_offsets([planes.shape[1]] if sizes is None else sizes)
    return pa.array(
        [compress_block(planes[:, start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def unpack(blocks: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decompress one or more blocks from `pack`. Return the concatenated columns and each block's row count."""
    sizes = np.array([int.from_bytes(block[:_SIZE_BYTES]) for block in blocks])
    codec = pa.Codec("zstd")
    header_size = _SIZE_BYTES + 1 + blocks[0][_SIZE_BYTES]
    block_widths = [block[_SIZE_BYTES + 1 : header_size] for block in blocks]
    columns = [
        np.zeros((sizes.sum(), 4 if max(w) < 4 else 8), np.uint8)
        for w in zip(*block_widths, strict=True)
    ]
    for block, widths, (start, end) in zip(
        blocks, block_widths, pairwise(lengths_to_offsets(sizes)), strict=True
    ):
        planes = codec.decompress(block[header_size:], sum(widths) * (end - start))
        planes = iter(np.frombuffer(planes, np.uint8).reshape(sum(widths), end - start))
        for column, width in zip(columns, widths, strict=True):
            for byte_index in range(width):
                column[start:end, byte_index] = next(planes)
    return [column.view(f"<i{column.shape[1]}").ravel() for column in columns], sizes
