"""A tree of the frequent contexts in a corpus, where each child extends its parent with one preceding word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import as_numpy, find_key_indices
from subtide.llm.token_blocks import BOUNDARY, TokenBlock
from subtide.llm.words import extend_hashes

ROOT = 0

# Leave-one-out evaluation requires at least two tokens per context.
MIN_COUNT = 2


@dataclass(frozen=True)
class ContextTree:
    """Context nodes sorted by `keys`, the hashes of their words. `totals` counts the training tokens following each."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @property
    def height(self) -> int:
        return int(self.depths.max())

    def ancestors_at(self, depth: int) -> np.ndarray:
        """Return each node's longest suffix of at most `depth` words."""
        return self.nearest(self.depths <= depth)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's longest suffix selected by `mask`, falling back to the root."""
        nodes = np.arange(len(self))
        for _ in range(self.height):
            nodes = np.where(mask[nodes], nodes, self.parents[nodes])
        return nodes

    def subtree_sums(self, amounts: np.ndarray) -> np.ndarray:
        sums = amounts.astype(float)
        for depth in range(self.height, 0, -1):
            sums += np.bincount(self.parents, sums * (self.depths == depth), len(self))
        return sums

    def only(self, mask: np.ndarray) -> ContextTree:
        """Return the tree pruned to the nodes selected by `mask`, which must also select their parents."""
        parents = (np.cumsum(mask) - 1)[self.parents[mask]]
        return ContextTree(
            self.keys[mask], parents, self.depths[mask], self.totals[mask]
        )

    def node_of_word(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's one-word context node, or -1. A word has a node if and only if it is frequent."""
        return find_key_indices(
            self.keys, extend_hashes(np.zeros_like(symbols), symbols)
        )

    def longest_suffixes(self, block: TokenBlock) -> np.ndarray:
        """Return the deepest node that matches each token's preceding context."""
        nodes = np.full(len(block.codes), ROOT, np.int32)
        positions = np.arange(len(block.codes))
        for depth in range(1, self.height + 1):
            prev_symbols = block.symbols[
                block.codes.take(positions - depth, mode="wrap")
            ]
            children = find_key_indices(
                self.keys, extend_hashes(self.keys[nodes[positions]], prev_symbols)
            )
            positions = positions[children >= 0]
            nodes[positions] = children[children >= 0]
        return nodes


def sum_by_node(amounts: DataFrame, n_nodes: int) -> np.ndarray:
    """Sum `amount` by `node` in Spark and collect the totals into an array indexed by node."""
    sums = amounts.groupBy("node").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(as_numpy(sums["node"]), as_numpy(sums["amount"]), n_nodes)


def make_node_amounts_batch(
    nodes: np.ndarray, amounts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pre-aggregate a task's amounts by node into a batch for `sum_by_node`."""
    sums = np.bincount(nodes, amounts).astype(float)
    return pa.record_batch({"node": np.flatnonzero(sums), "amount": sums[sums != 0]})


def _find_local_frequent_contexts(
    block: TokenBlock, max_depth: int, min_support: float
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(len(block.codes))
    parents = np.zeros(len(block.codes), np.uint64)
    for depth in range(1, max_depth + 1):
        prev_codes = block.codes[positions - depth]
        keys = extend_hashes(parents, block.symbols[prev_codes])
        context_ids = as_numpy(pa.array(keys).dictionary_encode().indices)
        counts = np.bincount(context_ids)
        is_frequent = counts >= min_support * len(block.codes)
        example_indices = np.empty(len(counts), np.int64)
        example_indices[context_ids] = np.arange(len(context_ids))
        frequent_hashes = {
            "key": keys[example_indices[is_frequent]],
            "parent": parents[example_indices[is_frequent]],
        }
        columns = {
            name: hashes.view(np.int64) for name, hashes in frequent_hashes.items()
        }
        yield pa.record_batch(
            columns
            | {"depth": np.full(is_frequent.sum(), depth), "n": counts[is_frequent]}
        )
        can_extend = is_frequent[context_ids] & (prev_codes != BOUNDARY)
        positions = positions[can_extend]
        parents = keys[can_extend]


def find_frequent_contexts(
    blocks: DataFrame, train_tokens: int, max_depth: int, min_support: float
) -> ContextTree:
    """Find the exact set of frequent contexts of up to `max_depth` words.

    A context is frequent if it precedes at least a `min_support` fraction of the training tokens, and at least two.
    There are at most `max_depth` / `min_support`, regardless of corpus size. Each block emits only candidates that
    reach half that support locally. The omitted counts total less than half the global threshold, so no frequent
    context is missed, and a second pass counts the candidates exactly. Contexts never cross document boundaries.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block in TokenBlock.read(batches):
            yield from _find_local_frequent_contexts(
                block.training_part(), max_depth, min_support / 2
            )

    local_counts = blocks.mapInArrow(
        generate_candidates, "key long, parent long, depth long, n long"
    )
    merged_counts = local_counts.groupBy("key", "parent", "depth").agg(
        F.sum("n").alias("n")
    )
    candidates = merged_counts.where(
        F.col("n") >= min_support / 2 * train_tokens
    ).toArrow()
    keys, parents, depths = (
        np.append(0, as_numpy(candidates[name])) for name in ("key", "parent", "depth")
    )
    order = np.argsort(keys.view(np.uint64))
    keys = keys.view(np.uint64)[order]
    parents = parents.view(np.uint64)[order]
    tree = ContextTree(
        keys, find_key_indices(keys, parents), depths[order], np.zeros(len(keys))
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            make_node_amounts_batch(tree.longest_suffixes(block.training_part()))
            for _, block in TokenBlock.read(batches)
        )

    totals = tree.subtree_sums(
        sum_by_node(
            blocks.mapInArrow(count_candidates, "node long, amount double"), len(tree)
        )
    )
    return replace(tree, totals=totals).only(
        (tree.depths == 0) | (totals >= max(MIN_COUNT, min_support * train_tokens))
    )
