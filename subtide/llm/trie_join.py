"""Link 64-bit fingerprints within a small Hamming distance using a self-join on their binary trie.

The join traverses pairs of trie nodes and accumulates the Hamming distance between their prefixes. A pair is pruned,
along with all fingerprint pairs below it, as soon as it exceeds the maximum distance. Spark joins expand the upper
levels until both nodes are small, and a task then traverses the remaining levels of each pair locally.

Two matching fingerprints have at most half of their differing bits in one of their two halves. The upper half of the
trie therefore allows only half the maximum distance, and the join runs again with the halves swapped. No pair is
missed, and with a maximum distance of 3 a node at depth d is compared with 2 * (d + 1) others instead of about d^3 / 6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import as_numpy, run_start_mask
from subtide.llm.components import union_components
from subtide.operators.joins import lookup_join, union_by_name
from subtide.session import map_in_parallel, get_shuffle_partitions
from subtide.sources.scratch import materialize

BITS = 64
_HALF_BITS = BITS // 2

_MAX_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 2**15


class _TrieLevel(NamedTuple):
    """The nodes at one depth: each node's first fingerprint index, singleton flag, and child index for each bit."""

    first: np.ndarray
    is_single: np.ndarray
    children: np.ndarray


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _build_level(fingerprints: np.ndarray, depth: int) -> _TrieLevel:
    is_node_start = run_start_mask(fingerprints >> np.uint64(BITS - depth))
    node_starts = np.flatnonzero(is_node_start)
    children = np.full((2, len(node_starts)), -1, np.int32)
    if depth < BITS:
        prefixes = fingerprints >> np.uint64(BITS - depth - 1)
        child_starts = np.flatnonzero(run_start_mask(prefixes))
        children[
            prefixes[child_starts] & np.uint64(1),
            np.cumsum(is_node_start)[child_starts] - 1,
        ] = np.arange(len(child_starts))
    return _TrieLevel(
        node_starts, np.diff(node_starts, append=len(fingerprints)) == 1, children
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose Hamming distance is at most `max_distance`, and half that in the upper half.

    `fingerprints` must be sorted, distinct and unsigned. They belong to either one node at `depth`, which is paired
    with itself, or two. The traversal is depth-first over batches of pairs to bound memory usage.
    """
    levels = {depth: _build_level(fingerprints, depth)}
    distances = np.bitwise_count(
        (fingerprints[:1] ^ fingerprints[-1:]) >> np.uint64(BITS - depth)
    )
    stack = [
        (depth, np.array([0]), np.array([len(levels[depth].first) - 1]), distances)
    ]
    while stack:
        depth, left, right, distances = stack.pop()
        if depth not in levels:
            levels[depth] = _build_level(fingerprints, depth)
        node_starts, is_single, children = levels[depth]

        # Two singleton nodes cannot branch any further, so compare their remaining bits directly.
        is_terminal = is_single[left] & is_single[right]
        left_idx = node_starts[left[is_terminal]]
        right_idx = node_starts[right[is_terminal]]
        diff_bits = fingerprints[left_idx] ^ fingerprints[right_idx]
        is_match = (left_idx != right_idx) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        is_match &= np.bitwise_count(
            diff_bits >> np.uint64(_HALF_BITS)
        ) <= _max_distance_at_depth(_HALF_BITS, max_distance)
        yield left_idx[is_match], right_idx[is_match]

        left_children = children.take(left, axis=1)
        right_children = children.take(right, axis=1)
        may_differ = distances < _max_distance_at_depth(depth + 1, max_distance)
        branches = (
            (0, 0, True),
            (1, 1, True),
            (0, 1, may_differ),
            (1, 0, may_differ & (left != right)),
        )
        child_pairs = []
        for left_bit, right_bit, allowed in branches:
            idx = np.flatnonzero(
                ~is_terminal
                & allowed
                & (left_children[left_bit] >= 0)
                & (right_children[right_bit] >= 0)
            )
            child_pairs.append(
                (
                    left_children[left_bit][idx],
                    right_children[right_bit][idx],
                    distances[idx] + (left_bit ^ right_bit),
                )
            )
        left, right, distances = map(np.concatenate, zip(*child_pairs, strict=True))
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((depth + 1, left[batch], right[batch], distances[batch]))


def _path(depth: int) -> Column:
    return F.shiftrightunsigned("fingerprint", BITS - depth)


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, n_levels: int, max_distance: int
) -> DataFrame:
    """Expand `pairs` to their descendant `nodes`, `n_levels` deeper, and keep the pairs within `max_distance`."""
    for side in ("left", "right"):
        children = nodes.select(F.shiftrightunsigned("node", n_levels), "node", "size")
        pairs = pairs.join(children.toDF(side, f"{side}_child", f"{side}_size"), side)
    left = F.col("left_child")
    right = F.col("right_child")
    distance = F.col("spent") + F.bit_count(
        left.bitwiseXOR(right).bitwiseAND(2**n_levels - 1)
    )
    candidates = pairs.where((left <= right) & (distance <= max_distance))
    size = F.greatest("left_size", "right_size")
    return candidates.select(left, right, distance, size).toDF(
        "left", "right", "spent", "size"
    )


def _iter_small_node_pairs(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Yield candidate node pairs, with their fingerprints, at the first depth where both nodes fit in `node_size`."""
    root = F.col("id")
    pairs = fingerprints.sparkSession.range(1).select(
        root.alias("left"), root.alias("right"), F.lit(0).alias("spent")
    )
    depth, max_size = 0, max(1, fingerprints.count())
    while max_size:
        n_levels = min(
            max(1, math.ceil(math.log2(max_size / node_size))),
            _MAX_LEVELS_PER_JOIN,
            BITS - depth,
        )
        depth += n_levels
        assignments = fingerprints.select("fingerprint", _path(depth).alias("node"))
        nodes = materialize(assignments.groupBy("node").agg(F.count("*").alias("size")))
        candidates = materialize(
            _expand_node_pairs(
                pairs, nodes, n_levels, _max_distance_at_depth(depth, max_distance)
            )
        )
        is_small = F.col("size") <= node_size
        n_small, max_size = candidates.agg(
            F.count_if(is_small), F.max(F.when(~is_small, F.col("size")))
        ).first()
        pairs = candidates.where(~is_small).drop("size")
        if n_small or not max_size:
            small_pairs = candidates.where(is_small)
            small_nodes = small_pairs.select(
                F.explode(F.array("left", "right")).alias("node")
            ).distinct()
            members = (
                lookup_join(assignments, small_nodes, "node")
                .groupBy("node")
                .agg(F.collect_list("fingerprint"))
            )
            for side in ("left", "right"):
                small_pairs = small_pairs.join(
                    members.toDF(side, f"{side}_members"), side
                )
            yield small_pairs.select(
                F.lit(depth).alias("depth"),
                "left",
                "right",
                "left_members",
                "right_members",
            )


def _swap_halves(fingerprints: DataFrame) -> DataFrame:
    def swap_column_halves(name: str) -> Column:
        return (
            F.shiftleft(name, _HALF_BITS)
            .bitwiseOR(F.shiftrightunsigned(name, _HALF_BITS))
            .alias(name)
        )

    return fingerprints.select(*map(swap_column_halves, fingerprints.columns))


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int = 2**15
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` has one row per distinct `fingerprint`. A task holds two nodes of at most `node_size` fingerprints at
    a time, regardless of skew, and emits a spanning forest of its matches rather than every pair.
    """

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, *sides in zip(
                batch["depth"],
                batch["left_members"],
                batch["right_members"],
                strict=True,
            ):
                members = np.sort(
                    np.concatenate([as_numpy(side.values) for side in sides]).view(
                        np.uint64
                    )
                )
                members = members[run_start_mask(members)]
                roots = np.arange(len(members))
                for left, right in find_hamming_pairs(
                    members, depth.as_py(), max_distance
                ):
                    union_components(roots, left, right)
                is_non_root = roots != np.arange(len(members))
                signed = members.view(np.int64)
                yield pa.record_batch(
                    {"left": signed[roots[is_non_root]], "right": signed[is_non_root]}
                )

    def self_join(trie: DataFrame) -> DataFrame:
        pairs = union_by_name(_iter_small_node_pairs(trie, max_distance, node_size))
        # Use a fixed partition count, because AQE would size tasks by bytes rather than by compute cost.
        repartitioned = pairs.repartition(
            get_shuffle_partitions(trie.sparkSession), "depth", "left", "right"
        )
        return repartitioned.mapInArrow(build_spanning_forest, "left long, right long")

    tries = [fingerprints, _swap_halves(fingerprints)]
    edges, swapped_edges = map_in_parallel(fingerprints.sparkSession, self_join, tries)
    return edges.union(_swap_halves(swapped_edges))
