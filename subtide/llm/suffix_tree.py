"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), trained on a corpus and used to score it.

Every repeated context is tested, and retained if its next-word distribution diverges from its parent's. Each token is
predicted from the longest retained suffix of its history. The root is a unigram model with add-one smoothing; every
other node is interpolated with its parent using absolute discounting.

The tree grows with the corpus, so it is never collected on one machine. The *trunk* holds the contexts with too many
tokens for a single task. Its few nodes are sent to every task, while their next-word counts stay in a sharded table in
which each token block looks up its distinct (node, word) pairs. Every other context belongs to a *branch*, a complete
subtree attached to the trunk. Tokens are shuffled to their branch's shard, where all contexts of that branch are
counted, tested and applied.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_list_array,
    as_numpy,
    as_single_row,
    find_key_indices,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_start_mask,
)
from subtide.llm.contexts import (
    MIN_COUNT,
    ROOT,
    ContextTree,
    find_frequent_contexts,
    make_node_amounts_batch,
    sum_by_node,
)
from subtide.llm.packed_columns import pack, unpack
from subtide.llm.token_blocks import TokenBlock, store_blocks, count_block_tokens
from subtide.llm.words import hash_to_bucket, extend_hashes
from subtide.sources.scratch import materialize, staged

_COUNT_SCHEMA = "shard long, nodes array<int>, symbols array<long>, counts array<long>"
_LOOKUP_REQUEST_SCHEMA = "shard long, nodes array<int>, symbols array<long>, block long"
_MESSAGE_SCHEMA = "shard long, block long, packed binary"
_COUNTED_BLOCK_SCHEMA = "block long, doc_ids array<long>, trains array<boolean>, lengths array<long>, of_token binary, pairs binary"
_BRANCH_SCHEMA = "shard long, block long, places array<int>, gains array<float>, stems array<int>, tested long, retained long"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Words are shuffled as small integer ids. Out-of-vocabulary words have identical counts, so they share one id.
_NO_WORD, _UNKNOWN_WORD, _FIRST_WORD = range(3)

# A context belongs to the trunk if its training tokens would fill this fraction of a shard.
_TRUNK_FILL = 0.25

# Large numbers of shards are processed in a few sequential waves to limit peak shuffle disk usage.
_MAX_WAVES = 4
_SHARDS_PER_WAVE = 32

# Each task splits its branches into this many buckets to keep the working arrays small.
_PORTIONS = 16

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    values = as_numpy(pc.list_flatten(table[name]))
    return values.view(np.uint64) if name == "symbols" else values


class _Shard:
    """One shard of next-word counts, sorted by word and node."""

    def __init__(self, table: pa.Table | pa.RecordBatch, n_nodes: int):
        self.nodes, self.symbols, self.counts = (
            _flatten_column(table, name) for name in ("nodes", "symbols", "counts")
        )
        self._words, word_idx = np.unique(self.symbols, return_inverse=True)
        self._n_nodes, self._pairs = n_nodes, word_idx * n_nodes + self.nodes

    def counter(self, symbols: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that takes one node per symbol and looks up the count of each (node, symbol) pair."""
        key_offsets = find_key_indices(self._words, symbols) * self._n_nodes
        counts = np.append(self.counts, 0)
        return lambda nodes: counts[find_key_indices(self._pairs, key_offsets + nodes)]

    def along(
        self, tree: ContextTree, states: np.ndarray, symbols: np.ndarray
    ) -> list[np.ndarray]:
        """Return each word's count after its state's suffix at every depth from 0, or 0 if there is no such suffix."""
        get_counts = self.counter(symbols)
        word_nodes = tree.node_of_word(symbols)
        counts = [
            np.where(word_nodes >= 0, tree.totals[word_nodes], get_counts(ROOT)).astype(
                np.int64
            )
        ]
        for depth in range(1, tree.height + 1):
            counts.append(
                get_counts(tree.ancestors_at(depth)[states])
                * (tree.depths[states] >= depth)
            )
        return counts

    def ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Return each word's rank within the shard by descending root count, or -1 if the word is missing."""
        order = np.argsort(-self.counter(self._words)(ROOT), stable=True)
        return np.append(np.argsort(order), -1)[find_key_indices(self._words, symbols)]


@dataclass(frozen=True)
class _NodeWordPairs:
    """A block's distinct (node, word) pairs, sorted by shard. `of_token` maps each token to its pair's index."""

    shards: np.ndarray
    nodes: np.ndarray
    symbols: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(
        cls, block: TokenBlock, states: np.ndarray, tree: ContextTree, n_shards: int
    ) -> _NodeWordPairs:
        pairs, token_to_pair = np.unique(
            block.codes.astype(np.int64) * len(tree) + states, return_inverse=True
        )
        codes, nodes = np.divmod(pairs, len(tree))
        is_frequent = (tree.node_of_word(block.symbols) >= 0)[codes]
        partition_nodes = np.where(is_frequent, tree.ancestors_at(1)[nodes], ROOT)
        shards = (
            hash_to_bucket(
                extend_hashes(tree.keys[partition_nodes], block.symbols[codes]), 48
            )
            % n_shards
        )
        order = np.argsort(shards, kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        return cls(
            shards[order],
            nodes[order].astype(np.int32),
            block.symbols[codes[order]],
            inverse[token_to_pair],
        )

    def by_shard(self, **extra_columns: np.ndarray) -> dict[str, pa.Array]:
        shards, sizes = np.unique(self.shards, return_counts=True)
        columns = {
            "nodes": self.nodes,
            "symbols": self.symbols.view(np.int64),
        } | extra_columns
        return {"shard": pa.array(shards)} | {
            name: as_list_array(sizes, values) for name, values in columns.items()
        }


@dataclass(frozen=True)
class _Smoothing:
    """Absolute discounting. `variety` is the number of distinct next words for each node of `tree`, the trunk."""

    tree: ContextTree
    variety: np.ndarray
    discount: float

    def unigram(
        self, word_counts: np.ndarray, left_out: np.ndarray | int = 0
    ) -> np.ndarray:
        return (word_counts - left_out + 1) / (
            self.tree.totals[ROOT] - left_out + self.variety[ROOT] + 1
        )

    def interpolate(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        n_distinct: np.ndarray,
        parent_probs: np.ndarray,
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Interpolate each word's probability with the parent context's. Pass `left_out` = 1 for leave-one-out."""
        counts = counts - left_out
        backoff_mass = self.discount * (n_distinct - left_out * (counts == 0))
        return (np.maximum(counts - self.discount, 0) + backoff_mass * parent_probs) / (
            totals - left_out
        )

    def predict(
        self,
        states: np.ndarray,
        counts: list[np.ndarray],
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return each word's probability given its trunk state, using the counts from `_Shard.along`."""
        tree = self.tree
        probs = self.unigram(counts[0], left_out)
        depths = tree.depths[states]
        left_out = np.broadcast_to(left_out, states.shape)
        for depth in range(1, tree.height + 1):
            idx = np.flatnonzero(depths >= depth)
            nodes = tree.ancestors_at(depth)[states[idx]]
            context_stats = counts[depth][idx], tree.totals[nodes], self.variety[nodes]
            probs[idx] = self.interpolate(*context_stats, probs[idx], left_out[idx])
        return probs


@dataclass(frozen=True)
class _CountedBlock:
    """A block whose tokens index into (trunk node, word id) pairs, along with the counts from `_Shard.along`."""

    number: int
    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    of_token: np.ndarray
    nodes: np.ndarray
    words: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_CountedBlock]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            trains, lengths = (
                as_numpy(row[name].values) for name in ("trains", "lengths")
            )
            [token_to_pair], [nodes, words, *counts] = (
                unpack([row[name].as_py()])[0] for name in ("of_token", "pairs")
            )
            yield cls(
                row["block"].as_py(),
                row["doc_ids"].values,
                trains,
                lengths,
                token_to_pair,
                nodes,
                words,
                counts,
            )


@dataclass(frozen=True)
class FittedCorpus:
    """A corpus together with the fitted tree's statistics for its tokens.

    `retained` masks the trunk nodes that can be used as states: those that diverge, and the suffixes of any context
    that does. `n_tested` and `n_retained` count contexts across the whole tree, excluding the root.
    """

    smoothing: _Smoothing
    retained: np.ndarray
    counted: DataFrame
    branches: DataFrame
    n_tested: int
    n_retained: int


def _count_next_words(blocks: DataFrame, tree: ContextTree, n_shards: int) -> DataFrame:
    """Return sharded next-word counts, omitting frequent words' root counts (stored as depth-1 totals in the tree)."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for train_block in (
            block.training_part() for _, block in TokenBlock.read(batches)
        ):
            pairs = _NodeWordPairs.of(
                train_block, tree.longest_suffixes(train_block), tree, n_shards
            )
            yield pa.record_batch(pairs.by_shard(counts=np.bincount(pairs.of_token)))

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        words, word_idx = np.unique(
            _flatten_column(partial_counts, "symbols"), return_inverse=True
        )
        nodes = _flatten_column(partial_counts, "nodes")
        counts = _flatten_column(partial_counts, "counts")
        masks = [
            (tree.node_of_word(words) < 0)[word_idx],
            *(tree.depths[nodes] > depth for depth in range(tree.height)),
        ]
        keys = [
            word_idx[mask] * len(tree) + tree.ancestors_at(depth)[nodes[mask]]
            for depth, mask in enumerate(masks)
        ]
        pairs, pair_idx = np.unique(np.concatenate(keys), return_inverse=True)
        columns = as_single_row(
            nodes=(pairs % len(tree)).astype(np.int32),
            symbols=words[pairs // len(tree)].view(np.int64),
            counts=np.bincount(
                pair_idx, np.concatenate([counts[mask] for mask in masks])
            ).astype(np.int64),
        )
        return pa.table({"shard": partial_counts["shard"][:1]} | columns)

    return (
        blocks.mapInArrow(count_pairs, _COUNT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _COUNT_SCHEMA)
    )


def _sum_over_shards(
    shards: DataFrame, n_nodes: int, amount_fn: Callable[[_Shard], np.ndarray | None]
) -> np.ndarray:
    def compute_amounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            _Shard(batch.slice(row, 1), n_nodes)
            for batch in batches
            for row in range(len(batch))
        ):
            yield make_node_amounts_batch(shard.nodes, amount_fn(shard))

    return sum_by_node(
        shards.mapInArrow(compute_amounts, "node long, amount double"), n_nodes
    )


def _look_up_counts(
    blocks: DataFrame, shards: DataFrame, tree: ContextTree, n_shards: int
) -> DataFrame:
    """Join each block with its trunk counts, returning rows that `_CountedBlock` can read."""

    def get_pairs(block: TokenBlock) -> _NodeWordPairs:
        return _NodeWordPairs.of(block, tree.longest_suffixes(block), tree, n_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in TokenBlock.read(batches):
            requests = get_pairs(block).by_shard()
            yield pa.record_batch(
                requests | {"block": np.full(len(requests["shard"]), block_id)}
            )

    def look_up(
        key: tuple[pa.Scalar], requests: pa.Table, counts: pa.Table
    ) -> pa.Table:
        shard = _Shard(counts, len(tree))
        states = _flatten_column(requests, "nodes")
        symbols = _flatten_column(requests, "symbols")
        word_nodes = tree.node_of_word(symbols)
        ranks = shard.ranks(symbols)
        words = _FIRST_WORD + np.where(
            word_nodes >= 0, word_nodes, len(tree) + ranks * n_shards + key[0].as_py()
        )
        words[(word_nodes < 0) & (ranks < 0)] = _UNKNOWN_WORD
        packed = pack(
            [words, *shard.along(tree, states, symbols)],
            as_numpy(pc.list_value_length(requests["nodes"])),
        )
        return pa.table(
            {"shard": requests["shard"], "block": requests["block"], "packed": packed}
        )

    def attach_counts(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        [(block_id, block)] = TokenBlock.read(block_table.to_batches())
        pairs, (response_columns, _) = get_pairs(block), unpack(
            responses.sort_by("shard")["packed"].to_pylist()
        )
        columns = as_single_row(
            doc_ids=block.doc_ids, trains=block.trains, lengths=block.lengths
        )
        packed = {
            "of_token": pack([pairs.of_token]),
            "pairs": pack([pairs.nodes, *response_columns]),
        }
        return pa.table({"block": [block_id]} | columns | packed)

    requests = blocks.mapInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA).groupBy(
        "shard"
    )
    with staged(
        requests.cogroup(shards.groupBy("shard")).applyInArrow(look_up, _MESSAGE_SCHEMA)
    ) as responses:
        by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return materialize(by_block.applyInArrow(attach_counts, _COUNTED_BLOCK_SCHEMA))


def _factorize_pairs(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context of each distinct (context, word) pair, and the pair index of each input element."""
    radix = int(words.max(initial=0)) + 1
    pairs, pair_idx = np.unique(contexts * radix + words, return_inverse=True)
    return pairs // radix, pair_idx


def _grow_branches(
    columns: list[np.ndarray],
    smoothing: _Smoothing,
    max_depth: int,
    min_divergence: float,
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Count, test and apply the contexts of a set of branches, given all of their tokens.

    Returns each token's log10 gain over its trunk node, whether it is covered by a retained context, and the numbers
    of tested and retained contexts.
    """
    trains, nodes, words, *rest = columns
    history = rest[:max_depth]
    trunk_counts = rest[max_depth:]
    probs, leave_one_out_probs = (
        smoothing.predict(nodes, trunk_counts, left_out) for left_out in (0, trains)
    )
    states = nodes.astype(np.int64)
    is_active = np.ones(len(nodes), bool)
    levels = []
    n_tested = n_retained = 0
    for prev_words in history:
        idx = np.flatnonzero(is_active & (prev_words != _NO_WORD))
        _, contexts = _factorize_pairs(states[idx], prev_words[idx])
        totals = np.bincount(contexts, trains[idx])
        is_tested = totals >= MIN_COUNT
        states[idx], is_active[idx] = (
            len(smoothing.tree) + contexts,
            is_tested[contexts],
        )
        idx, contexts = idx[is_active[idx]], contexts[is_active[idx]]
        pair_contexts, pair_idx = _factorize_pairs(contexts, words[idx])
        counts = np.bincount(pair_idx, trains[idx])
        context_stats = (
            counts[pair_idx],
            totals[contexts],
            np.bincount(pair_contexts, counts > 0)[contexts],
        )
        ratios = (
            smoothing.interpolate(*context_stats, leave_one_out_probs[idx], trains[idx])
            / leave_one_out_probs[idx]
        )
        leave_one_out_probs[idx] *= ratios
        diverges = (
            np.bincount(contexts, trains[idx] * np.log(ratios), len(totals))
            >= min_divergence * totals
        )
        ratios = smoothing.interpolate(*context_stats, probs[idx]) / probs[idx]
        probs[idx] *= ratios
        levels.append((idx, contexts, is_tested & diverges, ratios))
        n_tested += int(is_tested.sum())
    gains = np.zeros(len(nodes))
    is_covered = np.zeros(len(nodes), bool)
    for idx, contexts, retained, ratios in reversed(levels):
        retained[contexts[is_covered[idx]]] = True
        is_covered[idx] = retained[contexts]
        gains[idx] += is_covered[idx] * np.log10(ratios)
        n_retained += int(retained.sum())
    return gains, is_covered, n_tested, n_retained


def _fit_branches(
    counted: DataFrame,
    smoothing: _Smoothing,
    n_shards: int,
    max_depth: int,
    min_divergence: float,
) -> DataFrame:
    """Return `gains` for the document indices in `places`, per shard and block. A shard's first row has its summary."""
    tree = smoothing.tree
    n_waves = min(_MAX_WAVES, math.ceil(n_shards / _SHARDS_PER_WAVE))

    def partition_block(block: _CountedBlock, wave: int) -> pa.RecordBatch:
        nodes = block.nodes[block.of_token]
        words = block.words[block.of_token]
        doc_idx = lengths_to_run_ids(block.lengths)
        positions = np.arange(len(words))
        depths = tree.depths[nodes]
        # A context extends no further back than the boundary token preceding its document.
        depth_limits = np.minimum(
            positions - lengths_to_offsets(block.lengths)[doc_idx] + 1, max_depth
        )
        branch_words = words.take(positions - depths - 1, mode="wrap").astype(np.uint64)
        shards = (
            hash_to_bucket(extend_hashes(tree.keys[nodes], branch_words), 32) % n_shards
        )
        idx = np.flatnonzero((depths < depth_limits) & (shards % n_waves == wave))
        idx = idx[np.argsort(shards[idx], stable=True)]
        history = [
            np.where(
                (depths[idx] < depth) & (depth <= depth_limits[idx]),
                words.take(idx - depth, mode="wrap"),
                _NO_WORD,
            )
            for depth in range(1, max_depth + 1)
        ]
        counts = [depth_counts[block.of_token[idx]] for depth_counts in block.counts]
        shard_ids, sizes = np.unique(shards[idx], return_counts=True)
        packed = pack(
            [
                doc_idx[idx],
                block.trains[doc_idx[idx]],
                nodes[idx],
                words[idx],
                *history,
                *counts,
            ],
            sizes,
        )
        return pa.record_batch(
            {
                "shard": shard_ids,
                "block": np.full(len(shard_ids), block.number),
                "packed": packed,
            }
        )

    def partition_blocks(
        batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        return (partition_block(block, wave) for block in _CountedBlock.read(batches))

    def fit_shard(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        (doc_idx, *columns), sizes = unpack(messages["packed"].to_pylist())
        nodes = columns[1]
        history = columns[3 : 3 + max_depth]
        branch_words = reduce(
            lambda acc, prev_words: np.where(acc != _NO_WORD, acc, prev_words), history
        )
        buckets = (nodes + branch_words) % _PORTIONS
        n_tested = 0
        n_retained = 0
        gains, is_covered = np.zeros(len(nodes)), np.zeros(len(nodes), bool)
        for idx in (
            np.flatnonzero(buckets == bucket)
            for bucket in np.flatnonzero(np.bincount(buckets))
        ):
            tokens = [column[idx] for column in columns]
            gains[idx], is_covered[idx], tested, retained = _grow_branches(
                tokens, smoothing, max_depth, min_divergence
            )
            n_tested = n_tested + tested
            n_retained = n_retained + retained
        branch_parents = np.unique(nodes[is_covered])
        rows, doc_idx, gains = (
            values[gains != 0] for values in (lengths_to_run_ids(sizes), doc_idx, gains)
        )
        starts = np.flatnonzero(run_start_mask(rows, doc_idx))
        is_first = np.arange(len(sizes)) == 0
        lengths = np.bincount(rows[starts], minlength=len(sizes))
        return pa.table(
            {
                "shard": messages["shard"],
                "block": messages["block"],
                "places": as_list_array(lengths, doc_idx[starts].astype(np.int32)),
                "gains": as_list_array(
                    lengths, np.add.reduceat(gains, starts).astype(np.float32)
                ),
                "stems": as_list_array(
                    is_first * len(branch_parents), branch_parents.astype(np.int32)
                ),
                "tested": is_first * n_tested,
                "retained": is_first * n_retained,
            }
        )

    waves = (
        counted.mapInArrow(
            partial(partition_blocks, wave=wave), _MESSAGE_SCHEMA
        ).groupBy("shard")
        for wave in range(n_waves)
    )
    wave_results = [
        materialize(tokens.applyInArrow(fit_shard, _BRANCH_SCHEMA)) for tokens in waves
    ]
    return reduce(DataFrame.union, wave_results)


def fit_suffix_tree(
    blocks: DataFrame,
    *,
    max_depth: int = 3,
    min_divergence: float = 0.02,
    discount: float = 0.8,
    tokens_per_shard: int = 2**20,
) -> FittedCorpus:
    """Fit the tree on the training documents from `store_blocks` and apply it to all documents.

    A context passes if the Kullback-Leibler divergence of its next-word distribution from its parent's is at least
    `min_divergence` nats. The estimate is leave-one-out, since the plug-in estimate would pass any rare context. All
    contexts of up to `max_depth` words are tested, except those seen once, which have no leave-one-out data.

    `tokens_per_shard` only controls partitioning and does not affect which contexts are tested or retained.
    """
    total_tokens, train_tokens = count_block_tokens(blocks)
    n_shards = total_tokens // tokens_per_shard + 1
    trunk_share = _TRUNK_FILL * tokens_per_shard / max(1, train_tokens)
    tree = find_frequent_contexts(blocks, train_tokens, max_depth, trunk_share)

    def compute_log_ratios(shard: _Shard) -> np.ndarray:
        counts = shard.along(tree, shard.nodes, shard.symbols)
        probs = smoothing.predict(shard.nodes, counts, left_out=1)
        return shard.counts * np.log(
            probs / smoothing.predict(tree.parents[shard.nodes], counts, left_out=1)
        )

    with _eager_shuffle_cleanup(blocks.sparkSession):
        with staged(_count_next_words(blocks, tree, n_shards)) as shards:
            n_distinct = _sum_over_shards(shards, len(tree), lambda shard: None)
            n_distinct[ROOT] += (tree.depths == 1).sum()
            smoothing = _Smoothing(tree, n_distinct, discount)
            diverges = (
                _sum_over_shards(shards, len(tree), compute_log_ratios)
                >= min_divergence * tree.totals
            )
            counted = _look_up_counts(blocks, shards, tree, n_shards)
        branches = _fit_branches(
            counted, smoothing, n_shards, max_depth, min_divergence
        )
    branch_parent_counts = sum_by_node(
        branches.select(F.explode("stems").alias("node"), F.lit(1.0).alias("amount")),
        len(tree),
    )
    retained = (tree.subtree_sums(diverges + branch_parent_counts) > 0) | (
        tree.depths == 0
    )
    n_tested, n_retained = (
        branches.agg(F.sum("tested"), F.sum("retained")).fillna(0).first()
    )
    return FittedCorpus(
        smoothing,
        retained,
        counted,
        branches,
        n_tested + len(tree) - 1,
        n_retained + int(retained.sum()) - 1,
    )


def score_blocks(corpus: FittedCorpus) -> DataFrame:
    """Score every document in the corpus; see `score_documents` for the output columns."""
    smoothing = corpus.smoothing
    tree = corpus.smoothing.tree
    node_to_state = tree.nearest(corpus.retained)

    def score_with_trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _CountedBlock.read(batches):
            word_counts = block.counts[0]
            token_to_pair = block.of_token
            starts = lengths_to_offsets(block.lengths)[:-1]
            probs = smoothing.predict(node_to_state[block.nodes], block.counts)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "held_out": ~block.trains,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        (word_counts > 0)[token_to_pair], starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(starts), tree.totals[ROOT], np.int64),
                    "base_score": np.add.reduceat(
                        np.log10(smoothing.unigram(word_counts))[token_to_pair], starts
                    ),
                    "score": np.add.reduceat(np.log10(probs)[token_to_pair], starts),
                    "block": np.full(len(starts), block.number),
                    "place": np.arange(len(starts)),
                }
            )

    def add_branch_gains(scores: pa.Table, branches: pa.Table) -> pa.Table:
        scores = scores.sort_by("place")
        branches = branches.sort_by("shard")
        gains = np.bincount(
            _flatten_column(branches, "places"),
            _flatten_column(branches, "gains"),
            len(scores),
        )
        passthrough = scores.drop_columns(["score", "block", "place"])
        return passthrough.append_column(
            "score", pa.array(as_numpy(scores["score"]) + gains)
        )

    trunk_scores = corpus.counted.mapInArrow(
        score_with_trunk, f"{_SCORE_SCHEMA}, block long, place long"
    ).groupBy("block")
    branch_gains = corpus.branches.select("shard", "block", "places", "gains").groupBy(
        "block"
    )
    return trunk_scores.cogroup(branch_gains).applyInArrow(
        add_branch_gains, _SCORE_SCHEMA
    )


def score_documents(
    documents: DataFrame, trains: Column, **options: float
) -> DataFrame:
    """Fit a model on the rows where `trains` is true and score all rows. `options` are passed to `fit_suffix_tree`.

    Tokens are the ASCII-lowercased words of the full text, followed by an end token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under the unigram
    root) and `score` (log10 probability under the full tree).

    Rows with duplicate or null ids are scored and used for training like any other. A null or empty text consists of
    just the end token. With no training rows, every token has probability 1. Other columns are ignored.
    """
    return score_blocks(fit_suffix_tree(store_blocks(documents, trains), **options))
