"""Approximate nearest neighbours by cosine, with an adaptive dimension scan of each probed list (Gao and Long, 2023).

After a random rotation, the squared distance over the first d of D dimensions is close to d / D of the total. After
each column block, a hypothesis test prunes candidates that are very unlikely to beat the query's current k-th best.
Later blocks are read only for the remaining candidates, and only those that pass every test get an exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.llm.batches import as_numpy, positions_in_runs, run_start_mask
from subtide.llm.vector_index import (
    Shard,
    VectorIndex,
    as_matrix,
    row_chunks,
    sample_by_hash,
    normalize_rows,
    get_valid_vectors,
)
from subtide.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double, list long"
# A shard is shuffled once per query group (`party`), so groups are large. Scanning in batches bounds task memory.
_QUERIES_PER_PARTY = 4096
_QUERIES_PER_SCAN = 256
# Rotated vectors are single precision, so candidates within this tolerance of a bound are kept for exact scoring.
_ROUNDING_TOLERANCE = 1e-4
# One in this many of a query's lists is scanned first, to establish a pruning bound for the remaining lists.
_LEADING_FRACTION = 8


def _paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    chunks = row_chunks(len(left_rows), left.shape[1])
    return np.concatenate(
        [
            (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return (matrix * matrix).sum(axis=1)


def adaptive_scan(
    column_blocks: list[np.ndarray],
    queries: np.ndarray,
    bounds: np.ndarray,
    keep: int,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) index pairs that may be among a query's `keep` nearest and within its squared `bounds`.

    A pair is pruned after d dimensions if its partial distance, extrapolated to all dimensions, exceeds the bound by a
    factor of 1 + `confidence` / sqrt(d). The probability of pruning a true neighbour decays like exp(-confidence^2).
    """
    block_ends = np.cumsum([block.shape[1] for block in column_blocks])
    (first_queries, first_block), *remaining_blocks = zip(
        np.hsplit(queries, block_ends[:-1]), column_blocks, strict=True
    )
    bound_factors = np.minimum(
        1, block_ends / block_ends[-1] * (1 + confidence / np.sqrt(block_ends)) ** 2
    )

    def compute_distances(
        query_block: np.ndarray,
        block: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        return (
            _squared_norms(query_block)[rows]
            + _squared_norms(block)[columns]
            - 2 * _paired_dots(query_block, rows, block, columns)
        )

    partial_dists = (
        _squared_norms(first_queries)[:, None]
        + _squared_norms(first_block)
        - 2 * first_queries @ first_block.T
    )
    if len(first_block) > keep:
        # Compute full distances for the best candidates from the first block; the largest is also an upper bound.
        rows, columns = (
            np.repeat(np.arange(len(queries)), keep),
            np.argpartition(partial_dists, keep)[:, :keep].ravel(),
        )
        full_dists = partial_dists[rows, columns] + sum(
            compute_distances(*blocks, rows, columns) for blocks in remaining_blocks
        )
        bounds = np.minimum(bounds, full_dists.reshape(-1, keep).max(axis=1))

    rows, columns = np.nonzero(
        partial_dists <= bound_factors[0] * bounds[:, None] + _ROUNDING_TOLERANCE
    )
    partial_dists = partial_dists[rows, columns]
    for blocks, bound_factor in zip(remaining_blocks, bound_factors[1:], strict=True):
        partial_dists = partial_dists + compute_distances(*blocks, rows, columns)
        within_bound = (
            partial_dists <= bound_factor * bounds[rows] + _ROUNDING_TOLERANCE
        )
        rows, columns, partial_dists = (
            rows[within_bound],
            columns[within_bound],
            partial_dists[within_bound],
        )
    return rows, columns


def _exact_matches(
    shard: Shard,
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` candidates by cosine similarity of the original vectors, excluding self-matches."""
    is_not_self = query_ids[rows] != shard.ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    norms = (
        np.sqrt(_squared_norms(queries))[rows]
        * np.sqrt(_squared_norms(shard.originals))[columns]
    )
    scores = _paired_dots(queries, rows, shard.originals, columns) / norms
    order = np.lexsort((shard.ids[columns], -scores, rows))
    top_k = order[positions_in_runs(run_start_mask(rows[order])) < k]
    matches = {
        "query_id": query_ids[rows[top_k]],
        "vec_id": shard.ids[columns[top_k]],
        "score": scores[top_k],
    }
    return pa.record_batch(matches | {"list": np.full(len(top_k), shard.list_number)})


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list"
    ).where(F.col("rank") <= k)


def _scan(
    index: VectorIndex, queries: DataFrame, list_ids: Column, k: int, confidence: float
) -> DataFrame:
    """Scan each query's `list_ids` for scores of at least its `floor`, one shard and one query group at a time."""
    quantizer = index.quantizer

    def search_shard(shard_table: pa.Table, query_group: pa.Table) -> pa.Table:
        query_ids = as_numpy(query_group["vec_id"])
        originals = as_matrix(query_group["vector"], quantizer.dimensions)
        rotated = quantizer.rotate(originals)
        bounds = 2 - 2 * as_numpy(query_group["floor"])
        matches = []
        for shard in Shard.read(shard_table.to_batches()):
            for batch in (
                slice(start, start + _QUERIES_PER_SCAN)
                for start in range(0, len(query_group), _QUERIES_PER_SCAN)
            ):
                pairs = adaptive_scan(
                    shard.column_blocks,
                    rotated[batch],
                    bounds[batch],
                    k + 1,
                    confidence,
                )
                matches.append(
                    _exact_matches(shard, query_ids[batch], originals[batch], *pairs, k)
                )
        types = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "list": pa.int64(),
        }
        return pa.Table.from_batches(matches, pa.schema(types))

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    query_probes = queries.select(
        "vec_id", "vector", "floor", F.explode(list_ids).alias("list")
    )
    group_counts = query_probes.groupBy("list").agg(
        F.ceil(F.count("*") / _QUERIES_PER_PARTY).alias("n_parties")
    )
    # Safe to broadcast: one row per list, and the number of lists is capped by the bounded sample size.
    list_stats = F.broadcast(
        materialize(group_counts.join(F.broadcast(index.lists), "list"))
    )
    query_groups = query_probes.join(list_stats, "list").withColumn(
        "party", F.pmod(F.xxhash64("vec_id"), "n_parties")
    )
    query_groups = query_groups.withColumn("shard", explode_range("n_shards"))
    shards = index.shards.join(list_stats, "list").select(
        *index.shards.columns, explode_range("n_parties").alias("party")
    )
    keys = ("list", "shard", "party")
    cogrouped = shards.groupBy(*keys).cogroup(
        query_groups.select(*keys, "vec_id", "vector", "floor").groupBy(*keys)
    )
    return cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)


def exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours, with their `list`, of a few queries (`vec_id`, `vector`) by brute-force search."""
    query_ids = as_numpy(queries["vec_id"])
    originals = as_matrix(queries["vector"], index.quantizer.dimensions)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in Shard.read(batches):
            cosines = normalize_rows(originals) @ normalize_rows(shard.originals).T
            cutoffs = np.sort(cosines)[:, -min(k + 1, len(shard.ids)), None]
            yield _exact_matches(
                shard,
                query_ids,
                originals,
                *np.nonzero(cosines >= cutoffs - _ROUNDING_TOLERANCE),
                k,
            )

    return _top_k_matches(index.shards.mapInArrow(search_shards, _MATCH_SCHEMA), k)


def estimate_probes_for_recall(
    index: VectorIndex,
    k: int,
    recall: float = 0.98,
    *,
    n_queries: int = 256,
    seed: int = 1,
) -> int:
    """Estimate how many lists to probe to reach the target `recall` at `k`, sampling `n_queries` indexed vectors."""
    quantizer = index.quantizer
    sample = sample_by_hash(index.vectors, n_queries, seed).toArrow().sort_by("vec_id")
    ground_truth = exact_neighbours(index, sample, k).toArrow()
    if not len(ground_truth):
        return 1
    rotated = quantizer.rotate(as_matrix(sample["vector"], quantizer.dimensions))
    list_ranks = np.argsort(quantizer.nearest_lists(rotated, len(quantizer.centroids)))
    required_ranks = list_ranks[
        np.searchsorted(as_numpy(sample["vec_id"]), as_numpy(ground_truth["query_id"])),
        as_numpy(ground_truth["list"]),
    ]
    return int(np.quantile(required_ranks, recall, method="higher")) + 1


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int | None = None,
    confidence: float = 2.1,
) -> DataFrame:
    """Find the approximate `k` nearest indexed vectors for each query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine of the original vectors.
    Ties are broken by ascending id. `probes` defaults to `estimate_probes_for_recall` and is increased until any set of
    that many lists holds `k` candidates, so a query returns fewer than `k` rows only if the index is too small.

    Queries are validated like indexed rows (see `get_valid_vectors`), and those with mismatched dimensions are dropped.
    An empty index or query set gives an empty result. Other columns are ignored.
    """
    list_sizes = np.zeros(len(index.quantizer.centroids))
    for row in index.lists.collect():
        list_sizes[row["list"]] = row["size"]
    probes = max(
        probes or estimate_probes_for_recall(index, k),
        int(np.searchsorted(np.cumsum(np.sort(list_sizes)), k + 1)) + 1,
    )
    initial_probes = math.ceil(probes / _LEADING_FRACTION)

    valid_queries = get_valid_vectors(queries).where(
        F.size("vector") == index.quantizer.dimensions
    )
    routed = materialize(
        valid_queries.withColumn("lists", index.quantizer.lists_of("vector", probes))
    )
    unbounded = routed.withColumn("floor", F.lit(-math.inf))
    first_pass = materialize(
        _top_k_matches(
            _scan(index, unbounded, F.slice("lists", 1, initial_probes), k, confidence),
            k,
        )
    )
    cutoffs = (
        first_pass.where(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded = routed.join(cutoffs, "vec_id", "left").fillna(-math.inf, ["floor"])
    second_pass = _scan(
        index, bounded, F.slice("lists", initial_probes + 1, probes), k, confidence
    )
    return _top_k_matches(first_pass.drop("rank").unionByName(second_pass), k).drop(
        "list"
    )


def measure_recall(
    index: VectorIndex,
    matches: DataFrame,
    k: int,
    *,
    n_queries: int = 1024,
    seed: int = 2,
) -> float:
    """Measure the recall at `k` of `matches` from a search for indexed vectors, using at most `n_queries` of them."""
    queries = index.vectors.join(
        matches.select(F.col("query_id").alias("vec_id")), "vec_id", "left_semi"
    )
    ground_truth = exact_neighbours(
        index, sample_by_hash(queries, n_queries, seed).toArrow(), k
    )
    hits = ground_truth.join(
        matches.select("query_id", "vec_id", F.lit(1.0).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]
