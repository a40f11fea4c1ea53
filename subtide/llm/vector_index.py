"""An inverted file (IVF) index of randomly rotated unit vectors, stored in column blocks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import as_list_array, as_numpy
from subtide.sources.scratch import materialize

_SHARD_SCHEMA = "list long, shard long, ids array<long>, column_blocks array<binary>, originals binary"
_VALUES_PER_BATCH = 2**20
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 10


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return one row per vector, scaled by a power of two so squares cannot overflow. Cosines are unchanged."""
    matrix = as_numpy(pc.list_flatten(vectors)).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def row_chunks(n_rows: int, values_per_row: int) -> list[slice]:
    """Return one or more row slices, each small enough to process as a single batch."""
    chunk_size = max(1, _VALUES_PER_BATCH // values_per_row)
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(1, n_rows), chunk_size)
    ]


@dataclass(frozen=True)
class Quantizer:
    """A random rotation, which spreads distances evenly across dimensions, and the centroid of each inverted list."""

    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    def rotate(self, matrix: np.ndarray) -> np.ndarray:
        return (normalize_rows(matrix) @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, n_lists: int) -> np.ndarray:
        """Return the ids of the `n_lists` nearest inverted lists for each row, nearest first."""

        def rank_lists(similarities: np.ndarray) -> np.ndarray:
            if n_lists == 1:
                return similarities.argmax(axis=1, keepdims=True)
            return np.argsort(-similarities, stable=True)[:, :n_lists].copy()

        chunks = row_chunks(len(rotated), len(self.centroids))
        return np.concatenate(
            [rank_lists(rotated[rows] @ self.centroids.T) for rows in chunks]
        )

    def lists_of(self, vector_col: str, n_lists: int) -> Column:
        @F.arrow_udf("array<long>")
        def assign_lists(vectors: pa.Array) -> pa.Array:
            list_ids = self.nearest_lists(
                self.rotate(as_matrix(vectors, self.dimensions)), n_lists
            )
            return as_list_array(
                np.full(len(list_ids), list_ids.shape[1]), list_ids.ravel()
            )

        return assign_lists(vector_col)


@dataclass(frozen=True)
class Shard:
    """A shard of one inverted list. Each column block holds a contiguous range of its vectors' rotated dimensions."""

    list_number: int
    ids: np.ndarray
    column_blocks: list[np.ndarray]
    originals: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = as_numpy(row["ids"].values)
            blocks = (
                np.frombuffer(block.as_buffer(), np.float32)
                for block in row["column_blocks"]
            )
            originals = np.frombuffer(row["originals"].as_buffer()).reshape(
                len(ids), -1
            )
            yield cls(
                row["list"].as_py(),
                ids,
                [block.reshape(len(ids), -1) for block in blocks],
                originals,
            )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: `vectors` holds the indexed rows, `lists` each list's `size` and `n_shards`, `shards` its data."""

    quantizer: Quantizer
    vectors: DataFrame
    lists: DataFrame
    shards: DataFrame


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one `vector` per `vec_id`, dropping null ids and vectors that are null, zero or have non-finite values.

    Valid vectors that share an id are deduplicated by keeping the lexicographically smallest.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def sample_by_hash(vectors: DataFrame, n_rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(n_rows)


def _fit_quantizer(sample: np.ndarray, n_lists: int, seed: int) -> Quantizer:
    """Fit spherical k-means, initialized from the first rows of `sample`, which must be in random order."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((sample.shape[1],) * 2)
    )
    quantizer = Quantizer(rotation, np.zeros((n_lists, sample.shape[1]), np.float32))
    rotated = quantizer.rotate(sample)
    quantizer.centroids[: len(rotated)] = rotated[:n_lists]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(quantizer.centroids)
        np.add.at(cluster_sums, quantizer.nearest_lists(rotated, 1)[:, 0], rotated)
        is_nonzero = cluster_sums.any(axis=1)
        quantizer.centroids[is_nonzero] = normalize_rows(cluster_sums[is_nonzero])
    return quantizer


def build_index(
    embeddings: DataFrame,
    *,
    block_dimensions: int = 16,
    shard_rows: int = 2048,
    sample_values: int = 2**21,
    seed: int = 0,
) -> VectorIndex:
    """Index the n valid vectors (see `get_valid_vectors`) of the most common length in about sqrt(n) inverted lists.

    The centroids are fitted on a sample of at most `sample_values` components in total, which also bounds the number of
    lists. Each list is hash-partitioned by id into shards of about `shard_rows` rows to handle skewed list sizes.
    """
    valid_vectors = materialize(get_valid_vectors(embeddings))
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = valid_vectors.where(F.size("vector") == dimensions)
    sample = sample_by_hash(
        vectors, max(1, sample_values // dimensions), seed
    ).toArrow()
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST))
    quantizer = _fit_quantizer(as_matrix(sample["vector"], dimensions), n_lists, seed)

    def build_shard(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        originals = as_matrix(members["vector"], dimensions)
        blocks = np.hsplit(
            quantizer.rotate(originals),
            range(block_dimensions, dimensions, block_dimensions),
        )
        shard_data = {
            "ids": as_list_array([len(members)], as_numpy(members["vec_id"])),
            "column_blocks": [[block.tobytes() for block in blocks]],
            "originals": [originals.tobytes()],
        }
        return pa.table(
            {"list": members["list"][:1], "shard": members["shard"][:1]} | shard_data
        )

    assigned = materialize(
        vectors.withColumn("list", quantizer.lists_of("vector", 1)[0])
    )
    size = F.count("*")
    lists = materialize(
        assigned.groupBy("list").agg(
            size.alias("size"), F.ceil(size / shard_rows).alias("n_shards")
        )
    )
    sharded = assigned.join(F.broadcast(lists), "list").withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), "n_shards")
    )
    shards = materialize(
        sharded.groupBy("list", "shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return VectorIndex(quantizer, vectors, lists, shards)
