"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from subtide.llm import queries, vector_search
from subtide.llm.vector_index import build_index, normalize_rows
from subtide.llm.vector_search import adaptive_scan, measure_recall, nearest_neighbours
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    make_arrow_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids, k: int = 5
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    neighbours = []
    for query in np.flatnonzero(np.isin(ids, list(query_ids))):
        scores = (matrix * matrix[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        neighbours += [
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, start=1)
        ]
    return neighbours


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(16)
    centroids = rng.standard_normal((30, dimensions))
    return rng.choice(centroids, count) + rng.normal(0, 0.3, (count, dimensions))


def test_adaptive_scan_prunes_most_candidates_and_keeps_nearest(monkeypatch):
    pair_counts = []

    def paired_dots_spy(
        left,
        left_rows,
        right,
        right_rows,
        original_paired_dots=vector_search._paired_dots,
    ):
        pair_counts.append(len(left_rows))
        return original_paired_dots(left, left_rows, right, right_rows)

    monkeypatch.setattr(vector_search, "_paired_dots", paired_dots_spy)
    vectors = normalize_rows(generate_clustered_vectors(2000, 128)).astype(np.float32)
    candidates = adaptive_scan(
        np.hsplit(vectors, 8),
        vectors[:100],
        np.full(100, np.inf),
        keep=5,
        confidence=2.1,
    )
    nearest = {
        (row, column)
        for row in range(100)
        for column in np.argsort(-vectors @ vectors[row])[:5]
    }
    assert len(nearest & set(zip(*candidates, strict=True))) >= 0.99 * len(nearest)
    assert sum(pair_counts) < 0.1 * 7 * 100 * 2000


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_vectors_are_sharded_and_ties_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_PARTY", 20)
    monkeypatch.setattr(vector_search, "_QUERIES_PER_SCAN", 7)
    matrix = generate_clustered_vectors(900, 40)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(make_arrow_table(EMBEDDINGS_SCHEMA, vectors.items()))
    )
    index = build_index(embeddings_df, shard_rows=50)
    shard_sizes = [size for (size,) in index.shards.select(F.size("ids")).collect()]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 100
    neighbours_df = nearest_neighbours(
        index, embeddings_df.where("vec_id % 10 = 0"), 5, probes=30, confidence=100.0
    )
    assert_rows_equal(neighbours_df, brute_force_knn(vectors, range(0, 900, 10)))
    assert measure_recall(index, neighbours_df, 5) == 1
    assert measure_recall(index, neighbours_df.where("rank < 5"), 5) == pytest.approx(
        0.8
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_vectors = {0: [1.0, 0.0], 1: [3e38, 3e38], 50: [-1e-40, 0.0], 2: [0.0, 2.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        (None, [1, 1]),
        (2, [0, 2]),
    ]
    neighbours_df = queries.embedding_neighbours(
        spark, write_corpus(tmp_path, [], vectors=rows)
    )
    assert_rows_equal(neighbours_df, brute_force_knn(valid_vectors, [0, 50]))


def test_recall_and_exact_scores_on_sample_embeddings(spark, samples):
    data_dir = str(samples / "sf0.1")
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (query, neighbour): score
        for query, _, neighbour, score in brute_force_knn(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = {
        (query, neighbour): score
        for query, _, neighbour, score in queries.embedding_neighbours(
            spark, data_dir
        ).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
