"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from subtide.llm import queries, simhash
from subtide.llm.components import connected_components
from subtide.llm.trie_join import find_hamming_pairs, build_hamming_edges
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int = 3
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(edges) -> dict[int, frozenset]:
    components = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    """Generate fingerprint clusters by flipping a few random bits at a time. About a third share a long prefix."""
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        fingerprints += [
            flipped,
            rng.choice([rng.getrandbits(64), 0xABC << 52 | rng.getrandbits(52)]),
        ]
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_two_trie_traversals_find_exactly_the_pairs_within_hamming_distance(budget):
    fingerprints = generate_clustered_fingerprints(random.Random(budget), 900)
    actual = set()
    for to_trie_path in (int, lambda value: value >> 32 | value % 2**32 << 32):
        leaves = sorted(fingerprints, key=to_trie_path)
        batches = find_hamming_pairs(
            np.array([*map(to_trie_path, leaves)], np.uint64), 0, budget
        )
        pairs = [
            tuple(sorted([leaves[a], leaves[b]]))
            for batch in batches
            for a, b in zip(*batch, strict=True)
        ]
        assert len(pairs) == len(set(pairs))
        actual.update(pairs)
    assert actual == find_pairs_within_distance(fingerprints, budget)


def test_splitting_oversized_nodes_preserves_connectivity(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(random.Random(10), 500), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = build_hamming_edges(
        create_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
        3,
        node_size=70,
    )
    assert find_connected_components(edges.collect()) == find_connected_components(
        find_pairs_within_distance(fingerprints)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_on_chain_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(-1, n) for n in range(100, 400)]
        + [(900, 901), (901, 900), (7, 7)]
    )
    actual = connected_components(
        create_df(spark, "left long, right long", edges)
    ).collect()
    assert (
        len(actual) == len(find_connected_components(edges))
        and len({component for _, component in actual}) == 3
    )
    assert find_connected_components(actual) == find_connected_components(edges)


@pytest.fixture(scope="module")
def drifting():
    """Return edge-case rows and near-duplicates built by successive one-word edits, with expected component IDs."""
    rng, texts = random.Random(11), []
    for _ in range(4):
        words = generate_text(rng, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "Changed"
            texts += [" ".join(words), "\n".join(words).upper()]
    rows = [
        *zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True),
        *make_edge_case_rows(),
    ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = find_connected_components(
        find_pairs_within_distance(value for _, value in fingerprints)
        | {(value, value) for _, value in fingerprints}
    )
    assert any(
        len(find_pairs_within_distance(component))
        < len(component) * (len(component) - 1) / 2
        for component in components.values()
    )
    min_doc_ids = {
        component: min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    return (
        rows,
        [
            (doc_id, f"{value:016x}", min_doc_ids[components[value]])
            for doc_id, value in fingerprints
        ],
        list(min_doc_ids.values()),
    )


def test_simhash_groups_match_brute_force(spark, tmp_path, drifting):
    rows, expected, _ = drifting
    assert_rows_equal(
        queries.simhash_groups(spark, write_corpus(tmp_path, rows)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark, drifting):
    rows, _, representative_ids = drifting
    corpus = with_conflicting_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in representative_ids],
    )
