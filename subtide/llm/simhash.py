"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import row_digest
from subtide.llm.batches import as_numpy, map_texts
from subtide.llm.components import connected_components
from subtide.llm.rows import replicate_rows
from subtide.llm.trie_join import BITS, build_hamming_edges
from subtide.operators.joins import lookup_join
from subtide.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(HASH_SEED),
    )
    bit_votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash as a long. Each bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words joined by spaces, with ASCII letters lowercased; repeated shingles
    count each time. Shorter texts form a single shingle, and texts that are null or have no words hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in as_numpy(texts.cast(pa.binary()))
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(text, fingerprint_batch, "long").alias("fingerprint")


def _min_by_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum `value` in its connected component as `least`.

    Fingerprints are deduplicated before edges are built.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    edges = materialize(build_hamming_edges(nodes.select("fingerprint"), max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = materialize(nodes.join(components, "fingerprint"))
    component_mins = connected_nodes.groupBy("component").agg(
        F.min("least").alias("least")
    )
    nodes_with_min = lookup_join(
        connected_nodes.drop("least"), component_mins, "component"
    ).drop("component")
    return materialize(
        nodes.join(components, "fingerprint", "left_anti").unionByName(nodes_with_min)
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits. No such pair is missed.

    Produces one row per input row, including duplicates. Texts that are null or have no words get fingerprint 0 and are
    matched like any other. `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words))
    )
    groups = _min_by_component(
        fingerprints, F.col("doc_id"), max_distance
    ).withColumnRenamed("least", "component_id")
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest id in each `near_duplicate_groups` group, preserving all columns.

    Null ids sort last, and ties are broken by row digest. Exactly one row is returned per group.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_digest()
    ).alias("standing")
    fingerprints = materialize(
        documents.select(sort_key, fingerprint("text", shingle_words))
    )
    canonical_digests = (
        _min_by_component(fingerprints, F.col("standing"), max_distance)
        .select("least.digest")
        .distinct()
    )
    return replicate_rows(documents, canonical_digests.withColumn("copies", F.lit(1)))
