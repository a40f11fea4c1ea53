"""The gap-weighted subsequence kernel (Lodhi et al., 2002) on words, and its Nyström approximation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.batches import (
    as_numpy,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from subtide.llm.words import PaddedCharBuffer, hash_to_bucket

_FEATURE_BITS = 40
_GAP_BITS = 4
_CHARS_PER_BATCH = 2**12
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of `length` characters, including word boundary markers.

    An occurrence may skip up to `max_gap` characters, and each skip multiplies its weight by `decay`, so an insertion
    or deletion weakens a match without eliminating it. The kernel value is the cosine similarity raised to `degree`.
    """

    length: int = 4
    max_gap: int = 2
    decay: float = 0.6
    degree: int = 2

    def embed(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embed words as sparse unit vectors in COO format: word indices, subsequence hashes and weights."""
        char_buffer = PaddedCharBuffer(words)
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            word_indices, hashes = char_buffer.pick((0, *offsets))
            keys = word_indices << _FEATURE_BITS | hash_to_bucket(hashes, _FEATURE_BITS)
            occurrences.append(keys << _GAP_BITS | offsets[-1] + 1 - self.length)
        keys, gaps = np.divmod(np.sort(np.concatenate(occurrences)), 2**_GAP_BITS)
        run_starts = np.flatnonzero(run_start_mask(keys))
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gap + 1))[gaps], run_starts
        )
        word_indices, features = np.divmod(keys[run_starts], 2**_FEATURE_BITS)
        return (
            word_indices,
            features,
            weights
            / np.sqrt(np.bincount(word_indices, weights * weights))[word_indices],
        )


class Landmarks:
    """Landmark words for the kernel approximation, stored in an inverted index keyed by subsequence."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel = kernel
        self.words = pa.array(words, pa.string())
        word_indices, features, weights = kernel.embed(self.words)
        order = np.argsort(features, stable=True)
        self._owners = word_indices[order]
        self._weights = weights[order]
        self._features, self._sizes = np.unique(features, return_counts=True)
        self._starts = lengths_to_offsets(self._sizes)

    def __len__(self) -> int:
        return len(self.words)

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in consecutive blocks of rows."""
        for batch in slice_by_size(
            as_numpy(pc.utf8_length(words)) + 2, _CHARS_PER_BATCH
        ):
            word_indices, features, weights = self.kernel.embed(words[batch])
            feature_indices = np.searchsorted(self._features, features).clip(
                max=len(self._features) - 1
            )
            match_counts = self._sizes[feature_indices] * (
                self._features[feature_indices] == features
            )
            matches = concat_ranges(self._starts[feature_indices], match_counts)
            flat_indices = (
                np.repeat(word_indices * len(self), match_counts)
                + self._owners[matches]
            )
            products = np.repeat(weights, match_counts) * self._weights[matches]
            cosines = np.bincount(
                flat_indices, products, len(words[batch]) * len(self)
            ).astype(np.float32)
            yield cosines.reshape(-1, len(self)) ** self.kernel.degree

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix, which maps similarities to features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(self.similarities(self.words)), dtype=float)
        )
        keep_mask = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
