"""Vectorized word and character operations that process each distinct word only once per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_numpy,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sanitize_text,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one item."""
    return (hashes ^ (hashes >> np.uint64(29)) ^ items) * _HASH_MULTIPLIER


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def normalize_to_letters(strings: pa.Array) -> pa.Array:
    """Remove all non-letter characters and lowercase the strings."""
    return pc.utf8_lower(pc.replace_substring_regex(strings, r"\PL+", ""))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of `n_texts` texts, in order: word i is `vocabulary[codes[i]]` in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(words, "")
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = lengths_to_run_ids(as_numpy(word_lists.value_lengths()))[
            as_numpy(is_nonempty)
        ]
        return cls(
            encoded.dictionary, as_numpy(encoded.indices), text_indices, len(word_lists)
        )

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.vocabulary, self.codes[mask], self.owners[mask], self.n_texts
        )

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry, merging any resulting duplicates."""
        encoded = replacements.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            as_numpy(encoded.indices)[self.codes],
            self.owners,
            self.n_texts,
        )

    def split_into(self, subwords: TokenizedTexts) -> TokenizedTexts:
        """Replace each word with its subwords; `subwords` has one text per vocabulary entry."""
        counts = subwords.per_text()
        indices = concat_ranges(
            lengths_to_offsets(counts)[self.codes], counts[self.codes]
        )
        return TokenizedTexts(
            subwords.vocabulary,
            subwords.codes[indices],
            np.repeat(self.owners, counts[self.codes]),
            self.n_texts,
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in characters."""
        return as_numpy(pc.utf8_length(self.vocabulary))[self.codes]

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word `weights` for each text, or count its words if no weights are given."""
        return np.bincount(self.owners, weights, self.n_texts)

    def distinct(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return each text's distinct words and their counts."""
        vocab_size = max(1, len(self.vocabulary))
        pairs, counts = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return (
            TokenizedTexts(
                self.vocabulary, pairs % vocab_size, pairs // vocab_size, self.n_texts
            ),
            counts,
        )


class MemoizedWordFunction:
    """Memoize an expensive function from words to numbers. The cache is cleared once it exceeds `capacity` words."""

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], capacity: int = 2**20
    ):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), np.empty(0)

    def __call__(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self._words) > self._capacity:
            self._forget()
        indices = as_numpy(pc.index_in(self._words, vocabulary).fill_null(-1))
        values = np.full(len(vocabulary), np.nan)
        values[indices[indices >= 0]] = self._values[indices >= 0]
        is_cache_miss = np.isnan(values)
        new_words = vocabulary.filter(is_cache_miss)
        values[is_cache_miss] = self._compute(new_words)
        self._words, self._values = pa.concat_arrays(
            [self._words, new_words]
        ), np.append(self._values, values[is_cache_miss])
        return values


class PaddedCharBuffer:
    """A flat character array of words, each padded with a space on both sides to mark its boundaries."""

    def __init__(self, words: pa.Array):
        padded = "".join(f" {word} " for word in as_numpy(words))
        lengths = as_numpy(pc.utf8_length(words)) + 2
        self._characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        self._owners = lengths_to_run_ids(lengths)
        self._remaining = lengths_to_offsets(lengths)[1:][self._owners] - np.arange(
            len(self._owners)
        )

    def pick(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the characters at the ascending `offsets` of a sliding window over each padded word.

        Returns the word index and hash for each position where the window fits. `range(n)` selects the n-grams.
        """
        starts = np.flatnonzero(self._remaining > offsets[-1])
        hashes = np.full(len(starts), _HASH_MULTIPLIER)
        for offset in offsets:
            hashes = extend_hashes(hashes, self._characters[offset:][starts])
        return self._owners[starts], hashes
