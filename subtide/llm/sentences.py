"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.batches import (
    as_list_array,
    as_numpy,
    positions_in_runs,
    run_start_mask,
)
from subtide.llm.words import TokenizedTexts

# Longer sentences and words are split rather than truncated, which bounds their size without losing content.
MAX_SENTENCE_WORDS = 24
MAX_WORD_LETTERS = 48

_MIN_SPELLED_LETTERS = 4
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


def _expand_word_variants(raw_words: pa.Array) -> TokenizedTexts:
    """Expand each raw word into its letters-only form, plus its parts if they are separated by non-letters."""
    parts = pc.ascii_trim_whitespace(
        pc.utf8_lower(pc.replace_substring_regex(raw_words, r"\PL+", " "))
    )
    joined = pc.replace_substring(parts, " ", "")
    variants = pc.if_else(
        pc.equal(joined, parts), joined, pc.binary_join_element_wise(joined, parts, " ")
    )
    lines = _REPEATED_CHAR_PATTERN.sub(
        r"\1", "\n".join([*as_numpy(variants), ""])
    ).splitlines()
    return TokenizedTexts.of(
        pc.replace_substring_regex(
            pa.array(lines, pa.string()), rf"\S{{{MAX_WORD_LETTERS}}}", r"\0 "
        )
    )


def _join_spelled_out(words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Merge each spelled-out run of single letters into its last token. Also return a mask of the tokens to keep."""
    is_single = words.lengths() == 1
    is_start = run_start_mask(words.owners, is_single) | ~is_single
    starts = np.flatnonzero(positions_in_runs(is_start) % MAX_WORD_LETTERS == 0)
    lengths = np.diff(starts, append=len(is_start))
    is_spelled = lengths >= _MIN_SPELLED_LETTERS
    is_merged = np.repeat(is_spelled, lengths)
    last_indices = (starts + lengths - 1)[is_spelled]
    joined = pc.binary_join(
        as_list_array(
            lengths[is_spelled], words.vocabulary.take(words.codes[is_merged])
        ),
        "",
    )
    codes, keep_mask = words.codes.copy(), ~is_merged
    codes[last_indices], keep_mask[last_indices] = (
        len(words.vocabulary) + np.arange(len(last_indices)),
        True,
    )
    return (
        TokenizedTexts(
            pa.concat_arrays([words.vocabulary, joined]),
            codes,
            words.owners,
            words.n_texts,
        ),
        keep_mask,
    )


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences. `words` holds one text per sentence; `documents` maps each to its row in the batch."""

    words: TokenizedTexts
    documents: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences of lowercase, letters-only words.

        Runs of three or more identical letters are collapsed to one. Words spelled out letter by letter are joined, and
        words connected by punctuation are split.
        """
        raw_words = TokenizedTexts.of(texts.cast(pa.string()))
        is_end = as_numpy(
            pc.match_substring_regex(raw_words.vocabulary, r"[.!?]\PL*$")
        )[raw_words.codes]
        variants = _expand_word_variants(raw_words.vocabulary)
        sentence_ids = np.repeat(
            np.cumsum(is_end) - is_end, variants.per_text()[raw_words.codes]
        )
        words, keep_mask = _join_spelled_out(raw_words.split_into(variants))
        words = words.where(keep_mask)
        is_start = (
            positions_in_runs(run_start_mask(words.owners, sentence_ids[keep_mask]))
            % MAX_SENTENCE_WORDS
            == 0
        )
        return cls(
            TokenizedTexts(
                words.vocabulary,
                words.codes,
                np.cumsum(is_start) - 1,
                int(is_start.sum()),
            ),
            words.owners[is_start],
        )

    def strongest(self, scores: np.ndarray, k: int) -> pa.RecordBatch:
        """Select each document's top `k` distinct words, given one score per vocabulary entry.

        Returns the `word`, its score as `value`, its zero-based `rank` within the document, and the `text` of the first
        sentence containing it.
        """
        words = self.words
        doc_indices = self.documents[self.words.owners]
        _, first_indices = np.unique(
            doc_indices * len(words.vocabulary) + words.codes, return_index=True
        )
        order = first_indices[
            np.lexsort(
                (
                    first_indices,
                    -scores[words.codes[first_indices]],
                    doc_indices[first_indices],
                )
            )
        ]
        ranks = positions_in_runs(run_start_mask(doc_indices[order]))
        top_k = order[ranks < k]
        sentences = as_list_array(
            words.per_text(), words.vocabulary.take(words.codes)
        ).take(words.owners[top_k])
        columns = {
            "word": words.vocabulary.take(words.codes[top_k]),
            "value": scores[words.codes[top_k]].astype(float),
        }
        return pa.record_batch(
            columns | {"rank": ranks[ranks < k], "text": pc.binary_join(sentences, " ")}
        )


def get_word_fragments(words: Collection[str]) -> set[str]:
    """Return all non-empty substrings of the given words."""
    return {
        word[start:end]
        for word in words
        for end in range(len(word) + 1)
        for start in range(end)
    }


class SplitWordJoiner:
    """Rejoins target words that have been split by spaces.

    A run consisting only of `ordinary` words is left unchanged, even if it happens to spell a target word.
    """

    def __init__(self, words: Collection[str] = (), ordinary: Collection[str] = ()):
        prefixes = {word[:end] for word in words for end in range(1, len(word))}
        self._words, self._beginnings, self._telltales = (
            pa.array(sorted(strings), pa.string())
            for strings in (
                words,
                prefixes,
                get_word_fragments(words).difference(ordinary),
            )
        )

    def close(self, sentences: Sentences) -> Sentences:
        """Replace the last fragment of each split word with the rejoined word."""
        words = sentences.words
        has_next = np.append(
            ~run_start_mask(sentences.documents[words.owners])[1:], False
        )
        is_fragment = as_numpy(pc.is_in(words.vocabulary, self._telltales))[words.codes]
        ends = np.flatnonzero(
            as_numpy(pc.is_in(words.vocabulary, self._beginnings))[words.codes]
        )
        joined = words.vocabulary.take(words.codes[ends])
        has_fragment = is_fragment[ends]
        codes = words.codes.copy()
        while (
            can_extend := has_next[ends] & as_numpy(pc.is_in(joined, self._beginnings))
        ).any():
            ends = ends[can_extend] + 1
            joined = pc.binary_join_element_wise(
                joined.filter(can_extend), words.vocabulary.take(words.codes[ends]), ""
            )
            has_fragment = has_fragment[can_extend] | is_fragment[ends]
            target_indices = as_numpy(pc.index_in(joined, self._words).fill_null(-1))
            is_match = has_fragment & (target_indices >= 0)
            codes[ends[is_match]] = len(words.vocabulary) + target_indices[is_match]
        vocabulary = pa.concat_arrays([words.vocabulary, self._words])
        return replace(
            sentences, words=replace(words, vocabulary=vocabulary, codes=codes)
        )
