"""Language identification: detect the languages in a document and estimate their proportions.

Each language is modelled as a multinomial over hashed character n-grams. A document is a mixture in which each word,
with all its n-grams, comes from one language. Expectation-maximisation (EM) estimates the proportions, and languages
are added greedily while each improves the log likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.errors import ModelFitError
from subtide.llm.batches import (
    SLICE_BYTES,
    as_list_array,
    as_numpy,
    as_struct_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    split_text_batches,
)
from subtide.llm.words import (
    PaddedCharBuffer,
    TokenizedTexts,
    hash_to_bucket,
    normalize_to_letters,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)

_RESULT_TYPE = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_SMOOTHING = 0.01
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3
# Cap, in nats, on a single word's evidence against a language, since the word may be a name or a quotation.
_MAX_WORD_EVIDENCE = 12.0
# Above this many languages, slices shrink to bound the size of the language-by-word likelihood matrix.
_LANGUAGES_PER_FULL_SLICE = 8


def _extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    words = words.respelled(normalize_to_letters(words.vocabulary))
    return words.where(words.lengths() > 0)


def _hash_char_ngrams(
    vocabulary: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    char_buffer = PaddedCharBuffer(vocabulary)
    for length in NGRAM_LENGTHS:
        word_ids, hashes = char_buffer.pick(range(length))
        yield word_ids, hash_to_bucket(hashes, bits)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of 2^`bits` n-gram hash buckets, one row per language.

    An extra final row holds a uniform background distribution, which is the best fit for text in unseen languages.
    """

    languages: tuple[str, ...]
    bits: int
    log_probabilities: np.ndarray

    def word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of n-gram likelihoods, relative to each word's most likely language."""
        scores = np.zeros((len(self.log_probabilities), len(vocabulary)))
        for word_ids, buckets in _hash_char_ngrams(vocabulary, self.bits):
            scores += [
                np.bincount(word_ids, profile[buckets], len(vocabulary))
                for profile in self.log_probabilities
            ]
        # Each n-gram length covers the whole word, so average over the lengths to avoid overcounting evidence.
        evidence = (scores - scores.max(axis=0)) / len(NGRAM_LENGTHS)
        return np.exp(np.maximum(evidence, -_MAX_WORD_EVIDENCE))


def fit_language_profiles(
    documents: DataFrame, *, bits: int = 17, max_languages: int = 256
) -> LanguageProfiles:
    """Fit one profile per `lang` from the n-gram counts of `text`. Rows where either column is null are ignored.

    Raises `ModelFitError` if there are more than `max_languages` labels, because the profiles are sent to every task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**bits))
        for batch in split_text_batches(batches):
            for language in batch["lang"].unique():
                words = _extract_alphabetic_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_ids, buckets in _hash_char_ngrams(words.vocabulary, bits):
                    counts[language.as_py()] += np.bincount(
                        buckets, word_counts[word_ids], 2**bits
                    )
        for language, totals in counts.items():
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": totals[nonzero],
                }
            )

    labelled = documents.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text()
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ModelFitError(
            f"the documents have more than {max_languages} language labels"
        )
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, bucket long, n double"
    )
    count_table = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(count_table["lang"].unique().to_pylist())
    counts = np.full((len(languages) + 1, 2**bits), _SMOOTHING)
    language_indices = as_numpy(
        pc.index_in(count_table["lang"], pa.array(languages, pa.string()))
    )
    counts[language_indices, as_numpy(count_table["bucket"])] += as_numpy(
        count_table["n"]
    )
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageProfiles(
        tuple(languages), bits, log_probabilities.astype(np.float32)
    )


@dataclass(frozen=True)
class _BagsOfWords:
    """Bag-of-words documents with `sizes` distinct words each. All matrices have one row per language."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def only(self, document_mask: np.ndarray) -> _BagsOfWords:
        mask = np.repeat(document_mask, self.sizes)
        return _BagsOfWords(
            self.likelihoods.compress(mask, axis=1),
            self.counts[mask],
            self.sizes[document_mask],
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1], axis=-1)

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(proportions, self.sizes, axis=1)

    def log_likelihoods(self, proportions: np.ndarray) -> np.ndarray:
        return self.per_document(
            self.counts * np.log(self._joint(proportions).sum(axis=0))
        )

    def expected_shares(
        self, proportions: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each language's expected share of each document's words, weighted by `weights`."""
        joint = self._joint(proportions)
        joint *= weights / joint.sum(axis=0)
        return self.per_document(joint) / self.per_document(weights)

    def maximise(self, language_mask: np.ndarray) -> np.ndarray:
        """Estimate the proportions of the languages in `language_mask` by EM, checking convergence per document."""
        proportions = language_mask / language_mask.sum(axis=0)
        bags = self
        active_docs = np.arange(len(self.sizes))
        for _ in range(_MAX_ITERATIONS):
            updated = bags.expected_shares(proportions[:, active_docs], bags.counts)
            unconverged = (
                np.abs(updated - proportions[:, active_docs]).max(axis=0) > _TOLERANCE
            )
            proportions[:, active_docs] = updated
            if not unconverged.any():
                break
            bags = bags.only(unconverged)
            active_docs = active_docs[unconverged]
        return proportions


def _select_languages(bags: _BagsOfWords, penalties: np.ndarray) -> np.ndarray:
    """Select each document's languages greedily, in order of unrestricted EM estimate, and return their proportions."""
    unrestricted = bags.maximise(np.ones((len(bags.likelihoods), len(bags.sizes))))
    ranks = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    proportions = (ranks == 0).astype(float)
    best_scores = bags.log_likelihoods(proportions)
    active_docs = np.arange(len(bags.sizes))
    for n_languages in range(2, len(proportions) + 1):
        candidate = bags.maximise(ranks[:, active_docs] < n_languages)
        candidate_scores = bags.log_likelihoods(candidate)
        improved = candidate_scores - penalties[active_docs] > best_scores
        if not improved.any():
            break
        bags = bags.only(improved)
        best_scores = candidate_scores[improved]
        active_docs = active_docs[improved]
        proportions[:, active_docs] = candidate[:, improved]
    return proportions


def language_mixture(
    profiles: LanguageProfiles, *, penalty: float = 8.0, penalty_per_word: float = 0.05
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `languages` for `text`; see `identify_languages`.

    Each additional language must improve the log likelihood by over `penalty` nats plus `penalty_per_word` per word.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        words, counts = _extract_alphabetic_words(texts).distinct()
        has_letters = words.per_text() > 0
        shares = np.zeros((len(texts), len(labels)))
        predicted = np.full(len(texts), len(labels) - 1)
        if has_letters.any() and profiles.languages:
            likelihoods = profiles.word_likelihoods(words.vocabulary).take(
                words.codes, axis=1
            )
            bags = _BagsOfWords(likelihoods, counts, words.per_text()[has_letters])
            proportions = _select_languages(
                bags, penalty + penalty_per_word * bags.per_document(counts)
            )
            char_shares = bags.expected_shares(
                proportions, counts * words.lengths()
            ).clip(max=1)
            nearest = bags.per_document(likelihoods[:-1] * counts).argmax(axis=0)
            shares[has_letters] = char_shares.T
            predicted[has_letters] = np.where(
                char_shares[:-1].any(axis=0), char_shares[:-1].argmax(axis=0), nearest
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        entries = as_struct_array(
            lang=labels.take(order[sorted_shares > 0]),
            share=sorted_shares[sorted_shares > 0],
        )
        languages = as_list_array((sorted_shares > 0).sum(axis=1), entries)
        return as_struct_array(
            lang_pred=labels.take(predicted),
            score=shares[np.arange(len(texts)), predicted],
            languages=languages,
        )

    slice_bytes = min(
        SLICE_BYTES, SLICE_BYTES * _LANGUAGES_PER_FULL_SLICE // len(labels)
    )
    return map_texts("text", predict_batch, _RESULT_TYPE, slice_bytes)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `languages`, `lang_pred` and `score` columns, inferred only from each row's full `text`.

    `languages` lists the selected languages with their share of the letters, in descending order; `und` represents
    text in an unseen language. `lang_pred` is the known language with the largest share, and `score` is that share.
    If no known language is selected, it falls back to the nearest one with score 0. Ties are broken alphabetically.

    Null texts, texts without letters, and all texts when `profiles` is empty get `und`, score 0 and no languages.
    Duplicate rows are preserved. Other columns pass through, but columns with an output name are overwritten.
    """
    mixture = language_mixture(profiles)
    return documents.withColumns(
        {name: mixture[name] for name in ("lang_pred", "score", "languages")}
    )


def filter_by_language_score(
    documents: DataFrame, profiles: LanguageProfiles, *, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, where one known language accounts for at least `min_score` of the letters."""
    mixture = language_mixture(profiles)
    return documents.where(
        (mixture["lang_pred"] != UNDETERMINED) & (mixture["score"] >= min_score)
    )
