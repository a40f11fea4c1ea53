"""Score document quality by the likelihood ratio between a trusted corpus and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., 2023). Instead of importance resampling,
a single threshold is applied to each document's mean log ratio per n-gram, which avoids length bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_numpy,
    as_struct_array,
    map_texts,
    sanitize_text,
    split_text_batches,
)
from subtide.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    hash_to_bucket,
    extend_hashes,
    hash_strings,
)
from subtide.session import run_in_parallel

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def hash_ngrams(words: TokenizedTexts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Hashing is case-sensitive, and a run of punctuation counts as one token.
    """
    spaced_words = pc.replace_substring_regex(
        words.vocabulary, r"[^\pL\pM\pN]+", r" \0 "
    )
    tokens = words.split_into(TokenizedTexts.of(spaced_words))
    unigrams = hash_strings(tokens.vocabulary)[tokens.codes]
    is_same_text = tokens.owners[1:] == tokens.owners[:-1]
    bigrams = extend_hashes(unigrams[:-1], unigrams[1:])[is_same_text]
    text_indices = np.concatenate([tokens.owners, tokens.owners[1:][is_same_text]])
    return text_indices, hash_to_bucket(np.concatenate([unigrams, bigrams]), bits)


def count_ngrams(documents: DataFrame, bits: int) -> np.ndarray:
    """Count the n-grams per hash bucket across all documents. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                hash_ngrams(TokenizedTexts.of(batch["text"]), bits)[1],
                minlength=2**bits,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(as_numpy(totals["bucket"]), as_numpy(totals["n"]), 2**bits)


@dataclass(frozen=True)
class QualityModel:
    """The natural log of the trusted-to-raw probability ratio for each of 2^`bits` hash buckets."""

    bits: int
    log_ratios: np.ndarray

    def mean_log_ratios(self, words: TokenizedTexts) -> np.ndarray:
        text_indices, buckets = hash_ngrams(words, self.bits)
        sums = np.bincount(text_indices, self.log_ratios[buckets], words.n_texts)
        return sums / np.maximum(1, np.bincount(text_indices, minlength=words.n_texts))


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, *, bits: int = 16, prior: float = 2.0
) -> QualityModel:
    """Fit a quality model from the n-gram counts of all `trusted` and `raw` texts.

    The trusted multinomial is smoothed towards the raw one with an average of `prior` pseudocounts per bucket. This
    avoids rejecting text just because a small trusted set lacks its n-grams. An empty trusted set gives log ratios of 0.
    """
    trusted_counts, raw_counts = run_in_parallel(
        raw.sparkSession,
        lambda: count_ngrams(trusted, bits),
        lambda: count_ngrams(raw, bits),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + 2**bits)
    prior_mass = prior * 2**bits
    return QualityModel(
        bits,
        np.log(
            (trusted_counts / raw_probs + prior_mass)
            / (trusted_counts.sum() + prior_mass)
        ),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        as_numpy(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))[lines.codes]
    )
    return lines.per_text() - lines.distinct()[0].per_text()


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that fall within a repeated window of `REPEAT_WINDOW` words.

    Windows are compared exactly, one word at a time, and pruned as soon as they are unique within their text.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    group_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = (
            group_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        group_ids = as_numpy(pa.array(prefix_keys).dictionary_encode().indices)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    in_repeated_window = np.zeros(len(words.codes), dtype=bool)
    in_repeated_window[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.where(in_repeated_window).per_text()


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add count metrics for each full text, its mean `log_ratio` per n-gram, and the `base_failed` and `kept` flags.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line) and `n_repeat_words` (words in a five-word window that occurs more than once). A text
    fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` of them are repeated. It is
    kept if it passes those rules and its log ratio is at least `min_log_ratio`. The default threshold is negative
    because good text scores about 0 in a mostly high-quality corpus.

    Rows are scored independently, so duplicates get the same result and no shuffle is needed. A null text is treated as
    empty: its counts and log ratio are 0, and it fails. Other columns pass through, but columns with an output name are
    overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        symbol_counts = sum(
            as_numpy(pc.count_substring(words.vocabulary, symbol)) for symbol in SYMBOLS
        )
        return as_struct_array(
            n_words=words.per_text(),
            word_chars=words.per_text(words.lengths()).astype(np.int64),
            n_symbols=words.per_text(symbol_counts[words.codes]).astype(np.int64),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=_count_repeated_words(words),
            log_ratio=model.mean_log_ratios(words),
        )

    metrics = map_texts(
        "text",
        score_batch,
        ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "log_ratio double"]),
    )
    n_words = metrics["n_words"]
    base_failed = (n_words < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["log_ratio"] >= min_log_ratio),
    }
    return documents.withColumns(
        {name: metrics[name] for name in (*COUNT_COLUMNS, "log_ratio")} | flags
    )
