"""Test quality counts against pure Python, and likelihood ratios against unhashed multinomials and held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from subtide.llm import quality
from subtide.llm.queries import read_table
from subtide.llm.rows import in_fold, sample_labelled_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "a ", "b ", "É# ", "<😀>", "\n", "\r\n", "\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for doc_id in range(500)
    ] + make_edge_case_rows()
    corpus = with_conflicting_columns(documents(spark, rows))
    scored = quality.score_quality(
        corpus, quality.fit_quality_model(corpus.limit(0), corpus)
    )
    assert get_physical_plan(scored).count("ArrowEvalPython") == 1
    assert_rows_equal(
        scored.select("doc_id", *quality.COUNT_COLUMNS, "base_failed"),
        [(r[0], *reference_quality_counts(r[1])) for r in rows],
    )
    assert scored.where("kept = base_failed OR log_ratio != 0").isEmpty()


def test_invalid_bytes_count_as_replacement_characters(spark):
    # Synthetic text containing invalid UTF-8.
    corpus = spark.range(1).select(
        F.lit(b"caf\xe9 ol\xe9").cast("string").alias("text")
    )
    scored = quality.score_quality(corpus, quality.fit_quality_model(corpus, corpus))
    assert_rows_equal(scored.select("n_words", "word_chars"), [(2, 7)])


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *pairwise(tokens)]

    texts = ["the cat sat, the cat ran.", "the dog sat.", "BUY!! BUY!! the dog", "cat"]
    corpus = documents(spark, enumerate(texts))
    bits = 20
    prior = 1e-5
    model = quality.fit_quality_model(
        corpus.where("doc_id < 2"), corpus, bits=bits, prior=prior
    )
    trusted_counts, raw_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts[:2], texts)
    )

    def compute_log_ratio(ngram):
        raw_probability = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**bits)
        return math.log(
            (trusted_counts[ngram] + prior * 2**bits * raw_probability)
            / (trusted_counts.total() + prior * 2**bits)
            / raw_probability
        )

    expected = {
        doc_id: sum(map(compute_log_ratio, extract_ngrams(text)))
        / len(extract_ngrams(text))
        for doc_id, text in enumerate(texts)
    }
    assert dict(
        quality.score_quality(corpus, model).select("doc_id", "log_ratio").collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_drops_low_quality_and_keeps_high_quality_held_out_documents(
    spark, samples, scale
):
    corpus, labels = (
        read_table(spark, str(samples / scale), name)
        for name in ("documents", "labels")
    )
    trusted = sample_labelled_documents(
        corpus, labels.where(~in_fold(4, 0) & (F.col("quality") == 1)), 10_000
    )
    scored = quality.score_quality(
        corpus.where(in_fold(4, 0)), quality.fit_quality_model(trusted, corpus)
    )
    passed_base_rules = scored.join(labels, "doc_id").where("NOT base_failed")
    keep_rates = dict(
        passed_base_rules.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
