"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subtide.llm import queries, suffix_tree
from subtide.llm.token_blocks import store_blocks
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, to_sorted_rows

END_TOKEN = ""


def events(text: str | None, depth: int = 3) -> list[tuple[tuple, str]]:
    """Return a (history, token) pair for each token, with the history ordered most recent first."""
    tokens = [END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN]
    return [
        (tuple(reversed(tokens[max(0, i - depth) : i])), tokens[i])
        for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str]):
        self.counts = defaultdict(Counter)
        for history, token in (event for text in texts for event in events(text)):
            for depth in range(len(history) + 1):
                self.counts[history[:depth]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.counts.items()
        }
        self.recurring = {
            context for context, total in self.totals.items() if context and total >= 2
        }
        retained = [
            context for context in self.recurring if self.divergence(context) >= 0.02
        ]
        self.states = {()} | {
            context[: depth + 1]
            for context in retained
            for depth in range(len(context))
        }

    def probability(self, context: tuple, token: str, left_out: int = 0) -> float:
        count = self.counts[context][token] - left_out
        total = self.totals[context] - left_out
        if not context:
            return (count + 1) / (total + len(self.counts[()]) + 1)
        n_distinct = len(self.counts[context]) - (left_out and not count)
        return (
            max(count - 0.8, 0)
            + 0.8 * n_distinct * self.probability(context[:-1], token, left_out)
        ) / total

    def divergence(self, context: tuple) -> float:
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[:-1], token, 1)
            )
            for token, count in self.counts[context].items()
        )
        return sum(gains) / self.totals[context]

    def score(self, text: str | None) -> tuple:
        n_known = base_score = score = 0
        for history, token in events(text):
            state = max(
                (
                    history[:depth]
                    for depth in range(4)
                    if history[:depth] in self.states
                ),
                key=len,
            )
            n_known += token in self.counts[()]
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(state, token))
        return len(events(text)), n_known, self.totals[()], base_score, score


def generate_text_with_phrases(rng: random.Random) -> str:
    """Generate random words mixed with phrases whose last word depends on the first."""
    choices = [
        "a",
        "B",
        "c",
        "d",
        "red of the rose",
        "blue of the sky",
        "É",
        f"rare{rng.randrange(400)}",
    ]
    return " ".join(rng.choices(choices, k=rng.randrange(40)))


@pytest.mark.parametrize(
    ("block_bytes", "tokens_per_shard"), [(2**23, 2**20), (700, 3000), (20_000, 300)]
)
def test_scores_match_reference_across_block_and_shard_sizes(
    spark, block_bytes, tokens_per_shard
):
    rng = random.Random(15)
    rows = [
        (doc_id, generate_text_with_phrases(rng)) for doc_id in range(600)
    ] + make_edge_case_rows()
    held_out = [row[0] is None or row[0] % 5 == 0 for row in rows]
    reference = ReferenceSuffixTree(
        [
            row[1]
            for row, is_held_out in zip(rows, held_out, strict=True)
            if not is_held_out
        ]
    )
    assert (
        "the",
        "of",
        "red",
    ) in reference.states and reference.recurring - reference.states
    assert sum(
        reference.probability(("the", "of", "red"), token)
        for token in [*reference.counts[()], "?"]
    ) == pytest.approx(1)

    blocks = store_blocks(
        with_conflicting_columns(documents(spark, rows)),
        F.col("doc_id") % 5 != 0,
        block_bytes,
    )
    model = suffix_tree.fit_suffix_tree(blocks, tokens_per_shard=tokens_per_shard)
    assert (model.n_tested, model.n_retained) == (
        len(reference.recurring),
        len(reference.states) - 1,
    )
    expected = [
        (row[0], is_held_out, *reference.score(row[1]))
        for row, is_held_out in zip(rows, held_out, strict=True)
    ]
    actual = to_sorted_rows(suffix_tree.score_blocks(model))
    assert_rows_equal([row[:-1] for row in actual], [row[:-1] for row in expected])
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in to_sorted_rows(expected)], rel=1e-6, abs=1e-3
    )


def test_context_seen_twice_improves_score_in_large_corpus(spark):
    texts = [
        "filler " * 100_000,
        "humpty dumpty",
        "humpty dumpty",
        "new humpty dumpty new",
    ]
    scored_df = suffix_tree.score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") < 3
    )
    [row] = scored_df.where("held_out").collect()
    assert row.score > row.base_score + 3
    assert row.score == pytest.approx(
        ReferenceSuffixTree(texts[:3]).score(texts[3])[-1]
    )


def test_log_probabilities_are_zero_without_training_rows(spark):
    scored_df = suffix_tree.score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert_rows_equal(
        scored_df, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, samples):
    held_out_df = queries.language_model_scores(spark, str(samples / "sf0.01")).where(
        "held_out"
    )
    score, base_score, count = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), F.count("*")
    ).first()
    assert 100 < count < 200 and base_score < score < 0
