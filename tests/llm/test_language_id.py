"""Test language identification on synthetic language mixtures, and held-out accuracy on the sample documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subtide.errors import ModelFitError
from subtide.llm import language_id, queries
from subtide.llm.rows import in_fold
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(7)
    return documents(
        spark,
        [
            (doc_id, generate_text(rng, 400, lang), lang)
            for doc_id, lang in enumerate([*SYLLABLES] * 20)
        ],
    )


@pytest.fixture(scope="module")
def profiles(examples):
    return language_id.fit_language_profiles(examples)


def run_language_id(spark, profiles, *texts):
    return sorted(
        language_id.identify_languages(
            documents(spark, enumerate(texts)), profiles
        ).collect()
    )


def test_estimates_language_proportions_over_full_text(spark, profiles):
    rng = random.Random(8)
    texts_by_lang = {
        "ta": generate_text(rng, 3_000, "ta"),
        "ve": generate_text(rng, 6_000, "ve"),
        "ul": generate_text(rng, 11_000, "ul"),
    }
    letter_counts = {
        lang: sum(map(str.isalpha, text)) for lang, text in texts_by_lang.items()
    }
    [row] = run_language_id(spark, profiles, " ".join(texts_by_lang.values()))
    assert [lang for lang, _ in row.languages] == ["ul", "ve", "ta"]
    assert dict(row.languages) == pytest.approx(
        {lang: n / sum(letter_counts.values()) for lang, n in letter_counts.items()},
        abs=0.01,
    )
    assert (row.lang_pred, row.score) == row.languages[0]


def test_single_foreign_word_does_not_add_second_language(spark, profiles):
    [row] = run_language_id(
        spark, profiles, generate_text(random.Random(9), 200, "ta") + " schbergung"
    )
    assert row.languages == [("ta", pytest.approx(1))]


def test_unknown_language_scores_near_zero_and_is_filtered_out(spark, profiles):
    texts = [
        "совершенно незнакомый язык без единого примера",
        "12 + 34",
        "takamino shiya",
    ]
    unknown, digits, known = run_language_id(spark, profiles, *texts)
    assert (
        unknown.lang_pred in SYLLABLES
        and unknown.score < 0.01
        and unknown.languages[0].lang == "und"
    )
    assert (digits.lang_pred, digits.score, digits.languages, known.lang_pred) == (
        "und",
        0,
        [],
        "ta",
    )
    assert_rows_equal(
        language_id.filter_by_language_score(
            documents(spark, enumerate(texts)), profiles
        ).select("doc_id"),
        [(2,)],
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = language_id.identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), profiles
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(
        (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_predicts_undetermined_without_training_examples(spark):
    empty_profiles = language_id.fit_language_profiles(
        documents(spark, [(1, "no label"), (2, None, "ta")])
    )
    assert run_language_id(spark, empty_profiles, "takamino")[0].lang_pred == "und"


def test_fit_raises_when_max_languages_is_exceeded(examples):
    with pytest.raises(ModelFitError, match="more than 2"):
        language_id.fit_language_profiles(examples, max_languages=2)


def test_held_out_labels_do_not_leak_into_training(examples):
    relabelled = examples.withColumn(
        "lang", F.when(in_fold(4, 2), "other").otherwise(F.col("lang"))
    )
    assert np.array_equal(
        *(
            queries.fit_standard_language_profiles(df).log_probabilities
            for df in (examples, relabelled)
        )
    )


def test_held_out_accuracy(spark, samples):
    folder = str(samples / "sf0.01")
    predictions = queries.document_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions.where("held_out").collect()
            ]
        )
        >= 0.98
    )
