"""Test the string kernel and SVM against their definitions, and toxicity scoring on held-out and obfuscated insults."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subtide.llm import queries, toxicity
from subtide.llm.sentences import SplitWordJoiner, Sentences
from subtide.llm.string_kernel import Landmarks, SubsequenceKernel
from subtide.llm.words import MemoizedWordFunction
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    make_arrow_table,
    with_conflicting_columns,
)

# The toxic documents below are synthetic test data.
INSULTS = ["blockhead", "nitwit", "imbecile", "dimwit"]


def reference_kernel(kernel: SubsequenceKernel, first: str, second: str) -> float:
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (gap := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gap
        return weights

    def dot(left, right):
        return sum(
            weight * extract_features(right)[feature]
            for feature, weight in extract_features(left).items()
        )

    dot_product = dot(first, second)
    return (
        dot_product
        and (dot_product / (dot(first, first) * dot(second, second)) ** 0.5)
        ** kernel.degree
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=2, max_gap=9, decay=0.5, degree=1)],
)
def test_kernel_matches_reference_and_approximation_is_exact_on_landmarks(kernel):
    landmark_words = ["banana", "bandana", "naïve", "aaaa"]
    other_words = ["a", "baxnana", "anab", "naive", "aaaaaaa", "zzz"]
    landmarks = Landmarks(kernel, landmark_words)
    actual = np.concatenate(
        list(landmarks.similarities(pa.array(landmark_words + other_words)))
    )
    expected = np.array(
        [
            [reference_kernel(kernel, word, landmark) for landmark in landmark_words]
            for word in landmark_words + other_words
        ]
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    features = actual @ landmarks.whitening()
    assert features @ features[: len(landmark_words)].T == pytest.approx(
        expected, abs=1e-5
    )


def test_svm_converges_to_zero_gradient():
    rng = np.random.default_rng(17)
    features = rng.standard_normal((300, 6))
    costs = rng.uniform(0.5, 2, 300)
    labels = np.sign(features[:, 0] - 0.5 + rng.normal(0, 0.3, 300))
    weights, bias = toxicity.fit_svm(features, labels, costs)
    dual_coefs = (
        costs * labels * np.maximum(0, 1 - labels * (features @ weights + bias))
    )
    assert weights == pytest.approx(
        dual_coefs @ features, abs=1e-3
    ) and dual_coefs.sum() == pytest.approx(0, abs=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    injected_words = [rng.choice(INSULTS) if n % 4 == 0 else "" for n in range(800)]
    rows = [
        (n, f"{generate_text(rng, 40)} {insult} {generate_text(rng, 40)}")
        for n, insult in enumerate(injected_words)
    ] + make_edge_case_rows()
    labels = [(n, 1, int(bool(insult))) for n, insult in enumerate(injected_words)]
    labels += [(row[0], 1, 0) for row in make_edge_case_rows()] + [
        (0, 1, 0),
        (1, 1, None),
        (1_000, 1, 1),
        (99_999, 1, 1),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    return toxicity.fit_toxicity_model(
        corpus_df, spark.createDataFrame(make_arrow_table(LABELS_SCHEMA, labels))
    )


@pytest.mark.parametrize(
    "insult",
    [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nitxwit",
        "dimmwit",
        "imbeciile",
        "blo-ck_hzead",
        "blckhead",
    ]
    + ["nit wit", "im be. ci\nle", "niiiitwiiiit", "taka,dimwit/mino"],
)
def test_detects_obfuscated_insult(model, insult):
    rng = random.Random(19)
    assert (
        model.scores(
            pa.array([f"{generate_text(rng, 30)} {insult} {generate_text(rng, 30)}"])
        )[0].as_py()
        >= 0.3
    )


def test_joins_split_words_across_sentences_but_not_documents_or_ordinary_words():
    texts = pa.array(
        ["so " * 23 + "nit wit", "dim", "wit", "block head", "blo ckhead", ""]
    )
    joined = SplitWordJoiner(INSULTS, ordinary=["block", "head"]).close(
        Sentences.of(texts)
    )
    words = joined.words.vocabulary.take(joined.words.codes).to_pylist()
    document_words = zip(joined.documents[joined.words.owners], words, strict=True)
    assert [
        (document, word) for document, word in document_words if word in INSULTS
    ] == [(0, "nitwit"), (4, "blockhead")]


def test_learns_co_occurring_insult_and_ignores_label_noise(spark):
    rng = random.Random(21)
    injected_words = (
        [("nitwit", "buffoon")] * 20
        + [("nitwit", "")] * 40
        + [("", "marmalade")]
        + [("", "")] * 240
    )
    rows = [
        (n, f"{first} {generate_text(rng, 60)} {second} {generate_text(rng, 20)}")
        for n, (first, second) in enumerate(injected_words)
    ]
    labels_df = spark.createDataFrame(
        make_arrow_table(
            LABELS_SCHEMA,
            [(n, 1, int(any(words))) for n, words in enumerate(injected_words)],
        )
    )
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels_df)
    texts = pa.array(
        [f"{generate_text(rng, 30)} {word}" for word in ("buffoon", "marmalade")]
    )
    assert [score >= 0.3 for score in model.scores(texts).to_pylist()] == [True, False]


def test_learns_hundreds_of_insults_and_their_obfuscations(spark):
    rng = random.Random(23)
    # These insults are synthetic strings of random letters.
    insults = ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(300)]
    injected_words = insults * 2 + [generate_text(rng, 1) for _ in range(900)]
    rows = [(n, f"{n} {word}") for n, word in enumerate(injected_words)]
    labels_df = spark.createDataFrame(
        make_arrow_table(
            LABELS_SCHEMA,
            [(n, 1, int(word in insults)) for n, word in enumerate(injected_words)],
        )
    )
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels_df)

    def count_detected(infix: str) -> int:
        texts = [f"{word[:4]}{infix}{word[4:]}" for word in insults]
        return int((model.scores(pa.array(texts)).to_numpy() >= 0.3).sum())

    assert (count_detected(""), count_detected(" ")) == (300, 300) and count_detected(
        "x"
    ) >= 255
    assert (
        max(model.scores(pa.array(["marmalade", generate_text(rng, 200)])).to_pylist())
        < 0.3
    )


def test_classifies_long_documents_correctly(model):
    long_text = generate_text(random.Random(20), 50_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} dimwit"])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("capacity", [50, 10_000])
def test_memoization_does_not_change_scores(model, capacity):
    rng = random.Random(22)
    cached_margins = MemoizedWordFunction(model.word_margins, capacity)
    for text in [
        generate_text(rng, 200),
        "",
        f"nitxwit {generate_text(rng, 200)}",
        "dim wit",
        "nitxwit",
        "nitxwit",
        "",
    ]:
        texts = pa.array([text])
        assert model.scores(texts, cached_margins).to_pylist() == pytest.approx(
            model.scores(texts).to_pylist()
        )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = toxicity.score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in scored_rows
    )
    assert all(row.score == 0 for row in scored_rows if not row.text)


@pytest.mark.parametrize(("label", "flagged"), [(0, False), (1, True)])
def test_handles_single_class_labels(spark, label, flagged):
    corpus_df = documents(spark, [(1, "nitwit"), (2, "x")])
    labels_df = spark.createDataFrame(
        make_arrow_table(LABELS_SCHEMA, [(1, 1, label), (2, 1, label)])
    )
    scored_df = toxicity.score_toxicity(
        corpus_df, toxicity.fit_toxicity_model(corpus_df, labels_df)
    )
    assert (scored_df.where("doc_id = 1").first().score >= 0.3) == flagged


def test_recall_and_false_positive_rate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.03


def test_detects_all_sample_insults_and_most_obfuscations(spark, samples):
    corpus_df, labels_df = (
        queries.read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(corpus_df, labels_df)
    insults = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()

    def compute_recall(infix: str) -> float:
        texts = [
            f"it is the {word[:i]}{infix}{word[i:]} of it"
            for word in insults
            for i in range(1, len(word))
        ]
        return np.mean(model.scores(pa.array(texts)).to_numpy() >= 0.3)

    assert (
        compute_recall("") == 1
        and compute_recall(" ") >= 0.9
        and compute_recall("x") >= 0.85
    )
