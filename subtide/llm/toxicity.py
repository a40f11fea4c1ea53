"""Scoring toxicity with a support vector machine over a subsequence string kernel, trained on sentences.

Two sentences are as alike as the sum of `SubsequenceKernel` over the pairs of their different words. Nyström's method
reduces that to the similarities with landmarks, each a one-word sentence: every learned insult and a few hundred clean
words. The machine is linear in those. A document is as toxic as its worst sentence, so length cannot dilute an insult.

Labels come per document. Every sentence of a clean one is clean. Of a toxic one, the sentences that best account for
the label are toxic: those with the strings which most clearly occur in toxic documents alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.llm.batches import (
    as_numpy,
    find_key_indices,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    split_text_batches,
)
from subtide.llm.rows import sample_labelled_documents
from subtide.llm.sentences import SplitWordJoiner, Sentences, get_word_fragments
from subtide.llm.string_kernel import Landmarks, SubsequenceKernel
from subtide.llm.words import (
    MemoizedWordFunction,
    PaddedCharBuffer,
    TokenizedTexts,
    hash_strings,
    normalize_to_letters,
)
from subtide.sources.scratch import staged

_SLICE_BYTES = 6 * 2**20
_SENTENCES_PER_BATCH = 256
_MAX_NEWTON_STEPS = 30
_MINING_PASSES = 2

# A clue is a whole word or a run of so many of its characters. A true one is taken to mean "toxic" this reliably.
_NGRAM_LENGTHS = (4, 5, 6)
_INDICATOR_PRECISION = 0.95
_MAX_INDICATORS = 2**16

# Of some hundred thousand neutral clues, about one reaches this many nats by chance.
_STRONG_EVIDENCE_THRESHOLD = 12.0
_CANDIDATES_PER_DOCUMENT = 4
_MIN_RECURRENCES = 8

# A disguised insult has this in place of an inserted character. No word has it, so it stands for any.
_WILDCARD = "*"
_OBFUSCATION_WEIGHT = 0.2

# The score is the logistic function of this multiple of the margin: 0.5 on the boundary, 0.99 at a margin of 1.
_SCORE_SLOPE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's margin is `bias` plus its similarity to each landmark times that landmark's weight.

    Before that, `gaps` puts together the learned insults that spaces have cut up.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    gaps: SplitWordJoiner = SplitWordJoiner()

    def word_margins(self, vocabulary: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                [],
                *(
                    block @ self.weights
                    for block in self.landmarks.similarities(vocabulary)
                ),
            ]
        )

    def scores(
        self, texts: pa.Array, word_margins: MemoizedWordFunction | None = None
    ) -> pa.Array:
        """One score per text. A caller with many batches passes remembered `word_margins`, which changes no score."""
        sentences = self.gaps.close(Sentences.of(texts))
        worst = np.full(len(texts), -np.inf)
        words, _ = sentences.words.distinct()
        margins = self.bias + words.per_text(
            (word_margins or self.word_margins)(words.vocabulary)[words.codes]
        )
        np.maximum.at(worst, sentences.documents, margins)
        return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE * worst / 2))


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """The weights and bias that minimise |weights|^2 plus each example's cost times its squared hinge loss.

    By the finite Newton method (Keerthi and DeCoste, 2005): least squares on the examples inside the margin, repeated.
    """
    scale = np.sqrt(costs)
    design = np.column_stack([features, np.ones(len(features))])
    design *= (signs * scale)[:, None]
    ridge = np.append(np.ones(features.shape[1]), 1e-6)

    def objective(point: np.ndarray) -> float:
        return ridge @ point**2 + (np.maximum(0, scale - design @ point) ** 2).sum()

    point = np.zeros(len(ridge))
    for _ in range(_MAX_NEWTON_STEPS):
        inside = design @ point < scale
        before = objective(point)
        active = design[inside]
        step = (
            np.linalg.solve(
                active.T @ active + np.diag(ridge), active.T @ scale[inside]
            )
            - point
        )
        while objective(point + step) > before:
            step /= 2
        point += step
        if objective(point) > before * (1 - 1e-6):
            break
    return point[:-1], float(point[-1])


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spellings = PaddedCharBuffer(vocabulary)
    found = [
        (np.arange(len(vocabulary)), hash_strings(vocabulary)),
        *(spellings.pick(range(n)) for n in _NGRAM_LENGTHS),
    ]
    entries, hashes = map(np.concatenate, zip(*found, strict=True))
    return entries, hashes.view(np.int64)


def _fit_word_scorer(examples: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A function from words to their best clue's log likelihood ratio of marking toxic documents to being neutral."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sentences = Sentences.of(batch["text"])
            vocabulary, documents = (
                sentences.words.vocabulary,
                sentences.documents[sentences.words.owners],
            )
            words, _ = TokenizedTexts(
                vocabulary, sentences.words.codes, documents, len(batch)
            ).distinct()
            is_toxic, (entries, hashes) = as_numpy(batch["toxic"])[
                words.owners
            ], _hash_char_ngrams(vocabulary)
            clues, places = np.unique(hashes, return_inverse=True)
            uses = (
                np.bincount(words.codes, side, len(vocabulary))[entries]
                for side in (is_toxic, ~is_toxic)
            )
            in_toxic, in_clean = (
                np.bincount(places, amounts).astype(np.int64) for amounts in uses
            )
            yield pa.record_batch(
                {"clue": clues, "in_toxic": in_toxic, "in_clean": in_clean}
            )

    size = F.length("text")
    toxic_size, all_size = (
        examples.agg(F.sum(size * F.col("toxic").cast("int")), F.sum(size))
        .fillna(0)
        .first()
    )
    neutral = min(0.5, (toxic_size + 1) / (all_size + 2))
    for_clue = math.log(_INDICATOR_PRECISION / neutral)
    against_clue = math.log((1 - _INDICATOR_PRECISION) / (1 - neutral))
    evidence = (F.sum("in_toxic") * for_clue + F.sum("in_clean") * against_clue).alias(
        "evidence"
    )
    weighed = (
        examples.mapInArrow(count, "clue long, in_toxic long, in_clean long")
        .groupBy("clue")
        .agg(evidence)
    )
    best = (
        weighed.orderBy(F.desc("evidence"), "clue")
        .limit(_MAX_INDICATORS)
        .toArrow()
        .sort_by("clue")
    )
    clues = as_numpy(best["clue"])
    strengths = np.append(as_numpy(best["evidence"]), -np.inf)

    def incrimination(vocabulary: pa.Array) -> np.ndarray:
        (entries, hashes), values = _hash_char_ngrams(vocabulary), np.full(
            len(vocabulary), -np.inf
        )
        np.maximum.at(values, entries, strengths[find_key_indices(clues, hashes)])
        return values

    return incrimination


def _select_top_sentences(
    documents: DataFrame, word_values: Callable[[pa.Array], np.ndarray], count: int
) -> DataFrame:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sentences in (
            Sentences.of(batch["text"])
            for batch in split_text_batches(batches, _SLICE_BYTES)
        ):
            # Rounded, so that the last digits, which depend on the batch, decide no ranking.
            yield sentences.strongest(
                word_values(sentences.words.vocabulary).round(9), count
            )

    return documents.mapInArrow(
        choose, "word string, value double, rank long, text string"
    )


def _select_toxic_sentences(suspects: pa.Table) -> pa.Table:
    """Which of the toxic documents' strongest sentences are taken for toxic.

    A document's first is, unless its evidence is so far below the usual that the label is probably wrong. The others
    need a convincing word that many documents have. Without them, an insult that comes with a worse one is not learned.
    """
    evidence = as_numpy(suspects["value"])
    is_first = as_numpy(suspects["rank"]) == 0
    _, words, uses = np.unique(
        as_numpy(suspects["word"]), return_inverse=True, return_counts=True
    )
    usual = np.median(evidence[is_first])
    is_credible = evidence >= min(_STRONG_EVIDENCE_THRESHOLD, usual - abs(usual) / 2)
    recurs = (evidence >= _STRONG_EVIDENCE_THRESHOLD) & (
        uses[words] >= _MIN_RECURRENCES
    )
    return suspects.filter(is_first & is_credible | recurs).sort_by("text")


def _build_word_joiner(insults: list[str], clean: DataFrame) -> SplitWordJoiner:
    """A fragment of an insult is ordinary if a clean document has it as a word."""
    fragments = pa.array(get_word_fragments(insults), pa.string())

    def spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            is_used = pc.is_in(
                fragments,
                normalize_to_letters(TokenizedTexts.of(batch["text"]).vocabulary),
            )
            yield pa.record_batch({"word": fragments.filter(is_used)})

    return SplitWordJoiner(
        insults,
        clean.mapInArrow(spot, "word string").distinct().toArrow()["word"].to_pylist(),
    )


def _generate_obfuscations(insults: pa.Table) -> dict[str, float]:
    """Each insult with a character inserted at each place, as toxic sentences that weigh by how common it is."""
    return {
        word[:place] + _WILDCARD + word[place:]: _OBFUSCATION_WEIGHT * uses / len(word)
        for word, uses in zip(
            insults["word"].to_pylist(), insults["count_all"].to_pylist(), strict=True
        )
        for place in range(1, len(word))
    }


def fit_on_sentences(
    toxic: dict[str, float], clean: dict[str, float], landmarks: Landmarks, cost: float
) -> ToxicityModel:
    """Train the machine on labelled sentences of plain words, each with its weight."""
    texts = pa.array([*toxic, *clean])
    whitening = landmarks.whitening()
    features = []
    for start in range(0, len(texts), _SENTENCES_PER_BATCH):
        words, _ = TokenizedTexts.of(
            texts[start : start + _SENTENCES_PER_BATCH]
        ).distinct()
        similarities = np.concatenate(list(landmarks.similarities(words.vocabulary)))
        features.append(
            np.add.reduceat(
                similarities[words.codes], lengths_to_offsets(words.per_text())[:-1]
            )
            @ whitening
        )
    # A sentence that resembles no landmark is clean. It stands for most of the corpus, and so weighs much.
    features = np.concatenate([*features, np.zeros((1, whitening.shape[1]))])
    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean) + 1])
    weights, bias = fit_svm(
        features,
        signs,
        cost * np.array([*toxic.values(), *clean.values(), sum(toxic.values())]),
    )
    return ToxicityModel(landmarks, whitening @ weights, bias)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_toxic_documents: int = 2_000,
    max_clean_documents: int = 10_000,
    hard_landmarks: int = 200,
    hard_sentences: int = 2_500,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel | None:
    """Learn from `labels` (`doc_id`, `toxic` 0 or 1), or give None if no toxic document has a word.

    Training uses a sample of at most `max_toxic_documents` and `max_clean_documents` ids, with one text each; copies of
    a text count once. Null labels are ignored, and an id with both labels is toxic.

    Every word that a toxic sentence was chosen for is a landmark. Then each of two passes searches the clean documents
    for the `hard_sentences` that look most toxic so far, makes landmarks of their `hard_landmarks` most misleading
    words, and fits the machine again. Its memory grows with the square of the number of different insults.
    """
    marked = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )

    def sample(toxic: bool, bound: int) -> DataFrame:
        chosen = sample_labelled_documents(
            documents, marked.where(F.col("toxic") == toxic), bound
        )
        return (
            chosen.groupBy("doc_id")
            .agg(sanitize_text(F.max("text")))
            .select("text", F.lit(toxic).alias("toxic"))
        )

    with staged(
        sample(True, max_toxic_documents)
        .union(sample(False, max_clean_documents))
        .distinct()
    ) as examples:
        harmful = examples.where("toxic")
        harmless = examples.where("not toxic")
        found = _select_top_sentences(
            harmful, _fit_word_scorer(examples), _CANDIDATES_PER_DOCUMENT
        ).toArrow()
        if not len(found):
            return None
        blamed = _select_toxic_sentences(found)
        insults = blamed.group_by("word").aggregate([([], "count_all")])
        insults = insults.sort_by([("count_all", "descending"), ("word", "ascending")])
        toxic, clean = (
            dict.fromkeys(blamed["text"].to_pylist(), 1.0)
            | _generate_obfuscations(insults),
            {},
        )
        words = insults["word"].to_pylist()
        model = ToxicityModel(Landmarks(kernel, words), np.ones(len(words)), -1.0)
        for _ in range(_MINING_PASSES):
            suspects = _select_top_sentences(harmless, model.word_margins, 1)
            by_word = suspects.groupBy("word").agg(
                F.max("value").alias("value"), F.min("text").alias("text")
            )
            hardest = by_word.orderBy(F.desc("value"), "word").take(hard_sentences)
            clean |= {row.text: 1.0 for row in hardest}
            words = (
                words
                + [row.word for row in hardest if row.word not in words][
                    :hard_landmarks
                ]
            )
            model = fit_on_sentences(toxic, clean, Landmarks(kernel, words), cost)
        return replace(
            model, gaps=_build_word_joiner(insults["word"].to_pylist(), harmless)
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add `score`, from 0 to 1, computed from each whole `text` alone and without a shuffle.

    A text that is null or has no letter scores 0, and so does any text without a model. Repeated rows stay. Other
    columns pass through, except that one named `score` is replaced.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.0))
    scores = partial(
        model.scores, word_margins=MemoizedWordFunction(model.word_margins)
    )
    return documents.withColumn(
        "score", map_texts("text", scores, "double", _SLICE_BYTES)
    )
