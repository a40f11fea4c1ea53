"""Test encoders and chunked token counts against the tokenizer libraries run on whole texts."""

import random

import pyarrow as pa
import pytest

from subtide.llm import encoders, queries, token_counts
from subtide.llm.encoders import open_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def generate_boundary_case_texts(count: int, max_pieces: int) -> list[str]:
    """Generate texts where a chunk boundary may split a special token, contraction, accent or run of spaces."""
    rng = random.Random(12)
    pieces = [
        "<|endoftext|>",
        "<|",
        "'",
        "'re",
        "ll",
        "e",
        "\u0301",
        "\u0323",
        "İ",
        "Σ",
        "😀",
        "汉",
        "2024",
        "!",
        "^",
    ]
    pieces += [
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\u00a0",
        "\x1c",
        " the",
        " Unbelievable",
        "ing",
    ]
    pieces += ["É", "ß", ".", ")", "J", "\u030c"]
    return [
        "".join(rng.choices(pieces, k=rng.randrange(max_pieces))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr(encoders, "_MAX_REMEMBERED_WORDS", 2000)
    encoder = open_encoder(name)
    encode = load_reference_tokenizer(name)
    for texts in (
        generate_boundary_case_texts(300, 80),
        EDGE_CASE_TEXTS[1:],
        generate_boundary_case_texts(50, 80),
        EDGE_CASE_TEXTS[-1:],
        [""],
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_whole_text_counts(spark, name):
    rows = list(enumerate(generate_boundary_case_texts(200, 900)))
    encode = load_reference_tokenizer(name)
    counts_df = token_counts.count_tokens(
        documents(spark, rows), open_encoder(name), chunk_chars=101, overlap_chars=80
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows],
    )


def test_overlaps_widen_only_for_documents_that_do_not_align(spark, monkeypatch):
    attempts = []

    def splice_spy(
        texts, encoder, stride, overlap, original_splice=token_counts._splice
    ):
        attempts.append((overlap, {row.doc_id for row in texts.collect()}))
        return original_splice(texts, encoder, stride, overlap)

    monkeypatch.setattr(token_counts, "_splice", splice_spy)
    base_text = generate_text(random.Random(13), 800)
    rows = list(
        enumerate([base_text, base_text[:480] + "z" * 200 + base_text, "ab" * 1500])
    )
    corpus_df = with_conflicting_columns(documents(spark, rows))
    encode = load_reference_tokenizer(TOKENIZER_FILES[0])
    counts_df = token_counts.count_tokens(
        corpus_df, open_encoder(TOKENIZER_FILES[0]), chunk_chars=500, overlap_chars=100
    )
    assert_rows_equal(
        counts_df.drop("n_bytes"),
        [(doc_id, len(encode(text))) for doc_id, text in rows],
    )
    assert attempts == [(100, {0, 1, 2}), (400, {1, 2}), (1600, {2})]


def test_counts_edge_case_rows_and_large_duplicates(spark, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(None, EDGE_CASE_TEXTS[-1])] * 2
        + [(1, "a " * 2048), (2, "a " * 2049)]
    )
    encode = load_reference_tokenizer(TOKENIZER_FILES[0])
    counts = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, write_corpus(tmp_path, rows)),
        [(*row, row[2] > 2048) for row in counts],
    )
