"""Test the corpus queries and pipeline: output schemas, and results on empty and edge-case tables."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from subtide.llm import queries
from subtide.llm.rows import in_fold
from subtide.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.secret_findings: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, []))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -3, *range(50), 2**62]
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id in ids
    ]
    assert_rows_equal(
        documents(spark, [(doc_id,) for doc_id in ids]).select("doc_id", in_fold(7, 2)),
        expected,
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(21)
    clean_rows = [
        (doc_id, generate_text(rng, 600, lang), lang, f"src{doc_id % 3}")
        for doc_id, lang in enumerate(["ta", "ul"] * 30)
    ]
    # Dummy password, used only for this test.
    secret_row = (
        60,
        f"{generate_text(rng, 200)} password=hunter2hunter2",
        "ta",
        "src1",
    )
    near_duplicates = [
        (61, clean_rows[0][1].upper(), "ta", "src1"),
        (62, f"{clean_rows[2][1]} ta", "ta", "src2"),
    ]
    unknown_language_rows = [
        (63, "совершенно незнакомый язык", None, "src0"),
        (64, "1 2 3", "ta", "src0"),
    ]
    folder = write_corpus(
        tmp_path,
        [
            *clean_rows,
            secret_row,
            *near_duplicates,
            *unknown_language_rows,
            *make_edge_case_rows(),
        ],
    )
    results = [with_conflicting_columns(queries.read_table(spark, folder, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    language_filtered, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results[1:]
    )

    def get_seeded_doc_ids(rows):
        return sorted(row.doc_id for row in rows if row.doc_id in range(65))

    assert get_seeded_doc_ids(language_filtered) == list(range(63))
    assert get_seeded_doc_ids(deduplicated) == list(range(61))
    expected = [
        (row.doc_id, row.text.replace("password=hunter2hunter2", "[SECRET]"))
        for row in deduplicated
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in redacted], expected)
    copy_counts = Counter((row.doc_id, row.text) for row in mixed)
    assert set(copy_counts) <= set(expected) and max(copy_counts.values()) == 2
    encode = load_reference_tokenizer(queries.TOKENIZER_FILE)
    doc_token_counts = [
        (row.doc_id, row.doc_tokens) for row in packed if row.start == 0
    ]
    assert_rows_equal(
        doc_token_counts, [(row.doc_id, len(encode(row.text)) + 1) for row in mixed]
    )
    assert sum(row.length for row in packed) == sum(
        n_tokens for _, n_tokens in doc_token_counts
    )


def test_cli_writes_padded_sequences(spark, tmp_path):
    text = "taka mino ruya"
    corpus_pipeline.main(
        [write_corpus(tmp_path, [(1, text, "ta", "src")]), str(tmp_path / "sequences")]
    )
    [sequence] = spark.read.parquet(str(tmp_path / "sequences")).collect()
    ids = [*load_reference_tokenizer(queries.TOKENIZER_FILE)(text), 2] * len(
        sequence.piece_lengths
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [2] * (4096 - len(ids))
