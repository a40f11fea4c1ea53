"""Corpus queries that run with production settings on a directory of `documents`, `labels` and `embeddings` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.llm import (
    language_id,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    suffix_tree,
    toxicity,
)
from subtide.llm.encoders import open_encoder
from subtide.llm.rows import in_fold, sample_labelled_documents
from subtide.llm.token_counts import count_tokens
from subtide.llm.vector_index import build_index
from subtide.llm.vector_search import nearest_neighbours
from subtide.sources.storage import join

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join(location, f"{table_name}.parquet"))


def _read_documents(spark: SparkSession, location: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, location, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _is_held_out(folds: int = 4) -> Column:
    return in_fold(folds, 2).alias("held_out")


def fit_standard_language_profiles(
    documents: DataFrame,
) -> language_id.LanguageProfiles:
    """Fit language profiles on all documents outside the held-out fold."""
    return language_id.fit_language_profiles(documents.where(~_is_held_out()))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 150% of the corpus, cyclic source weights of 5, 2, 1 and at most 2x upsampling."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights([5, 2, 1]), budget_ratio=1.5, max_copies=2
    )


def build_standard_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    encoder = open_encoder(TOKENIZER_FILE, tokenizer_dir)
    return packing.chunk_documents(
        documents, encoder, capacity=SEQUENCE_TOKENS, end_id=END_ID
    )


def toxicity_scores(
    spark: SparkSession, location: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    documents = _read_documents(spark, location)
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, location, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return how many words each document contributes to the standard mix, with its source's size and target."""
    plan = plan_standard_mix(_read_documents(spark, location, "source"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(
    spark: SparkSession, location: str, *, max_trusted_documents: int = 200_000
) -> DataFrame:
    """Flag documents that pass the quality filter, using up to `max_trusted_documents` labelled good as reference."""
    documents = _read_documents(spark, location)
    positives = read_table(spark, location, "labels").where(F.col("quality") == 1)
    model = quality.fit_quality_model(
        sample_labelled_documents(documents, positives, max_trusted_documents),
        documents,
    )
    scored = quality.score_quality(documents, model)
    return scored.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def embedding_neighbours(
    spark: SparkSession, location: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`, excluding itself."""
    embeddings = read_table(spark, location, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % query_every == 0), k
    )


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a checksum of the known-format matches."""
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, location)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, location: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = build_standard_chunks(_read_documents(spark, location), tokenizer_dir)
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksummed, capacity=SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's log10 probability under suffix tree and unigram models fit with a seventh held out."""
    return suffix_tree.score_documents(
        _read_documents(spark, location), trains=~_is_held_out(folds=7)
    )


def token_counts(
    spark: SparkSession,
    location: str,
    *,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens."""
    counts = count_tokens(
        _read_documents(spark, location), open_encoder(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, location))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's primary language and its share of the text, with a quarter held out from fitting."""
    profiles = fit_standard_language_profiles(_read_documents(spark, location, "lang"))
    predictions = language_id.identify_languages(
        _read_documents(spark, location), profiles
    )
    languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", languages)
