"""Training data pipeline: language filtering, near-deduplication, secret redaction, source mixing and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves the input columns. All stages handle nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from subtide.llm import language_id, mixing, packing, queries, secret_scan, simhash
from subtide.session import build_session
from subtide.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages of the labelled documents in `sf_dir`."""
    return language_id.filter_by_language_score(
        docs,
        queries.fit_standard_language_profiles(
            queries.read_table(spark, sf_dir, "documents")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=simhash.SHINGLE_WORDS, max_distance=simhash.MAX_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No documents are dropped."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. Repeated documents keep their original id."""
    return mixing.apply_mix(docs, queries.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in the packed training sequences."""
    return packing.pack_chunks(
        queries.build_standard_chunks(docs), capacity=queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the training sequences as Parquet, padded with the end token id."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("sequences", help="new folder for the result")
    args = parser.parse_args(argv)
    packed = run(SparkSession.getActiveSession() or build_session(), args.corpus)
    sequences = packing.assemble_sequences(
        packed, capacity=queries.SEQUENCE_TOKENS, pad_id=queries.END_ID
    )
    sequences.write.parquet(args.sequences)


if __name__ == "__main__":
    main()
