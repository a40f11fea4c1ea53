"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {
    "ta": "ta ka mi no ru shi ya ko ne wa".split(),
    "ul": "ül sch berg ent ach zw ein ött pf ung".split(),
    "ve": "vé lou eau ien que ois tré au ç ille".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "ta") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def load_reference_tokenizer(name: str) -> Callable[[str], list[int]]:
    """Return a function that encodes a whole text by calling the tokenizer's library directly."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "12345 !!! ...",
    "no\u00a0break\u2003here\x1cor\x85here\x00nul",
    "İSTANBUL ΟΔΟΣ ǅ e\u0301 😀👩\u200d👩\u200d👧 汉字没有空格 ^ ^^ <|endoftext|> it's",
    "x" * 30_000,
    "again " * 3_000,
    generate_text(random.Random(0), 30_000),
]


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows with edge-case texts, an exact duplicate, a conflicting ID, and null IDs, languages and sources."""
    rows = [
        (first_id + index, text, "ta", "odd")
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id + 100, "taka mino ruya kone wata", "ta", "odd")
    rows_with_nulls = [
        (duplicate_row[0], "shiya wane", None, None),
        (None, "kata nomi", None, "odd"),
        (None, "kata ru", "ta", None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *rows_with_nulls,
        (None, None, None, None),
    ]


def make_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows`, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(DOCUMENTS_SCHEMA, rows)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator output and temporary columns, plus an unorderable, unhashable map."""
    names = "Score size digest copies fingerprint row secrets n_words kept length start block trains list vector"
    return df.withColumns(
        dict.fromkeys(names.split(), F.lit("mine"))
        | {"a.b `c`": F.create_map(F.lit(1), F.lit(2))}
    )


def write_corpus(
    folder: Path,
    document_rows: Iterable[Sequence],
    labels: Iterable = (),
    vectors: Iterable = (),
) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, document_rows),
        "labels": (LABELS_SCHEMA, labels),
        "embeddings": (EMBEDDINGS_SCHEMA, vectors),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)
