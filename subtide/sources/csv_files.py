"""Read and write CSV files with headers, in the format used by spreadsheets and BI tools (RFC 4180)."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subtide.errors import AlreadyBuiltError, MalformedFileError
from subtide.sources.scratch import staged
from subtide.sources.storage import NO_SUCCESS_MARKER, StoragePath, ManagedFolder, join

# An export is complete if and only if its folder contains this file.
SUCCESS_MARKER = "_SUCCESS"

# Multiline CSV files are not splittable, so a larger export needs more files rather than larger ones. At up to
# 500 bytes per row, this many rows fit in Spark's default 128 MB input partition.
_ROWS_PER_FILE = 250_000

# Quotes are escaped by doubling rather than with a backslash, and whitespace in fields is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quote may only open a field, close it, or be doubled inside it.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by `write_csv`, as strings if no schema is given. Use `CsvFiles` for external files.

    Empty fields are read as null. A malformed row or mismatched header fails the read.
    """
    return spark.read.options(
        **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
    ).csv(path, schema)


def _summarize_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `header` line and quoting statistics for each `file`.

    `open_lines` counts lines with an odd number of quotes, and `has_stray` flags misplaced quotes.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # A line may start or end inside a quoted field, so accept it if any of the four combinations is valid.
    variants = (
        F.concat(F.lit(prefix), line, F.lit(suffix))
        for prefix in ("", '"')
        for suffix in ("", '"')
    )
    has_valid_quotes = reduce(
        or_,
        (variant.rlike(_VALID_LINE_PATTERN) for variant in variants),
        quote_count == 0,
    )
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", line, position, quote_count % 2, ~has_valid_quotes
    )
    return (
        lines_df.toDF("file", "line", "place", "is_open", "has_stray")
        .groupBy("file")
        .agg(
            F.min_by("line", "place").alias("header"),
            F.sum("is_open").alias("open_lines"),
            F.bool_or("has_stray").alias("has_stray"),
        )
    )


@contextmanager
def _translate_unclosed_quote_errors(path: str) -> Iterator[None]:
    """Re-raise CSV parser errors as `MalformedFileError`.

    Two unclosed quotes give an even quote count, so only the parser can detect them.
    """
    try:
        yield
    except Py4JJavaError as error:
        if "TextParsingException" not in str(error):
            raise
        raise MalformedFileError(f"{path} has a quote that is not closed") from error


@dataclass(frozen=True)
class CsvFiles:
    """An incoming CSV file or folder of CSV files. Any malformed record fails the entire read."""

    spark: SparkSession
    path: str
    header: list[str]
    has_crlf: bool
    has_quoted_line_breaks: bool

    @classmethod
    def inspect(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Detect the CSV format in one scan. Raises `MalformedFileError` on mismatched headers or invalid quoting.

        Spark's reader would treat everything after an unclosed quote as a single field and silently drop those rows.
        """
        malformed_file = F.min(
            F.when((F.col("open_lines") % 2 == 1) | F.col("has_stray"), F.col("file"))
        ).alias("unpaired")
        by_header = _summarize_files(spark, path).groupBy("header")
        # The same header can end in LF or CRLF, so three variants are enough to detect a mismatch.
        header_stats = by_header.agg(
            F.max("open_lines").alias("open_lines"), malformed_file
        ).take(3)
        if malformed_paths := [row.unpaired for row in header_stats if row.unpaired]:
            raise MalformedFileError(
                f"{malformed_paths[0]} has a quote that is not closed, or one in the middle of a field"
            )
        headers = {row.header.removesuffix("\r") for row in header_stats}
        if len(headers) > 1 or any("\r" in header for header in headers):
            raise MalformedFileError(
                f"the files of {path} do not all start with the same header line"
            )
        has_crlf = any(row.header.endswith("\r") for row in header_stats)
        return cls(
            spark,
            path,
            next(csv.reader(headers), []),
            has_crlf,
            any(row.open_lines for row in header_stats),
        )

    @contextmanager
    def rows(self) -> Iterator[DataFrame]:
        """Parse the files once and yield a DataFrame of string columns named after the header.

        The DataFrame is valid only within the `with` block. Empty fields are read as null. A row with more or fewer
        fields than the header raises `MalformedFileError`. Quoted line breaks are preserved; files are splittable
        across tasks only when there are none.
        """
        *leading_columns, last_column = (
            f"field_{index}" for index in range(len(self.header))
        )
        schema = ", ".join(
            f"{name} string" for name in (*leading_columns, last_column, "ragged")
        )
        # Split on LF only. With CRLF as the separator, the parser would also normalize it inside quoted fields.
        options = {
            "multiLine": self.has_quoted_line_breaks,
            "lineSep": "\n",
            "unescapedQuoteHandling": "RAISE_ERROR",
        }
        reader = self.spark.read.options(
            **_CSV_OPTIONS, **options, columnNameOfCorruptRecord="ragged"
        )
        parsed_df = reader.csv(self.path, schema)
        balanced_df = (
            parsed_df.hint("rebalance") if self.has_quoted_line_breaks else parsed_df
        )
        with _translate_unclosed_quote_errors(self.path), staged(
            balanced_df
        ) as staged_df:
            if (
                corrupt_row := staged_df.where(F.col("ragged").rlike(r"\S"))
                .select(F.left("ragged", F.lit(200)))
                .first()
            ):
                raise MalformedFileError(
                    f"a row of {self.path} does not have {len(self.header)} fields: {corrupt_row[0]!r}"
                )
            last_field = (
                F.nullif(F.regexp_replace(last_column, r"\r\z", ""), F.lit(""))
                if self.has_crlf
                else last_column
            )
            yield staged_df.where(F.isnull("ragged")).select(
                *leading_columns, last_field
            ).toDF(*self.header)


def _rows_per_file(spark: SparkSession) -> int:
    """Return `_ROWS_PER_FILE`, or the session's `maxRecordsPerFile` if that sets a lower limit."""
    configured_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return configured_limit if 0 < configured_limit < _ROWS_PER_FILE else _ROWS_PER_FILE


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a folder of CSV files, each with a header. An empty DataFrame produces one header-only file.

    Each file holds at most `_ROWS_PER_FILE` rows, so files stay small regardless of the export's size.

    Files are written to a sibling staging folder, which is then moved into place with a single rename. `SUCCESS_MARKER`
    is written last, so readers see the complete previous export, the complete new one, or no marker, but never a mix.
    The previous export is archived in a sibling `_superseded` folder. Raises `AlreadyBuiltError` if the target contains
    files that are not part of an export.
    """
    spark = df.sparkSession
    target = StoragePath(spark, folder)
    existing_files = [
        name for name in target.names() if not name.startswith(("_", "."))
    ]
    if unexpected_files := [
        name for name in existing_files if not re.fullmatch(r"part-[-\w]+\.csv", name)
    ]:
        raise AlreadyBuiltError(
            f"{folder} holds files that are not an export, such as {unexpected_files[0]}"
        )
    parent, _, name = target.absolute().rpartition("/")
    staging_dir = ManagedFolder(spark, parent, f"_pending-{name}")
    try:
        df.write.options(
            **_CSV_OPTIONS, **NO_SUCCESS_MARKER, maxRecordsPerFile=_rows_per_file(spark)
        ).csv(str(staging_dir))
        if target.exists():
            archive_dir = join(parent, "_superseded")
            StoragePath(spark, archive_dir).make_folder()
            target.move_to(
                join(archive_dir, staging_dir.name.removeprefix("_pending-"))
            )
        staging_dir.move_to(folder)
    finally:
        staging_dir.remove()
    StoragePath(spark, join(folder, SUCCESS_MARKER)).write_text("")
