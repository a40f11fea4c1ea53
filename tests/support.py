"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from subtide.sources.tables import ACTIVITIES, CUSTOMER_FEED, RAW_TABLES, Table

INPUT_TABLES = (
    *RAW_TABLES,
    CUSTOMER_FEED,
    *(activity.incoming for activity in ACTIVITIES),
)

Rows = Iterable[Sequence] | str

_TYPE_PARSERS = {
    "string": str,
    "integer": int,
    "long": int,
    "double": float,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_rows(table: Table, rows: Rows) -> list[tuple]:
    """Convert sequences or CSV lines in schema order to tuples. Empty and missing CSV fields become null."""
    if not isinstance(rows, str):
        return [tuple(row) for row in rows]
    parsers = [_TYPE_PARSERS[field.dataType.typeName()] for field in table.schema]
    lines = csv.reader(
        io.StringIO("\n".join(line.strip() for line in rows.strip().splitlines()))
    )
    padded = (line + [""] * (len(parsers) - len(line)) for line in lines)
    return [
        tuple(
            parse(text) if text else None
            for parse, text in zip(parsers, line, strict=True)
        )
        for line in padded
    ]


def _to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    records = [
        dict(zip(table.columns, row, strict=True)) for row in parse_rows(table, rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema.toNullable()))


def create_df(spark: SparkSession, table: Table | str, rows: Rows) -> DataFrame:
    """Create a DataFrame using the schema of a table or a DDL string."""
    table = Table("test", "rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(
        _to_arrow_table(table, rows), table.schema.toNullable()
    )


def write_table(path: Path, table: Table, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def to_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples. The sort key excludes floats so rounding errors cannot affect the order."""
    records = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, records),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding errors."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, zip(actual_row, expected_row, strict=True))
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_csv(actual: DataFrame, expected: str) -> None:
    """Assert that a DataFrame matches the expected CSV lines, using `assert_rows_equal`."""
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in actual.dtypes)
    assert_rows_equal(actual, parse_rows(Table("test", "expected", ddl), expected))


def _values_match(pair: tuple) -> bool:
    actual, expected = pair
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Execute the query and return the number of files scanned. Only supports plans without a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
