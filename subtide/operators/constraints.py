"""Relational constraint checks, implemented as queries because Parquet does not enforce constraints on write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from subtide.errors import DataQualityError, MissingColumnsError
from subtide.functions.columns import row_digest
from subtide.functions.measures import count_sum
from subtide.operators.joins import with_join_hint, union_by_name


def require_columns(source: DataFrame | Sequence[str], required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` with the sorted columns missing from a DataFrame or header. Case-sensitive."""
    missing = sorted(
        set(required).difference(
            source.columns if isinstance(source, DataFrame) else source
        )
    )
    if missing:
        raise MissingColumnsError(missing)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of a single or composite key that are duplicated or contain a null.

    Adds `problem` ('null' or 'repeated'), `row_count` and `versions`, the number of distinct rows with that key (1 means
    exact duplicates). Rows are compared by digest to avoid shuffling the non-key columns.
    """
    versions = (
        df.select(*key, row_digest())
        .groupBy(*key, "digest")
        .agg(F.count("*").alias("_copies"))
    )
    key_counts = versions.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("versions")
    )
    has_null = F.array_contains(F.array(*(F.isnull(name) for name in key)), True)
    problem = F.when(has_null, "null").when(F.col("row_count") > 1, "repeated")
    return key_counts.select(
        *key, problem.alias("problem"), "row_count", "versions"
    ).where(F.col("problem").isNotNull())


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass, returning each one's name, 1-based position, row count, null count and sum.

    `column_sum` is null for columns that are non-numeric or have no values.
    """

    def build_column_stats(position: int, field: StructField) -> Column:
        total = (
            F.sum(field.name)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_number"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            total.cast("double").alias("column_sum"),
        )

    column_stats = [
        build_column_stats(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("_columns")).select(F.inline("_columns"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for each of the given columns."""
    return profile_columns(df.select(*columns)).select(
        "column_name", "row_count", "null_count"
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys missing from the parent table, each with its child `row_count`."""
    key_counts = (
        child_df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(with_join_hint(parent_df.select(key)), key, "left_anti")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def enforce_constraints(
    df: DataFrame, table_name: str, key: Sequence[str], required: Sequence[str]
) -> int:
    """Raise on duplicate keys or nulls in `key` or `required` columns. Returns the row count from the same pass."""
    null_flags = {
        column: f"_null_{column}" for column in dict.fromkeys([*key, *required])
    }
    key_stats = df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        *(
            F.bool_or(F.isnull(column)).alias(flag)
            for column, flag in null_flags.items()
        ),
    )
    summary = key_stats.agg(
        count_sum("_rows").alias("_rows"),
        F.count_if(F.col("_rows") > 1).alias("_repeated"),
        *(F.bool_or(flag).alias(flag) for flag in null_flags.values()),
    ).first()
    violations = [
        f"{column} is null" for column, flag in null_flags.items() if summary[flag]
    ]
    if summary["_repeated"]:
        violations.append(
            f"{summary['_repeated']} repeated values of ({', '.join(key)})"
        )
    if violations:
        raise DataQualityError(f"{table_name}: {'; '.join(violations)}")
    return summary["_rows"]


def get_rejected_rows(validated_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the rows with a rejection `reason`. If `strict`, raise `DataQualityError` when there are any."""
    rejected_df = validated_df.where(F.isnotnull("reason"))
    if strict and (counts := sorted(rejected_df.groupBy("reason").count().collect())):
        raise DataQualityError(
            "rejected rows: "
            + ", ".join(f"{count} {reason}" for reason, count in counts)
        )
    return rejected_df
