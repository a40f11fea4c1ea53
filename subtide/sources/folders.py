"""Read tables from a Parquet folder or a warehouse through a common interface."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from subtide.errors import AlreadyBuiltError
from subtide.sources.scratch import create_scratch_folder
from subtide.sources.storage import StoragePath, join
from subtide.sources.tables import Table
from subtide.sources.warehouse import DEFAULT_GRAIN, TableSegment, Release, Warehouse


class TableSource(Protocol):
    """Interface for reading tables."""

    def read(self, table: Table) -> DataFrame: ...


class TableFolder:
    """A folder with one Parquet file or directory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path_of(self, table: Table) -> str:
        return join(self.root, f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. This skips schema inference, so no file is opened until a job runs."""
        return self.spark.read.schema(table.schema).parquet(self.path_of(table))

    def read_as_delivered(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.parquet(self.path_of(table))

    def lend(self, table: Table) -> list[TableSegment]:
        """Return the table's files as external segments that a warehouse can reference without copying."""
        return [
            TableSegment(
                StoragePath(self.spark, self.path_of(table)).absolute(), external=True
            )
        ]


def open_tables(spark: SparkSession, location: str) -> Release | TableFolder:
    """Return the latest snapshot if `location` is a warehouse, otherwise a `TableFolder`."""
    if StoragePath(spark, join(location, "releases")).exists():
        return Warehouse(spark, location).current()
    return TableFolder(spark, location)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from one location, using a single snapshot if it is a warehouse."""
    source = open_tables(spark, location)
    return [source.read(table) for table in tables]


def shallow_clone_tables(
    warehouse: Warehouse, source: Release | TableFolder, tables: Iterable[Table]
) -> None:
    """Shallow clone tables from `source` into the warehouse. No data is copied, so this is fast at any table size."""
    with warehouse.change() as txn:
        if isinstance(source, Release) and source.grain != txn.grain:
            raise ValueError(
                f"tables split by {source.grain} do not fit a warehouse split by {txn.grain}"
            )
        for table in tables:
            if txn.has_rows(table):
                raise AlreadyBuiltError(f"{table.full_name} holds rows already")
            txn.adopt(table, source.lend(table))


def create_sandbox(
    spark: SparkSession, location: str, tables: Iterable[Table] = ()
) -> Warehouse:
    """Create a temporary warehouse with shallow clones of `tables`, so a job can run without modifying the source."""
    source = open_tables(spark, location)
    grain = source.grain if isinstance(source, Release) else DEFAULT_GRAIN
    warehouse = Warehouse(spark, create_scratch_folder(spark, "sandbox"), grain)
    shallow_clone_tables(warehouse, source, tables)
    return warehouse
