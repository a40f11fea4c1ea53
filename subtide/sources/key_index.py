"""Look up which keys of a batch already exist in a table, without shuffling or even scanning the table.

The keys are stored in a separate narrow table that Spark buckets and sorts, so a join shuffles only the batch,
regardless of either side's size. Keys are never pruned by date, because a redelivered row may have a new timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from subtide.operators.joins import with_join_hint
from subtide.sources.storage import StoragePath, join
from subtide.sources.tables import Table
from subtide.sources.warehouse import Transaction, TableSegment


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. These tables are external, so dropping one keeps its files.
    """
    table_name = f"subtide_keys_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class KeyIndex:
    """A table's key index within a transaction. It is committed with the table, and rebuilt from it if missing."""

    def __init__(self, txn: Transaction, table: Table):
        self._draft, self._table = txn, table
        self._folders = txn.folders.get(table.key_index.full_name, [])
        if txn.folders_of(table) and not self._folders:
            self.add(txn.read(table))

    def add(self, df: DataFrame) -> None:
        """Add the keys of newly written rows to the index. The write must not have deleted any keys."""
        txn, table = self._draft, self._table
        if not df.isEmpty():
            load_folder, path = txn.new_load(table.key_index)
            keys_df = df.select(*table.key, txn.period(table).alias("period"))
            writer = keys_df.repartition(txn.key_buckets, *table.key).write.bucketBy(
                txn.key_buckets, *table.key
            )
            with _temp_catalog_table(txn.spark) as table_name:
                writer.sortBy(*table.key).saveAsTable(
                    table_name, "parquet", path=load_folder.absolute()
                )
            self._folders = [*self._folders, TableSegment(path)]
        if self._folders:
            txn.adopt(table.key_index, self._folders)

    @contextmanager
    def matching(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's existing keys, with each `period` they are stored in. Valid only inside the context."""
        txn = self._draft
        key = self._table.key
        index = self._table.key_index
        if not self._folders:
            yield index.empty(txn.spark)
            return
        location = StoragePath(
            txn.spark, join(txn.root, index.layer, index.name)
        ).absolute()
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(key)
        partitions = " ".join(
            f"PARTITION (load = '{segment.path.rpartition('=')[2]}')"
            for segment in self._folders
        )
        batch_keys = batch.select(*key).distinct().repartition(txn.key_buckets, *key)
        with _temp_catalog_table(txn.spark) as table_name:
            txn.spark.sql(
                f"""CREATE TABLE {table_name} ({index.ddl}, load string) USING parquet PARTITIONED BY (load)
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {txn.key_buckets} BUCKETS
                LOCATION '{escaped_location}'"""
            )
            txn.spark.sql(f"ALTER TABLE {table_name} ADD {partitions}")
            yield txn.spark.table(table_name).drop("load").join(
                with_join_hint(batch_keys), list(key), "left_semi"
            )
