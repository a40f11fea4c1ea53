"""Shared streaming utilities: the file source, stateful deduplication, and an exactly-once warehouse sink."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtide.errors import SubtideError
from subtide.operators.joins import union_by_name
from subtide.sources.folders import TableFolder
from subtide.sources.scratch import staged
from subtide.sources.storage import join
from subtide.sources.tables import ActivityType
from subtide.sources.warehouse import Transaction, Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_TOTAL_DELIVERIES_COLUMN = "_delivered_ever"


@dataclass(frozen=True)
class Inbox:
    """The landing directory for incoming files, with trigger and rate limit settings.

    `root` contains `incoming_events.parquet` and the other input directories. With an `interval` such as "5 minutes",
    a stream runs until stopped. Without one, it processes the available files and exits, which suits scheduled jobs.
    `state_partitions` defaults to the session's shuffle partition count and cannot change after a stream's first start.
    """

    root: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def deliveries(self, spark: SparkSession, activity: ActivityType) -> DataFrame:
        """Read one activity type as a stream, including files in subdirectories."""
        reader = spark.readStream.schema(activity.incoming.schema).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(TableFolder(spark, self.root).path_of(activity.incoming))

    def complete_deliveries(
        self, spark: SparkSession, activity: ActivityType
    ) -> DataFrame:
        """Read one activity type as a stream, dropping rows with a null in any required column."""
        return self.deliveries(spark, activity).dropna(subset=activity.stored.required)


def with_delivery_counts(stream: DataFrame, *key: str) -> DataFrame:
    """Return the stream's rows plus one row per key in each batch, holding that key's cumulative delivery count.

    Only the counts are kept in Spark's state store. `first_deliveries` uses them to deduplicate.
    """
    return union_by_name(
        [stream, stream.groupBy(*key).agg(F.count("*").alias(_TOTAL_DELIVERIES_COLUMN))]
    )


def first_deliveries(batch: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a batch from `with_delivery_counts`, returning the row with the lowest `arrival_id` per new key.

    A key is new if all its deliveries so far are in this batch. `dropDuplicates` would keep an arbitrary one of them.
    """
    payload_columns = [
        name for name in batch.columns if name not in (*key, _TOTAL_DELIVERIES_COLUMN)
    ]
    first_per_key = batch.groupBy(*key).agg(
        F.min_by(F.struct(*payload_columns), "arrival_id").alias("_first"),
        (F.count("arrival_id") == F.max(_TOTAL_DELIVERIES_COLUMN)).alias("_is_new"),
    )
    return first_per_key.where("_is_new").select(*key, "_first.*")


def apply_batch_once(
    warehouse: Warehouse,
    name: str,
    batch: DataFrame,
    batch_id: int,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Run `process_batch` and commit its writes atomically with the batch ID, skipping an already committed batch.

    Spark replays the last batch after a failure. The stored batch ID makes the replay idempotent.
    """
    # Materialize the batch even on a replay, because evaluating it is what commits Spark's state store.
    with staged(
        batch, read_with=warehouse.spark
    ) as staged_batch, warehouse.change() as draft:
        last_committed_id = draft.stream_batches.get(name, -1)
        if batch_id not in (last_committed_id, last_committed_id + 1):
            raise SubtideError(
                f"stream {name} is at batch {batch_id}, but the warehouse has batch {last_committed_id}"
            )
        if batch_id > last_committed_id:
            process_batch(draft, staged_batch)
            draft.stream_batches[name] = batch_id


def start_stream(
    warehouse: Warehouse,
    inbox: Inbox,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> StreamingQuery:
    """Start or resume the stream called `name`. Its checkpoint is stored with its output, under the warehouse root."""
    trigger = (
        {"availableNow": True}
        if inbox.interval is None
        else {"processingTime": inbox.interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join(warehouse.root, "checkpoints", name))
        .trigger(**trigger)
        .foreachBatch(
            lambda batch, batch_id: apply_batch_once(
                warehouse, name, batch, batch_id, process_batch
            )
        )
    )
    with _state_store_config(warehouse.spark, inbox.state_partitions):
        return writer.start()


def await_streams(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    running = queries if isinstance(queries, list) else [queries]
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _state_store_config(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state store settings while a query starts, which is when it copies the session config.

    State that never expires must stay off the heap, so RocksDB is used unless the session configures another provider.
    """
    with _QUERY_START_LOCK:
        overrides = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
