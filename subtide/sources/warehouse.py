"""A warehouse of plain Parquet folders, updated using the write-audit-publish pattern.

A job writes its output to new folders, optionally validates it, and then commits a *snapshot*: a small JSON manifest
that lists the segments of every table. Commits are atomic across tables, and a failed or interrupted job leaves the
latest snapshot unchanged. Committed files are never modified or deleted.

    <root>/releases/0000000007.json
    <root>/<layer>/<table>/load=<id>/[<date column or period>=<first day>/]part-*.parquet
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtide.errors import SubtideError, WriteConflictError
from subtide.functions.dates import period_start
from subtide.sources.storage import (
    StoragePath,
    ManagedFolder,
    join,
    path_and_ancestors,
    path_of_uri,
)
from subtide.sources.tables import Table

# Supported partition grains, each with its maximum length in days.
GRAINS = {"day": 1, "week": 7, "month": 31}
DEFAULT_GRAIN = "month"

# The column that `Snapshot.locate` adds for each row's source file path.
FILE = "_file"


class TableSegment(NamedTuple):
    """A subset of a table's data: a folder, or a single file from a folder whose other files were rewritten.

    `period` is the start date of its partition, or None if its rows may belong to any partition. The path is relative
    to the warehouse root, unless the segment is `external` (stored outside the warehouse).
    """

    path: str
    period: str | None = None
    external: bool = False


class Release:
    """A point-in-time view of all tables in a warehouse."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = version
        self.grain: str = manifest["grain"]
        self.key_buckets: int = (
            manifest.get("key_buckets") or spark.sparkContext.defaultParallelism
        )
        self.stream_batches: dict[str, int] = dict(manifest["stream_batches"])
        self.folders = {
            name: [TableSegment(*entry) for entry in entries]
            for name, entries in manifest["tables"].items()
        }
        self._opened: dict[tuple, DataFrame] = {}

    def contents(self) -> dict:
        """Return the contents of the snapshot's manifest."""
        layout = {"grain": self.grain, "key_buckets": self.key_buckets}
        return layout | {"stream_batches": self.stream_batches, "tables": self.folders}

    def exists(self, table: Table) -> bool:
        return table.full_name in self.folders

    def has_rows(self, table: Table) -> bool:
        return (
            bool(self.folders.get(table.full_name)) and not self.read(table).isEmpty()
        )

    def read(self, table: Table) -> DataFrame:
        """Read a full table. The file listing is cached, since data files are immutable."""
        cache_key = table, tuple(self.folders_of(table))
        if cache_key not in self._opened:
            self._opened[cache_key] = self._scan(
                table, map(self._path, self.folders_of(table))
            )
        return self._opened[cache_key]

    def read_periods(self, table: Table, periods: Collection[str]) -> DataFrame:
        """Read the segments of a table that may contain rows in the given partitions."""
        return self._scan(table, self._paths_of(table, periods))

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read the segments of a table that may contain rows dated on or after `start_date`."""
        return self.read_periods(table, self.periods_since(table, start_date))

    def locate(self, table: Table, periods: Collection[str]) -> DataFrame:
        """Like `read_periods`, but include each row's source file path in the `FILE` column."""
        return self._scan(table, self._paths_of(table, periods), with_file=True)

    def read_unshared(self, table: Table, other: Release) -> DataFrame:
        """Read the table's files that are not in the `other` snapshot. After an append, these hold just the new rows."""
        ours = set(self.folders_of(table))
        theirs = set(other.folders.get(table.full_name, ()))
        added, removed = (
            self._files(table, map(self._path, segments))
            for segments in (ours - theirs, theirs - ours)
        )
        return self._scan(table, added - removed)

    def period(self, table: Table) -> Column:
        """Return each row's partition start date as a string column, or null if the table is unpartitioned."""
        return (
            period_start(table.dated_by, self._grain_of(table))
            if table.dated_by
            else F.lit(None)
        ).cast("string")

    def periods_of(self, table: Table, df: DataFrame) -> set[str]:
        """Collect the table partitions that the rows of `df` belong to. Their count is bounded by the date range."""
        if table.dated_by is None:
            return set()
        return {
            period for (period,) in df.select(self.period(table)).distinct().collect()
        }

    def periods_since(self, table: Table, start_date: date) -> set[str]:
        """Return the table's existing partitions that may contain rows dated on or after `start_date`."""
        cutoff = str(start_date - timedelta(days=GRAINS[self._grain_of(table)]))
        return {
            segment.period
            for segment in self.folders_of(table)
            if segment.period and segment.period > cutoff
        }

    def lend(self, table: Table) -> list[TableSegment]:
        """Return a table's segments as external references that another warehouse can pass to `adopt`."""
        root = StoragePath(self.spark, self.root).absolute()
        return [
            s if s.external else TableSegment(join(root, s.path), s.period, True)
            for s in self.folders_of(table)
        ]

    def folders_of(self, table: Table) -> list[TableSegment]:
        if not self.exists(table):
            raise SubtideError(
                f"the warehouse at {self.root} has no table {table.full_name}"
            )
        return self.folders[table.full_name]

    def _grain_of(self, table: Table) -> str:
        return "day" if table.partitioned_by_date else self.grain

    def _path(self, segment: TableSegment) -> str:
        return segment.path if segment.external else join(self.root, segment.path)

    def _paths_of(self, table: Table, periods: Collection[str]) -> list[str]:
        return [
            self._path(s)
            for s in self.folders_of(table)
            if s.period is None or s.period in periods
        ]

    def _files(self, table: Table, paths: Iterable[str]) -> set[str]:
        return set(map(path_of_uri, self._scan(table, paths).inputFiles()))

    def _scan(
        self, table: Table, paths: Iterable[str], with_file: bool = False
    ) -> DataFrame:
        # Spark's partition discovery needs a single base path per read, and external segments have their own.
        paths_by_base = defaultdict(list)
        for path in paths:
            paths_by_base[
                path.rpartition("/load=")[0] if table.partitioned_by_date else ""
            ].append(path)
        if not paths_by_base:
            return table.empty(self.spark).withColumns(
                {FILE: F.lit("")} if with_file else {}
            )
        columns = (
            [*table.columns, F.col("_metadata.file_path").alias(FILE)]
            if with_file
            else table.columns
        )

        def scan(base: str) -> DataFrame:
            reader = self.spark.read.schema(
                f"{table.ddl}, load string" if base else table.ddl
            )
            return (
                (reader.option("basePath", base) if base else reader)
                .parquet(*paths_by_base[base])
                .select(*columns)
            )

        return reduce(DataFrame.union, map(scan, paths_by_base))


class Transaction(Release):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Release):
        super().__init__(base.spark, base.root, base.number + 1, base.contents())
        self.base = base
        self._loads: list[ManagedFolder] = []

    def create(self, tables: Iterable[Table]) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self.folders.setdefault(table.full_name, [])

    def truncate(self, table: Table) -> None:
        self.adopt(table, [])

    def adopt(self, table: Table, segments: list[TableSegment]) -> None:
        """Replace a table's contents with existing Parquet data. The files are referenced, never copied or modified.

        Like every write, this invalidates the table's key index. Only a write that knows the new keys restores it.
        """
        self.folders[table.full_name] = segments
        if self.exists(table.key_index):
            self.folders[table.key_index.full_name] = []

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self._write(table, df, keep=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the written rows."""
        return self._scan(
            table, map(self._path, self._write(table, df, keep=self.folders_of(table)))
        )

    def consolidate(self, table: Table, periods: Collection[str]) -> None:
        """Compact each of the given partitions into a single folder."""
        unchanged = [
            s
            for s in self.folders_of(table)
            if s.period is not None and s.period not in periods
        ]
        self._write(table, self.read_periods(table, periods), keep=unchanged)

    def rewrite(
        self,
        table: Table,
        matched_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files that contain `matched_df` (rows from `locate`), applying `transform` to all their rows.

        No other files are read, even within the same partition.
        """
        segments = {
            ref.path: segment
            for ref, segment in zip(
                self.lend(table), self.folders_of(table), strict=True
            )
        }

        def find_segment_path(file: str) -> str:
            return next(path for path in path_and_ancestors(file) if path in segments)

        affected_files = {
            path_of_uri(uri) for (uri,) in matched_df.select(FILE).distinct().collect()
        }
        affected_segment_paths = set(map(find_segment_path, affected_files))
        keep = [
            segment
            for seg_path, segment in segments.items()
            if seg_path not in affected_segment_paths
        ]
        for file in sorted(self._files(table, affected_segment_paths) - affected_files):
            seg_path = find_segment_path(file)
            keep.append(
                segments[seg_path]._replace(
                    path=segments[seg_path].path + file.removeprefix(seg_path)
                )
            )
        self._write(table, transform(self._scan(table, affected_files)), keep)

    def new_load(self, table: Table) -> tuple[ManagedFolder, str]:
        """Allocate a new load folder for a table and return it with its path relative to the warehouse root."""
        load_folder = ManagedFolder(
            self.spark, join(self.root, table.layer, table.name), "load", separator="="
        )
        self._loads.append(load_folder)
        return load_folder, join(table.layer, table.name, load_folder.name)

    def discard(self) -> None:
        """Roll back the transaction by deleting the folders it wrote."""
        for load_folder in self._loads:
            load_folder.remove()

    def _write(
        self, table: Table, df: DataFrame, keep: list[TableSegment]
    ) -> list[TableSegment]:
        load_folder, path = self.new_load(table)
        df = table.conform(df)
        if table.dated_by is None:
            load_folder.write_parquet(df)
            new_segments = [TableSegment(path)]
        else:
            partition_col = table.dated_by if table.partitioned_by_date else "period"
            output_df = df.withColumn(
                partition_col, period_start(table.dated_by, self._grain_of(table))
            )
            # Rebalancing splits skewed partitions across tasks and coalesces small ones, producing evenly sized files.
            load_folder.write_parquet(
                output_df.hint("rebalance", partition_col), partition_col
            )
            names = [
                name
                for name in load_folder.names()
                if name.startswith(f"{partition_col}=")
            ]
            new_segments = [
                TableSegment(join(path, name), name.removeprefix(f"{partition_col}="))
                for name in names
            ]
        if not new_segments:
            load_folder.remove()
        self.adopt(table, keep + new_segments)
        return new_segments


class Warehouse:
    """A warehouse under one root folder.

    `grain` is the partition granularity of time-partitioned tables. `key_buckets` is the number of key index buckets,
    and therefore of lookup tasks; it defaults to the cluster's core count. Both are fixed by the first commit. Only one
    application may write at a time, but its threads may update different tables concurrently.
    """

    _lock = threading.RLock()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = DEFAULT_GRAIN,
        key_buckets: int | None = None,
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
        self.spark = spark
        self.root = root
        manifest_files = [
            name
            for name in StoragePath(spark, join(root, "releases")).names()
            if name.endswith(".json")
        ]
        if manifest_files:
            self._latest = self.release(int(manifest_files[-1].removesuffix(".json")))
        else:
            manifest = {
                "grain": grain,
                "key_buckets": key_buckets,
                "stream_batches": {},
                "tables": {},
            }
            self._latest = Release(spark, root, 0, manifest)

    def release(self, version: int) -> Release:
        """Load a snapshot by version, for time travel queries."""
        return Release(
            self.spark,
            self.root,
            version,
            json.loads(self._release_file(version).read_text()),
        )

    def current(self) -> Release:
        """Return the latest snapshot."""
        with self._lock:
            while self._release_file(self._latest.number + 1).exists():
                self._latest = self.release(self._latest.number + 1)
            return self._latest

    def read(self, table: Table) -> DataFrame:
        """Read a full table from the latest snapshot."""
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        txn = Transaction(self.current())
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        self._publish(txn)

    def create(self, *tables: Table) -> None:
        """Create and commit empty tables if they do not already exist. Existing tables are unchanged."""
        with self.change() as txn:
            txn.create(tables)

    def _publish(self, txn: Transaction) -> None:
        base = txn.base
        updates = {
            name: segments
            for name, segments in txn.folders.items()
            if segments != base.folders.get(name)
        }
        new_batches = dict(txn.stream_batches.items() - base.stream_batches.items())
        if not updates and not new_batches:
            return
        with self._lock:
            merged = Transaction(self.current())
            has_conflict = any(
                merged.folders.get(name) != base.folders.get(name) for name in updates
            )
            merged.folders.update(updates)
            merged.stream_batches.update(new_batches)
            if has_conflict or not self._release_file(merged.number).create_text(
                json.dumps(merged.contents())
            ):
                txn.discard()
                raise WriteConflictError(
                    f"another writer published first; {', '.join(sorted(updates))} not changed"
                )

    def _release_file(self, version: int) -> StoragePath:
        return StoragePath(
            self.spark, join(self.root, "releases", f"{version:010d}.json")
        )
