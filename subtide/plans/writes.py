"""Table writes that respect primary keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from subtide.operators.constraints import enforce_constraints, row_counts
from subtide.operators.keyed import filter_new_rows, upsert_by_key, filter_by_batch_keys
from subtide.session import map_in_parallel, run_in_parallel
from subtide.sources.key_index import KeyIndex
from subtide.sources.tables import Table
from subtide.sources.warehouse import Transaction, Release

# Builds the DataFrames of downstream tables from an upstream table's DataFrame.
Derivation = Callable[[DataFrame], Mapping[Table, DataFrame]]


def _needs_index(table: Table) -> bool:
    """Return whether key lookups need an index. A key that includes the date column already identifies its partition."""
    return table.dated_by not in table.key


def insert_if_absent(
    draft: Transaction, table: Table, batch: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is not in the table and return them as written. Existing rows are never updated.

    If the batch may contain duplicate keys, pass `order` to keep the first row per key. The batch is read twice, so
    stage it if it is expensive to compute.
    """
    draft.create([table])
    if not _needs_index(table):
        return draft.append(
            table,
            filter_new_rows(
                batch, lookup_stored_rows(draft, table, batch), table.key, order
            ),
        )
    index = KeyIndex(draft, table)
    with index.matching(batch) as existing_keys_df:
        inserted_df = draft.append(
            table, filter_new_rows(batch, existing_keys_df, table.key, order)
        )
    index.add(inserted_df)
    return inserted_df


def lookup_stored_rows(draft: Transaction, table: Table, batch: DataFrame) -> DataFrame:
    """Return stored rows matching the batch's keys, in `Snapshot.locate` format. Only their partitions are scanned."""
    if not draft.folders_of(table):
        partitions = set()
    elif _needs_index(table):
        with KeyIndex(draft, table).matching(batch) as existing_keys_df:
            partitions = {
                partition
                for (partition,) in existing_keys_df.select("period")
                .distinct()
                .collect()
            }
    else:
        partitions = draft.periods_of(table, batch)
    return filter_by_batch_keys(draft.locate(table, partitions), batch, table.key)


def upsert(
    draft: Transaction,
    table: Table,
    updates: DataFrame,
    superseded: DataFrame | None = None,
) -> None:
    """Insert rows with new keys and fully replace matching rows. Only files containing a replaced row are rewritten.

    `updates` must have one row per key. It is read several times, so stage it if it is expensive to compute. If the
    result of `lookup_stored_rows` is already available, pass it as `superseded` to avoid a second lookup.
    """
    draft.create([table])
    updates = table.conform(updates)
    superseded = (
        lookup_stored_rows(draft, table, updates) if superseded is None else superseded
    )
    index = KeyIndex(draft, table) if _needs_index(table) else None
    draft.rewrite(
        table,
        superseded,
        lambda existing_df: upsert_by_key(existing_df, updates, table.key),
    )
    if index:
        index.add(updates)


def replace_tables(draft: Transaction, table_dfs: Mapping[Table, DataFrame]) -> None:
    """Overwrite multiple tables in parallel."""
    map_in_parallel(
        draft.spark, lambda table: draft.replace(table, table_dfs[table]), table_dfs
    )


def audit_tables(snapshot: Release, tables: Sequence[Table]) -> dict[str, int]:
    """Validate the stored tables and return their row counts. Raises on duplicate keys or nulls in required columns."""
    counts = map_in_parallel(
        snapshot.spark,
        lambda t: enforce_constraints(snapshot.read(t), t.full_name, t.key, t.required),
        tables,
    )
    return {table.name: count for table, count in zip(tables, counts, strict=True)}


def rebuild_tables(
    draft: Transaction,
    table_dfs: Mapping[Table, DataFrame],
    derivations: Mapping[Table, Derivation],
) -> dict[str, int]:
    """Overwrite and audit the given tables and their downstream tables, and return the row counts.

    `derivations` builds downstream tables from the written data. Each table waits only for its upstream table, so a
    slow write does not block unrelated audits.
    """

    def rebuild(table: Table) -> dict[str, int]:
        draft.replace(table, table_dfs[table])
        downstream_dfs = (
            derivations[table](draft.read(table)) if table in derivations else {}
        )
        table_counts, downstream_counts = run_in_parallel(
            draft.spark,
            lambda: audit_tables(draft, [table]),
            lambda: rebuild_tables(draft, downstream_dfs, derivations),
        )
        return table_counts | downstream_counts

    return {
        name: count
        for counts in map_in_parallel(draft.spark, rebuild, table_dfs)
        for name, count in counts.items()
    }


def count_table_rows(snapshot: Release, tables: Iterable[Table]) -> dict[str, int]:
    """Return the row count of each stored table, keyed by table name."""
    return dict(
        row_counts({table.name: snapshot.read(table) for table in tables}).collect()
    )
