"""Warehouse maintenance: compact tables and list the folders superseded by daily writes."""

from __future__ import annotations

from collections import Counter

from subtide.sources.storage import join, path_and_ancestors
from subtide.sources.tables import Table
from subtide.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, table: Table, max_folders: int = 1) -> int:
    """Compact each period with more than `max_folders` folders into one. Returns the number of periods compacted.

    The table's key index is then rebuilt as a single folder by the next write that needs it.
    """
    with warehouse.change() as txn:
        folder_counts = Counter(folder.period for folder in txn.folders_of(table))
        fragmented_periods = {
            period for period, count in folder_counts.items() if count > max_folders
        }
        if fragmented_periods:
            txn.consolidate(table, fragmented_periods)
        return len(fragmented_periods)


def list_superseded_folders(warehouse: Warehouse, keep_releases: int) -> list[str]:
    """List managed folders that older snapshots reference but the latest `keep_releases` snapshots do not need.

    Nothing is deleted. That is left to the operator, who knows how long readers and audits need old snapshots.
    """
    latest_version = warehouse.current().number
    last_versions = {}
    for version in range(1, latest_version + 1):
        for folders in warehouse.release(version).folders.values():
            last_versions.update(
                {folder.path: version for folder in folders if not folder.external}
            )
    min_version = latest_version - max(keep_releases, 1) + 1
    retained = {
        prefix
        for path, version in last_versions.items()
        if version >= min_version
        for prefix in path_and_ancestors(path)
    }
    return sorted(
        join(warehouse.root, path) for path in last_versions.keys() - retained
    )
