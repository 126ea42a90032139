"""Compaction and cleanup that keep the folder count of a long-running stream's tables bounded."""

from collections import deque
from itertools import islice

from fleetjolt.sources.files import remove_folder
from fleetjolt.sources.shelves import iter_newest_first
from fleetjolt.sources.store import Store
from fleetjolt.sources.versioned import VersionedTable

MAX_TABLE_VERSIONS = 50
"""A table is compacted once it has more new versions than this. Only the days they touched are rewritten."""

GRACE_BATCHES = 20
"""Number of batches to retain a superseded version, so that in-flight readers can finish."""


class Retention:
    """Compacts the given tables and deletes superseded versions written by this run.

    Versions written by other runs are never deleted, and only the most recent are inspected; the ``compact`` command
    does a full listing.
    """

    def __init__(self, store: Store, *table_names: str) -> None:
        self._store = store
        self._tables = [store.table(name) for name in table_names]
        self._superseded: deque[set[str]] = deque()

    def after_batch(self) -> None:
        """Compact tables as needed and delete superseded versions whose grace period has expired."""
        for table in filter(_needs_compaction, self._tables):
            table.compact()
        self._superseded.append(
            {
                folder
                for table in self._tables
                for folder in _list_own_superseded_folders(table)
            }
        )
        if len(self._superseded) > GRACE_BATCHES:
            for folder in self._superseded.popleft() & self._store.written:
                remove_folder(self._store.spark, folder)
                self._store.written.remove(folder)


def _needs_compaction(table: VersionedTable) -> bool:
    recent = list(
        islice(iter_newest_first(table.spark, table.path), MAX_TABLE_VERSIONS + 1)
    )
    return len(recent) > MAX_TABLE_VERSIONS and not any(
        version.endswith("-compacted") for version in recent
    )


def _list_own_superseded_folders(table: VersionedTable) -> list[str]:
    prefix = f"{table.path}/"
    return table.superseded_folders(
        path.removeprefix(prefix) for path in table.written if path.startswith(prefix)
    )
