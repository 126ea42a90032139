"""Versioned result tables with atomic writes on plain Parquet."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetjolt.functions.times import normalize_date
from fleetjolt.operators.keys import Keys, with_key_struct
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.sources.files import is_file, matching_names, read_text, write_text
from fleetjolt.sources.shelves import next_folder_path, iter_newest_first

PARTITION_PERIODS = {"crash_day": 1, "crash_month": 100}
"""Supported partition columns, mapped to the divisor that derives each from ``crash_date``."""


class _TableSnapshot(NamedTuple):
    """A table's latest version and the versions in each partition, oldest first.

    An unpartitioned table has a single partition named ''.
    """

    version: str
    schema: dict
    period: str | None
    partitions: dict[str, list[str]]


@dataclass(frozen=True)
class VersionedTable:
    """A table in which every write creates a new, numbered Parquet folder.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so failed writes are invisible. Nothing is
    overwritten, so a job may read the table it is writing to. The table consists of its latest full version plus
    all later versions. With a ``key`` (SQL expressions, compared null-safely), added rows are upserted, so an
    update only writes the changed rows.

    With a ``period``, every version is partitioned by ``crash_date``, which must be the same for all rows of a key.
    Lookups and compaction then touch only the relevant partitions. Files are sorted by ``order``, using
    ``sorting_tasks`` tasks if set and the session default otherwise.

    Concurrent writers are not supported. Created version folders are tracked in ``written``.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    period: str | None = None
    order: Sequence[str] = ()
    written: set[str] = field(default_factory=set)
    sorting_tasks: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._contents().version)

    def read(self, dates: Sequence[int] | None = None) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes.

        If ``dates`` (``normalize_date`` values) are given, read only the partitions that contain them.
        """
        return self._rows(self._contents(dates))

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the current snapshot, or return ``initial`` if the table does not exist yet."""
        return self.read() if self.exists() else initial

    def lookup(self, keys: Keys) -> DataFrame:
        """Return the current rows matching ``keys``, whose values must not change across updates."""
        return self._rows(self._contents(keys.dates), keys)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "full")

    def add(self, df: DataFrame) -> DataFrame:
        """Append or upsert ``df``, which must have at most one row per key, and return the written rows."""
        return self._write(df, "added")

    def unseen(self, df: DataFrame, key: Sequence[str] | Keys) -> DataFrame:
        """Anti-join ``df`` against the table on ``key``. Pass ``Keys`` covering ``df`` to avoid recomputing them."""
        if not self.exists():
            return df
        keys = key if isinstance(key, Keys) else Keys.of(df, key)
        existing_keys = with_key_struct(self.lookup(keys), keys.key).select("_key")
        return (
            with_key_struct(df, keys.key)
            .join(existing_keys.hint("merge"), "_key", "left_anti")
            .drop("_key")
        )

    def add_unseen(self, df: DataFrame, key: Sequence[str] | Keys) -> DataFrame:
        """Insert only the rows whose key is not yet in the table, making the write idempotent."""
        return self.add(self.unseen(df, key))

    def compact(self, max_versions: int = 1) -> None:
        """Compact all partitions with more than ``max_versions`` active versions into a single version."""
        snapshot = self._contents()
        if to_compact := {
            name: versions
            for name, versions in snapshot.partitions.items()
            if len(versions) > max_versions
        }:
            self._write(
                self._rows(snapshot._replace(partitions=to_compact)), "compacted"
            )

    def versions(self) -> list[str]:
        """List the relative paths of all versions, oldest first. Reads and writes do not need this full listing."""
        return sorted(iter_newest_first(self.spark, self.path))

    def superseded_folders(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List obsolete version folders for retention to delete, oldest first, optionally limited to ``candidates``."""
        latest_version, _, _, partitions = self._contents()
        unreferenced = set(
            self.versions() if candidates is None else candidates
        ).difference(*partitions.values())
        return [
            f"{self.path}/{version}"
            for version in sorted(unreferenced)
            if version < latest_version
        ]

    def _contents(self, dates: Sequence[int] | None = None) -> _TableSnapshot:
        """Load the latest snapshot. Each version records the previous table state, so older ones need not be listed."""
        candidates = iter_newest_first(self.spark, self.path)
        if not (
            version := next(
                (
                    v
                    for v in candidates
                    if is_file(self.spark, f"{self.path}/{v}/_SUCCESS")
                ),
                "",
            )
        ):
            return _TableSnapshot("", {}, self.period, {})
        schema, period, partitions = json.loads(
            read_text(self.spark, f"{self.path}/{version}/_table.json")
        )
        for name in (
            matching_names(self.spark, f"{self.path}/{version}", "*=*")
            if period
            else [""]
        ):
            partitions[name] = (
                [version]
                if version.endswith("-compacted")
                else [*partitions.get(name, []), version]
            )
        if period and dates is not None:
            requested_partitions = {
                f"{period}={date // PARTITION_PERIODS[period]}" for date in dates
            }
            partitions = {
                name: versions
                for name, versions in partitions.items()
                if name in requested_partitions
            }
        return _TableSnapshot(version, schema, period, partitions)

    def _rows(self, snapshot: _TableSnapshot, keys: Keys | None = None) -> DataFrame:
        if not snapshot.version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        version_path_expr = f"substring_index(_metadata.file_path, '/', {-3 if snapshot.period else -2})"

        def scan(folders: list[str]) -> DataFrame:
            df = self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
                *folders
            )
            df = df.selectExpr(
                "*", f"bigint(substring_index({version_path_expr}, '-', 1)) AS _version"
            )
            return keys.select(df) if keys else df

        direct_paths, merge_paths = [], []
        for name, versions in snapshot.partitions.items():
            (merge_paths if self.key and len(versions) > 1 else direct_paths).extend(
                f"{self.path}/{v}/{name}" for v in versions
            )
        df = (
            scan(direct_paths).union(
                first_per_key(scan(merge_paths), self.key, "_version DESC")
            )
            if merge_paths
            else scan(direct_paths)
        )
        return df.drop("_version")

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        _, _, period, previous_partitions = self._contents()
        folder = f"{self.path}/{next_folder_path(next(iter_newest_first(self.spark, self.path), None), kind)}"
        writer = df.write
        if period:
            period_df = df.selectExpr(
                "*",
                f"{normalize_date('crash_date')} div {PARTITION_PERIODS[period]} AS {period}",
            )
            range_args = (
                [self.sorting_tasks, period] if self.sorting_tasks else [period]
            )
            repartitioned_df = (
                period_df.repartitionByRange(*range_args, *self.order)
                if self.order
                else period_df.hint("rebalance", period)
            )
            writer = repartitioned_df.sortWithinPartitions(
                period, *self.order
            ).write.partitionBy(period)
        metadata = [
            df.schema.jsonValue(),
            period,
            {} if kind == "full" else previous_partitions,
        ]
        write_text(self.spark, f"{folder}/_table.json", json.dumps(metadata))
        self.written.add(folder)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode(
            "append"
        ).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )
