"""Storage root for the tables that jobs maintain."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from fleetjolt.layouts import FRAME_KEY, REPORT_KEY, VEHICLE_DAY_KEY
from fleetjolt.sources.versioned import VersionedTable

SIGNAL_TABLE = "signals"

TABLE_KEYS = {
    "reports": (*REPORT_KEY, "id", "legacy_id"),
    "answers": ("request_id",),
    "backfill_progress": ("backfill", "dev_pre_pro", *VEHICLE_DAY_KEY),
    "assessments": ("prompt_id",),
    "impact_speeds": VEHICLE_DAY_KEY,
    "incidents": VEHICLE_DAY_KEY,
    "frames": FRAME_KEY,
    "alarm_windows": ("warning_id", "vin", "alarm_ts", "seq"),
    "untimely_alarms": ("warning_id", "vin", "alarm_ts"),
    "untimely_readings": ("seq",),
    "late_frame_rows": ("seq",),
}
"""Key columns for each table with upsert semantics."""

DATE_PARTITIONED_TABLES = frozenset(
    "reports answers outbox alerts rejected_requests backfill_progress backfill_alerts"
    " impact_speeds impact_days impact_frames incidents frames alarm_windows"
    " signals rejected_telemetry untimely_alarms untimely_readings late_frame_rows".split()
)
"""Tables that grow over time and are partitioned by ``crash_date``."""

TABLE_SORT_COLUMNS = {SIGNAL_TABLE: ("vin", "ts", "seq")}
"""Sort columns for tables whose files are sorted to enable data skipping."""


@dataclass(frozen=True)
class Store:
    """Named ``VersionedTable``s and streaming checkpoints under one folder accessible to all executors.

    New ``DATE_PARTITIONED_TABLES`` are partitioned by ``period``: 'crash_day', or 'crash_month' for fewer, larger
    files. ``written`` tracks the versions created through this instance, the only ones that retention may delete.
    """

    spark: SparkSession
    folder: str
    period: str = "crash_day"
    written: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def table(self, name: str) -> VersionedTable:
        """Return the named table, which need not exist yet."""
        period = self.period if name in DATE_PARTITIONED_TABLES else None
        key = TABLE_KEYS.get(name, ())
        sort_columns = TABLE_SORT_COLUMNS.get(name, ())
        return VersionedTable(
            self.spark, self.path(name), key, period, sort_columns, self.written
        )

    @classmethod
    def table_at(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Return the store table at the given path."""
        folder, _, name = path.rstrip("/").rpartition("/")
        return cls(spark, folder).table(name)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store's root folder."""
        return f"{self.folder}/{name}"
