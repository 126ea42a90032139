"""Raw telemetry storage optimized for reading a single vehicle-day.

Uploaded VINs have inconsistent case, and a predicate on ``upper(vin)`` cannot be pushed down, so VINs are uppercased on
write. Data is partitioned by day, and each file holds a sorted, contiguous range of VINs, so Parquet statistics prune
nearly every file, row group and page.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns, literal
from fleetjolt.functions.times import INVALID_DATE_PARTITION
from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.operators import slices
from fleetjolt.operators.bloom import KeyFilter
from fleetjolt.operators.frames import HAS_FRAME_KEY, normalize_vin
from fleetjolt.operators.keys import Keys
from fleetjolt.operators.materialize import materialize_with_metrics
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.sources.store import SIGNAL_TABLE, Store
from fleetjolt.sources.vehicles import Vehicles

_RECORD_KEY = ("seq", "crash_date")
_MISSING_KEY_CASES = " ".join(
    f"WHEN {name} IS NULL THEN 'no_{name}'" for name in FRAME_KEY
)


@dataclass(frozen=True)
class SignalStore:
    """Access to a store's ``signals`` and ``rejected_telemetry`` tables."""

    store: Store

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Ingest new records and return row count reconciliation per vehicle and day, including null keys.

        Rows are deduplicated by ``seq`` and ``crash_date`` within and across loads, so loading is idempotent. Records
        missing a VIN, date or timestamp are quarantined with a ``reason``. Only the VIN is modified.

        ``received_rows`` is the sum of ``repeated_rows``, ``quarantined_rows`` and ``stored_rows``. The last two, and
        the stored records' ``frames``, ``impact_rows``, ``first_ts``, ``last_ts`` and ``last_seq``, are computed from
        the files written by this load.
        """
        df = normalize_vin(raw_df)
        invalid_df = df.filter(f"NOT ({HAS_FRAME_KEY})").selectExpr(
            "*", f"CASE {_MISSING_KEY_CASES} END AS reason"
        )
        rejected_table = self.store.table("rejected_telemetry")
        signal_table = self.store.table(SIGNAL_TABLE)
        if (row_count := raw_df.count()) > slices.ROWS_PER_TASK:
            signal_table = replace(
                signal_table,
                sorting_tasks=slices.compute_task_count(self.store.spark, row_count),
            )
        quarantined_df = rejected_table.add_unseen(
            first_per_key(invalid_df, _RECORD_KEY, "ts"), _RECORD_KEY
        )
        stored_df = signal_table.add_unseen(
            _deduplicate_records(df.filter(HAS_FRAME_KEY)), _RECORD_KEY
        )
        return _reconcile_row_counts(df, quarantined_df, stored_df)

    def vehicle_day(self, vin: str, crash_date: int) -> DataFrame:
        """Return the records for one vehicle and day, matching the VIN case-insensitively."""
        df = self.store.table(SIGNAL_TABLE).read([crash_date, INVALID_DATE_PARTITION])
        return df.filter(f"crash_date = {crash_date:d} AND vin = upper({literal(vin)})")

    def around(self, crashes: Keys) -> DataFrame:
        """Return the records for the vehicle-days in ``crashes``, plus any others that the scan cannot prune."""
        df = crashes.bounded(self.store.table(SIGNAL_TABLE).read(crashes.dates))
        return df.filter(Vehicles.of(crashes).in_capitals)


def _deduplicate_records(df: DataFrame) -> DataFrame:
    """Keep one row per record key. A key-only pass finds the duplicates, so few other rows are shuffled."""
    duplicate_keys, metrics = materialize_with_metrics(
        df.groupBy(*_RECORD_KEY).count().filter("count > 1"), keys="count(*)"
    )
    if not metrics["keys"]:
        return df
    key_filter = KeyFilter.of(duplicate_keys, _RECORD_KEY, metrics["keys"])
    return key_filter.rejects(df, _RECORD_KEY).union(
        first_per_key(key_filter.sift(df, _RECORD_KEY), _RECORD_KEY, "ts")
    )


def _reconcile_row_counts(
    received_df: DataFrame, quarantined_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    frame_aggs = columns(
        stored="count(*)", impacts="count_if(impctevntsts = 1)", seq="max(seq)"
    )
    dfs = [
        received_df.selectExpr(*VEHICLE_DAY_KEY, "true AS received"),
        quarantined_df.selectExpr(*VEHICLE_DAY_KEY, "true AS quarantined"),
        stored_df.groupBy(FRAME_KEY).agg(*frame_aggs),
    ]
    totals = columns(
        received_rows="count(received)",
        repeated_rows="count(received) - count(quarantined) - coalesce(sum(stored), 0)",
        quarantined_rows="count(quarantined)",
        stored_rows="coalesce(sum(stored), 0)",
        frames="count(ts)",
        impact_rows="coalesce(sum(impacts), 0)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        last_seq="max(seq)",
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(VEHICLE_DAY_KEY)
        .agg(*totals)
    )
