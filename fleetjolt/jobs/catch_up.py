"""Reprocess rows quarantined by streaming jobs to complete their output tables.

Only the affected frames or vehicle-days are recomputed from the stored history. Rows are upserted by key, so these
jobs are idempotent. They must not run concurrently with the stream.
"""

from functools import reduce

from pyspark.sql import DataFrame

from fleetjolt.layouts import ALARM_WINDOWS, CRASH_KEY, FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows, merge_rows
from fleetjolt.operators.intervals import join_within
from fleetjolt.operators.keys import Keys, semi_join
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.plans.alarms import get_complete_alarms
from fleetjolt.rules import DEFAULT_RULES, Span
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse


def reprocess_late_frames(store: Store, warehouse: Warehouse) -> None:
    """Recompute every frame that has a row in ``late_frame_rows``."""
    if not store.table("late_frame_rows").exists():
        return
    late_rows = store.table("late_frame_rows").read()
    telemetry = filter_keyed_rows(
        warehouse.telemetry_around(Keys.of(late_rows, CRASH_KEY))
    )
    signals = [
        name for name in late_rows.columns if name not in ("seq", *FRAME_KEY, "reason")
    ]
    store.table("frames").add(
        merge_rows(
            semi_join(telemetry, late_rows, FRAME_KEY), signals, last_seq="max(seq)"
        )
    )


def reprocess_alarm_windows(
    store: Store, warehouse: Warehouse, window: Span = DEFAULT_RULES.window
) -> None:
    """Rejoin alarms to telemetry for every vehicle-day in ``untimely_alarms`` or ``untimely_readings``."""
    quarantine_tables = [
        table
        for table in map(store.table, ("untimely_alarms", "untimely_readings"))
        if table.exists()
    ]
    if not quarantine_tables:
        return
    affected_keys = Keys.of(
        reduce(
            DataFrame.union,
            (table.read().select(VEHICLE_DAY_KEY) for table in quarantine_tables),
        ),
        CRASH_KEY,
    )
    alarms = prepare_lookup(
        affected_keys.select(
            get_complete_alarms(warehouse.read("crash_alarms"))
        ).distinct()
    )
    telemetry = filter_keyed_rows(
        affected_keys.select(warehouse.telemetry_around(affected_keys))
    )
    matches = join_within(
        telemetry.drop("warning_id"), alarms, VEHICLE_DAY_KEY, "alarm_ts", window
    )
    store.table("alarm_windows").add(matches.select(*ALARM_WINDOWS).distinct())
