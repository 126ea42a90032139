"""Streaming jobs that correlate alarms with telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fleetjolt.functions.text import vin_suffix
from fleetjolt.layouts import ALARM_WINDOWS, FRAME_KEY, VEHICLE_DAY_KEY, to_ddl
from fleetjolt.operators.frames import filter_keyed_rows
from fleetjolt.operators.intervals import (
    BUCKET_COLUMN,
    with_time_bucket,
    explode_span_buckets,
)
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans.alarms import EVENT_KEY, get_complete_alarms
from fleetjolt.plans.incidents import IS_IMPACT
from fleetjolt.rules import DEFAULT_RULES, Span
from fleetjolt.sources.store import Store
from fleetjolt.streaming.bundles import bundle_readings, explode_bundles
from fleetjolt.streaming.lateness import Lateness, with_event_time
from fleetjolt.streaming.quarantine import start_with_quarantine
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import start

ATTACHED_SIGNALS = ("impctevntsts", "vehspd", "lonaccr", "lataccr")

JOIN_SALTS = 8
"""Number of salts per time bucket. Always applied, because a streaming join cannot split skewed keys at runtime."""


def start_alarm_telemetry_join(
    alarms: DataFrame,
    telemetry: DataFrame,
    store: Store,
    lateness: Lateness | str | None = None,
    window: Span = DEFAULT_RULES.window,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Join each alarm to its readings within ``window`` and upsert the matches into ``alarm_windows``.

    Either side may arrive first. Alarms and readings stay in state until no match can arrive within ``lateness``, or
    indefinitely if it is unset. Matches are not kept in state, as the table key deduplicates them. With ``lateness``
    set, late and future-dated rows are quarantined in ``untimely_alarms`` and ``untimely_readings``.
    """
    lateness = Lateness.of(lateness)
    valid_readings = filter_keyed_rows(telemetry).select(
        "seq", *FRAME_KEY, *ATTACHED_SIGNALS
    )
    valid_alarms = get_complete_alarms(alarms)
    use_bundles = bool(lateness and lateness.in_order)
    join_input, salt_column, max_offset_ms = valid_readings, "seq", window.end
    if use_bundles:
        # A bundle takes the timestamp of its last reading, which may be up to one bucket past the window.
        join_input, salt_column, max_offset_ms = (
            bundle_readings(valid_readings, f"ts div {window.length}"),
            "ts",
            window.end + window.length,
        )
    # Include the input partition ID in the salt so that even duplicate rows are spread across tasks.
    salted_df = join_input.selectExpr(
        "*", f"pmod(hash({salt_column}, spark_partition_id()), {JOIN_SALTS}) AS salt"
    )
    readings = with_event_time(salted_df, "ts", "read_at", lateness)
    events = (
        with_event_time(valid_alarms, "alarm_ts", "alarm_at", lateness)
        .dropDuplicates([*EVENT_KEY, "alarm_at"])
        .selectExpr("*", f"explode(sequence(0, {JOIN_SALTS - 1})) AS salt")
    )
    key_condition = " AND ".join(
        f"reading.{name} = event.{name}"
        for name in (*VEHICLE_DAY_KEY, BUCKET_COLUMN, "salt")
    )
    time_condition = (
        f"read_at >= alarm_at + INTERVAL {window.start} MILLISECONDS"
        f" AND read_at <= alarm_at + INTERVAL {max_offset_ms} MILLISECONDS"
    )
    joined_df = (
        with_time_bucket(readings, window.length)
        .alias("reading")
        .join(
            explode_span_buckets(events, "alarm_ts", window, window.length).alias(
                "event"
            ),
            expr(f"{key_condition} AND {time_condition}"),
        )
        .select(
            "warning_id",
            "alarm_ts",
            *(f"reading.{name}" for name in join_input.columns),
        )
    )

    # Keep the exact offset filter out of the join condition, which Spark uses to decide when to evict state.
    def filter_matches(batch_df: DataFrame) -> DataFrame:
        candidates = (
            explode_bundles(batch_df) if use_bundles else batch_df
        ).selectExpr("*", "ts - alarm_ts AS dt")
        return candidates.filter(window.condition).select(*ALARM_WINDOWS).distinct()

    inputs = {}
    if lateness:
        inputs["untimely_readings"] = valid_readings, lateness.trusted_time("ts")
        inputs["untimely_alarms"] = valid_alarms, lateness.trusted_time("alarm_ts")
    return [
        start_with_quarantine(
            joined_df, inputs, store, "alarm_windows", "append", every, filter_matches
        )
    ]


def read_alarm_windows(store: Store) -> DataFrame:
    """Read the matches committed so far by ``start_alarm_telemetry_join``."""
    return store.table("alarm_windows").read_or(
        store.spark.createDataFrame([], to_ddl(ALARM_WINDOWS))
    )


def start_impact_monitor(
    alarms: DataFrame, telemetry: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``open_alerts``, the table of alarms with no impact recorded yet for their vehicle and day.

    An impact clears its alarms regardless of how far apart they arrive, so vehicle-days with an impact are
    persisted in the ``impact_days`` table rather than in streaming state.
    """
    impacts = filter_keyed_rows(telemetry).filter(IS_IMPACT).select(VEHICLE_DAY_KEY)
    events = get_complete_alarms(alarms).unionByName(impacts, allowMissingColumns=True)
    impact_days = store.table("impact_days")
    open_alerts = store.table("open_alerts")
    retention = Retention(store, "impact_days", "open_alerts")

    def update_open_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        impact_days.add_unseen(
            batch_df.filter("alarm_ts IS NULL").select(VEHICLE_DAY_KEY), VEHICLE_DAY_KEY
        )
        candidate_alerts = batch_df.filter("alarm_ts IS NOT NULL").selectExpr(
            "*", f"{vin_suffix('vin')} AS vin_tail"
        )
        if open_alerts.exists():
            candidate_alerts = candidate_alerts.unionByName(
                open_alerts.read()
            ).distinct()
        open_alerts.replace(impact_days.unseen(candidate_alerts, VEHICLE_DAY_KEY))
        retention.after_batch()

    return [
        start(
            events.writeStream.foreachBatch(update_open_alerts),
            store,
            "open_alerts",
            every,
        )
    ]
