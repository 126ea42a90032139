"""Validate the alarm feed and reconcile it with telemetry, requests and reports."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import local_date
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows, merge_rows, normalize_vin
from fleetjolt.operators.intervals import as_of, filter_to_event_buckets
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans.incidents import get_first_impact_times
from fleetjolt.rules import Span

EVENT_KEY = ["warning_id", "vin", "alarm_ts"]
IS_COMPLETE = "vin IS NOT NULL AND alarm_ts IS NOT NULL"


def get_complete_alarms(alarms: DataFrame) -> DataFrame:
    """Return the alarms that have a VIN and a timestamp, with their local date. Duplicates are retained."""
    return alarms.filter(IS_COMPLETE).selectExpr(
        "warning_id",
        "upper(vin) AS vin",
        "alarm_ts",
        f"{local_date('alarm_ts')} AS crash_date",
    )


def get_incomplete_alarms(alarms: DataFrame) -> DataFrame:
    """Return the distinct alarms that are missing a VIN or timestamp, with a ``reason`` column."""
    incomplete = alarms.filter(f"NOT ({IS_COMPLETE})").distinct()
    return incomplete.selectExpr(
        "*", "IF(vin IS NULL, 'no_vin', 'no_alarm_ts') AS reason"
    )


def count_alarms_by_vehicle_day(alarms: DataFrame) -> DataFrame:
    """Count distinct alarms per vehicle and day."""
    return (
        get_complete_alarms(alarms)
        .groupBy(VEHICLE_DAY_KEY)
        .agg(*columns(alarms="count(DISTINCT warning_id)"))
    )


def get_last_known_state(
    alarms: DataFrame, telemetry: DataFrame, max_age_ms: int = 10_000
) -> DataFrame:
    """Return the latest speed, odometer and position as of each alarm, whether or not an impact was recorded."""
    signals = ("vehspd", "totodoacrt", "position")
    events = get_complete_alarms(alarms).distinct()
    recent = filter_to_event_buckets(
        filter_keyed_rows(telemetry),
        events,
        VEHICLE_DAY_KEY,
        "alarm_ts",
        Span(-max_age_ms, 0),
    )
    return as_of(
        events,
        merge_rows(recent, signals),
        VEHICLE_DAY_KEY,
        "alarm_ts",
        signals,
        max_age_ms,
    ).selectExpr(
        *EVENT_KEY,
        "vehspd.value AS last_speed",
        "alarm_ts - vehspd.ts AS speed_age_ms",
        "totodoacrt.value AS last_odometer",
        "position.value AS last_position",
    )


def reconcile(
    alarms: DataFrame, requests: DataFrame, telemetry: DataFrame, reports: DataFrame
) -> DataFrame:
    """Determine whether each crash in the alarms, requests or telemetry is missing data, a request or a report.

    Each source is aggregated to one row per vehicle and day before the join.
    """
    impact_times = materialize(get_first_impact_times(filter_keyed_rows(telemetry)))
    request_counts = (
        normalize_vin(requests)
        .dropna(subset=VEHICLE_DAY_KEY)
        .groupBy(VEHICLE_DAY_KEY)
        .agg(*columns(requests="count(DISTINCT request_id)"))
    )
    report_stats = (
        reports.selectExpr("upper(vin) AS vin", "crash_date", "ts AS t0")
        .groupBy(*VEHICLE_DAY_KEY, "t0")
        .count()
        .join(
            impact_times.selectExpr("*", "true AS at_impact"),
            [*VEHICLE_DAY_KEY, "t0"],
            "left",
        )
        .groupBy(VEHICLE_DAY_KEY)
        .agg(*columns(reports="sum(count)", up_to_date="bool_or(at_impact)"))
    )
    state = """CASE WHEN t0 IS NULL THEN 'no_incident'
                    WHEN up_to_date THEN 'reported'
                    WHEN reports > 0 THEN 'stale_report'
                    WHEN requests > 0 THEN 'pending'
                    ELSE 'unrequested' END"""
    return (
        count_alarms_by_vehicle_day(alarms)
        .join(request_counts, VEHICLE_DAY_KEY, "full")
        .join(impact_times, VEHICLE_DAY_KEY, "full")
        .join(report_stats, VEHICLE_DAY_KEY, "left")
        .fillna(0, ["alarms", "requests", "reports"])
        .selectExpr(
            *VEHICLE_DAY_KEY, "alarms", "requests", "reports", "t0", f"{state} AS state"
        )
    )
