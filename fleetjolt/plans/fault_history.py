"""Fault code activation history and snapshots of vehicle signals at fault onset."""

from pyspark.sql import DataFrame

from fleetjolt.functions.json_text import parse_object
from fleetjolt.functions.sql import columns, pushdown_barrier, is_in
from fleetjolt.layouts import FRAME_KEY, SIGNALS, TELEMETRY, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows, merge_rows
from fleetjolt.operators.intervals import as_of, filter_to_event_buckets
from fleetjolt.operators.materialize import (
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)
from fleetjolt.operators.ordered import aggregate_preceding, first_per_key
from fleetjolt.plans import vehicle
from fleetjolt.plans.faults import MAY_HOLD_FAULTS, extract_incident_faults
from fleetjolt.plans.incidents import Incidents, get_first_impact_times
from fleetjolt.rules import Span

NUMERIC_SIGNALS = tuple(name for name in SIGNALS if TELEMETRY[name] != "string")

_FAULT_KEY = [*VEHICLE_DAY_KEY, "dtc_number"]
_CODES = f"map_keys({parse_object('dtc_code', 'map<string,string>')})"
_BY_MINUTE = {"order": "ts", "slice_by": "ts div 60000"}


def extract_readouts(telemetry: DataFrame) -> DataFrame:
    """Return one fault memory readout per vehicle and timestamp, with its active ``codes`` (possibly empty).

    Only a complete JSON object counts as a readout. Nulls and other strings neither set nor clear a code.
    """
    return (
        filter_keyed_rows(telemetry)
        .filter(MAY_HOLD_FAULTS)
        .selectExpr(*FRAME_KEY, f"{pushdown_barrier(_CODES)} AS shown")
        .filter("shown IS NOT NULL")
        .selectExpr(*FRAME_KEY, "explode_outer(shown) AS code")
        .groupBy(FRAME_KEY)
        .agg(*columns(codes="collect_set(code)"))
    )


def compute_fault_spells(telemetry: DataFrame) -> DataFrame:
    """Return one row per *spell*: a run of consecutive readouts in a vehicle-day that all contain a given code.

    ``spell`` is a 1-based sequence number per code, so a value above 1 indicates an intermittent fault. ``cleared_ts``
    is the time of the first readout after the spell, or null if the fault never clears. ``lead_ms`` is the time from
    the spell's start to the day's first impact, or null if there is no impact. A time gap does not end a spell.

    Each readout is compared with the previous one in one-minute partitions, and only transitions are passed downstream.
    """
    readouts = materialize(extract_readouts(telemetry))
    transitions = aggregate_preceding(
        materialize(_detect_code_transitions(readouts)),
        _FAULT_KEY,
        **_BY_MINUTE,
        function="sum",
        value="int(came_on)",
        name="spells_before",
    )
    spells = transitions.groupBy(
        *_FAULT_KEY, *columns(spell="int(coalesce(spells_before, 0) + int(came_on))")
    ).agg(
        *columns(
            start_ts="min(ts)",
            start_no="min(readout_no)",
            cleared_no="max(readout_no) FILTER (WHERE NOT came_on)",
            cleared_ts="max(ts) FILTER (WHERE NOT came_on)",
            last_shown_ts="max(previous_ts) FILTER (WHERE NOT came_on)",
        )
    )
    daily_stats = (
        readouts.groupBy(VEHICLE_DAY_KEY)
        .agg(*columns(all_readouts="count(*)", last_ts="max(ts)"))
        .join(
            get_first_impact_times(filter_keyed_rows(telemetry)),
            VEHICLE_DAY_KEY,
            "left",
        )
    )
    return spells.join(prepare_lookup(daily_stats), VEHICLE_DAY_KEY).selectExpr(
        *_FAULT_KEY,
        "spell",
        "start_ts",
        "coalesce(last_shown_ts, last_ts) AS end_ts",
        "coalesce(cleared_no, all_readouts) - start_no AS readouts",
        "cleared_ts",
        "try_subtract(t0, start_ts) AS lead_ms",
    )


def _detect_code_transitions(readouts: DataFrame) -> DataFrame:
    """Return one row for each code that was set (``came_on``) or cleared at a readout."""
    numbered = aggregate_preceding(
        readouts,
        VEHICLE_DAY_KEY,
        **_BY_MINUTE,
        function="sum",
        value="1",
        name="earlier",
    )
    with_previous = aggregate_preceding(
        numbered,
        VEHICLE_DAY_KEY,
        **_BY_MINUTE,
        function="max",
        value="struct(ts, codes)",
        name="previous",
    )
    previous_codes = "coalesce(previous.codes, array())"
    return with_previous.selectExpr(
        "*",
        f"explode(array_except(codes, {previous_codes}) || array_except({previous_codes}, codes)) AS dtc_number",
    ).selectExpr(
        *_FAULT_KEY,
        "ts",
        "previous.ts AS previous_ts",
        "coalesce(earlier, 0) AS readout_no",
        "array_contains(codes, dtc_number) AS came_on",
    )


def get_fault_onsets(incidents: Incidents) -> DataFrame:
    """Return each code from ``extract_incident_faults`` with the time it was first seen in the incident window."""
    first_seen = (
        incidents.rows(incidents.rules.window)
        .filter(MAY_HOLD_FAULTS)
        .groupBy(*VEHICLE_DAY_KEY, "dtc_code")
        .agg(*columns(ts="min(ts)"))
        .selectExpr(*FRAME_KEY, f"explode({_CODES}) AS dtc_number")
        .groupBy(_FAULT_KEY)
        .agg(*columns(onset_ts="min(ts)"))
    )
    return first_seen.join(
        extract_incident_faults(incidents).select(_FAULT_KEY).distinct(), _FAULT_KEY
    )


def build_fault_snapshots(
    incidents: Incidents, dictionary: DataFrame, max_age_ms: int = 10_000
) -> DataFrame:
    """Enrich each fault with its dictionary entry's root cause, advice and listed signals, read as of the onset.

    Uses the latest non-deleted entry for the vehicle's model. Returns one row per listed signal, or a single row with
    a null ``signal_name`` if there is no entry or it lists no signals. ``reading`` and ``reading_ts`` are null if the
    name is not a numeric signal, or the signal has no reading within the preceding ``max_age_ms``.
    """
    names_expr = "array_distinct(array_remove(transform(split(signal, ','), name -> lower(trim(name))), ''))"
    latest_entries = first_per_key(
        dictionary.filter("del_flag = 0"),
        ["configuration_level", "dtc_number"],
        "id DESC",
    )
    entries = latest_entries.selectExpr(
        "configuration_level AS vehicle_model",
        "dtc_number",
        "id AS entry_id",
        "dtc_root_cause AS root_cause",
        "intelligent_analysis AS advice",
        f"{names_expr} AS names",
    )
    fault_signals, metrics = materialize_with_metrics(
        get_fault_onsets(incidents)
        .join(incidents.measure(vehicle.model), VEHICLE_DAY_KEY)
        .join(prepare_lookup(entries), ["vehicle_model", "dtc_number"], "left")
        .selectExpr(
            *_FAULT_KEY,
            "explode_outer(names) AS signal_name",
            "onset_ts",
            "entry_id",
            "root_cause",
            "advice",
        ),
        signals=f"sort_array(collect_set(IF({is_in('signal_name', NUMERIC_SIGNALS)}, signal_name, NULL)))",
    )
    if not (signals := metrics["signals"]):
        return fault_signals.selectExpr(
            "*", "double(NULL) AS reading", "bigint(NULL) AS reading_ts"
        )

    def build_signal_field_expr(field: str) -> str:
        return f"CASE signal_name {' '.join(f"WHEN '{name}' THEN {name}.{field}" for name in signals)} END"

    recent_rows = filter_to_event_buckets(
        incidents.telemetry,
        fault_signals,
        VEHICLE_DAY_KEY,
        "onset_ts",
        Span(-max_age_ms, 0),
    )
    return as_of(
        fault_signals,
        merge_rows(recent_rows, signals),
        VEHICLE_DAY_KEY,
        "onset_ts",
        signals,
        max_age_ms,
    ).selectExpr(
        *fault_signals.columns,
        f"double({build_signal_field_expr('value')}) AS reading",
        f"{build_signal_field_expr('ts')} AS reading_ts",
    )
