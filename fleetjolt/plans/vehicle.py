"""Vehicle attributes and signal readings around the impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import literal, is_in, named_struct, inline_structs
from fleetjolt.functions.text import extract_city
from fleetjolt.layouts import FRAME_KEY, SIGNALS, TELEMETRY, VEHICLE_DAY_KEY
from fleetjolt.operators.materialize import (
    WORD_BYTES,
    broadcast_limit,
    materialize_with_metrics,
)
from fleetjolt.operators.salting import salted_join
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules

SNAPSHOT_COLUMNS = {
    "basic_totodoacrt": "totodoacrt",
    "basic_drive_mode": "driving_mode",
    "basic_driving_duration": "driving_duration",
    "basic_crash_lonaccr": "lonaccr",
    "basic_crash_lataccr": "lataccr",
    "basic_crash_accrsnsrazre": "accrsnsrazre",
    "basic_crash_accrsnsrazfrntle": "accrsnsrazfrntle",
    "basic_crash_accrsnsrazfrntri": "accrsnsrazfrntri",
}
SWITCH_COLUMNS = {
    "basic_expipv_switch_status": "expipvswitch",
    "basic_appauth_status": "appauthstatus",
}
NO_STATE = -1

PULSE_SIGNALS = ("hvbattinsulrn", "stsofindcr", "vehspd", "lonaccr", "lataccr")
CHARTABLE_SIGNALS = frozenset(
    name for name in ("impctevntsts", *SIGNALS) if TELEMETRY[name] != "string"
)


def _last_known_measures(rules: Rules, **signals: str) -> Measures:
    aggregates = {
        name: series.latest_reading(signal, rules.approach)
        for name, signal in signals.items()
    }
    return Measures(rules.approach, tuple(signals.values()), aggregates)


def model(rules: Rules) -> Measures:
    """Define the vehicle model measure, used as a lookup key for fault codes."""
    return _last_known_measures(rules, vehicle_model="vehicle_model")


def place(rules: Rules) -> Measures:
    """Define measures for the last known address and its city."""
    return _last_known_measures(rules, location="position").deriving(
        city=extract_city("location")
    )


def snapshot(rules: Rules) -> Measures:
    """Define measures for the last known odometer reading, drive mode, trip duration and accelerations."""
    return _last_known_measures(rules, **SNAPSHOT_COLUMNS)


def switches(rules: Rules) -> Measures:
    """Define measures for the most frequent switch and authorisation states in the approach span."""
    aggregates = {
        name: f"coalesce({series.most_frequent(signal, rules.approach)}, {NO_STATE})"
        for name, signal in SWITCH_COLUMNS.items()
    }
    return Measures(rules.approach, tuple(SWITCH_COLUMNS.values()), aggregates)


def incident_city(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its location and city."""
    return incidents.measure(place).drop("t0")


def get_most_frequent_states(incidents: Incidents) -> DataFrame:
    """Return the most frequent state per incident and switch, with its count and the total reading count."""

    def build_reading_measures(rules: Rules) -> Measures:
        signals = tuple(SWITCH_COLUMNS.values())
        aggregates = {
            name: series.sorted_readings(name, rules.approach, newest_first=False)
            for name in signals
        }
        return Measures(rules.approach, signals, aggregates)

    per_switch_expr = inline_structs(
        named_struct(
            signal_name=literal(signal),
            top_state=state,
            top_readings=f"bigint(size({signal}) - size(array_remove({signal}, {state})))",
            readings=f"bigint(size({signal}))",
        )
        for state, signal in SWITCH_COLUMNS.items()
    )
    return incidents.measure(switches, build_reading_measures).selectExpr(
        *VEHICLE_DAY_KEY, per_switch_expr
    )


def compute_pulse_extremes(
    incidents: Incidents, signals: Sequence[str] = PULSE_SIGNALS
) -> DataFrame:
    """Return the minimum and maximum reading during the crash pulse for each incident and signal."""

    def build_min_max_measures(rules: Rules) -> Measures:
        aggregates = {
            signal: named_struct(
                signal_name=literal(signal),
                readings=series.frame_count(rules.pulse, f"{signal} IS NOT NULL"),
                min_value=series.min_in_span(f"double({signal})", rules.pulse),
                max_value=series.max_in_span(f"double({signal})", rules.pulse),
            )
            for signal in signals
        }
        return Measures(rules.pulse, signals, aggregates)

    return incidents.measure(build_min_max_measures).selectExpr(
        *VEHICLE_DAY_KEY, inline_structs(signals)
    )


def build_timeline(incidents: Incidents, chart_signals_df: DataFrame) -> DataFrame:
    """Build the time series for a report's charts: one row per requested signal and frame near the impact.

    Signal names are case-insensitive. Unknown or non-numeric signals get null readings, so their charts appear empty.
    The names are broadcast if they fit within the session's broadcast threshold; otherwise a salted join is used.
    """
    signal_names_df, metrics = materialize_with_metrics(
        chart_signals_df.selectExpr("lower(value) AS signal_name").distinct(),
        size=f"coalesce(sum(octet_length(signal_name) + {2 * WORD_BYTES}), 0)",
        known=f"sort_array(collect_set(IF({is_in('signal_name', CHARTABLE_SIGNALS)}, signal_name, NULL)))",
    )
    frames_df = incidents.frames(incidents.rules.chart, metrics["known"]).selectExpr(
        "*", "row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts) AS frame_no"
    )
    if metrics["size"] <= broadcast_limit(chart_signals_df.sparkSession):
        names_subquery = (
            signal_names_df.coalesce(1)
            .selectExpr("collect_list(struct(signal_name))")
            .scalar()
        )
        timeline_df = frames_df.withColumn("_names", names_subquery).selectExpr(
            "*", "inline(_names)"
        )
    else:
        timeline_df = salted_join(frames_df, signal_names_df, [], FRAME_KEY, "inner")
    signal_exprs = [
        "double(NULL)",
        *(f"IF(signal_name = '{name}', {name}, NULL)" for name in metrics["known"]),
    ]
    reading_expr = f"coalesce({', '.join(signal_exprs)}) AS reading"
    return timeline_df.selectExpr(
        *FRAME_KEY, "signal_name", "dt", "frame_no", reading_expr
    )
