"""Tyre health and post-impact safety response checks.

A flag is 1 if its check passed, 0 if it failed and null if there are no readings, since missing data is not a failure.
Tyres are the exception: a lost tyre signal fails the check.
"""

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import (
    array_of,
    as_flag,
    literal,
    is_in,
    named_struct,
    inline_structs,
)
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules, Span

WHEELS = {
    "FL": "frntletyrepval",
    "FR": "frntrityrepval",
    "RL": "reletyrepval",
    "RR": "rerityrepval",
}
WINDOWS = {
    "driver": "drvrwinperctposn",
    "pass": "passwinperctposn",
    "rearleft": "relewinperctposn",
    "rearright": "reriwinperctposn",
}
MOTORS = ("frntmotmodsts", "remotmodsts")

RESPONSE_CHECKS = {
    **{f"window_{window}": f"post_win_open_perct_{window}_ok" for window in WINDOWS},
    "hazard_lights": "post_on_stsofindcr",
    "insulation": "post_hvbattinsulrn_ok",
    "high_voltage": "post_vcuhvst",
    "front_motor": "post_frntmotmodsts",
    "rear_motor": "post_remotmodsts",
}
"""Maps each ``response`` check to its flag column, in the order findings are listed."""


def response(rules: Rules) -> Measures:
    """Define the safety checks: windows open, high voltage off, hazards on, insulation intact, motors discharged."""
    window_columns = {
        f"post_win_open_perct_{window}": signal for window, signal in WINDOWS.items()
    }
    high_voltage = series.latest_reading("vcuhvst", rules.response)
    indicators = series.max_in_span("stsofindcr", rules.pulse)
    aggregates = {
        **{
            name: series.latest_reading(signal, rules.response)
            for name, signal in window_columns.items()
        },
        "post_vcuhvst": as_flag(is_in(high_voltage, rules.high_voltage_off_states)),
        "post_on_stsofindcr": as_flag(f"{indicators} = {rules.hazard_lights_state}"),
        "post_hvbattinsulrn": series.min_in_span("hvbattinsulrn", rules.pulse),
        **{f"post_{motor}": _discharged(motor, rules) for motor in MOTORS},
    }
    signals = (
        *window_columns.values(),
        "vcuhvst",
        "stsofindcr",
        "hvbattinsulrn",
        *MOTORS,
    )
    return Measures(rules.response | rules.pulse, signals, aggregates).deriving(
        **{
            f"{name}_ok": as_flag(f"{name} >= {rules.window_open_percent}")
            for name in window_columns
        },
        post_hvbattinsulrn_ok=as_flag(f"post_hvbattinsulrn >= {rules.min_insulation}"),
    )


def _discharged(motor: str, rules: Rules) -> str:
    return series.any_frame_matches(
        f"{motor} = {rules.motor_discharge_state}", rules.pulse
    )


def tyres_before(rules: Rules) -> Measures:
    """Define measures for each tyre's status before the impact."""
    return _tyre_measures("prev", rules.before_pulse, rules)


def tyres_after(rules: Rules) -> Measures:
    """Define measures for each tyre's status around and after the impact."""
    return _tyre_measures("post", rules.response, rules)


def _tyre_measures(prefix: str, span: Span, rules: Rules) -> Measures:
    """Define tyre pressure measures. A sensor with no in-range reading is 'signal_lost', even if always low."""
    min_kpa = rules.tyre_min_kpa
    max_kpa = rules.tyre_max_kpa
    frames_col = f"_{prefix}_tyre_frames"
    tyres_col = f"{prefix}_tyres"
    frames_desc = series.sorted_frames(span, newest_first=True, **WHEELS)
    wheel_readings = array_of(
        named_struct(wheel=literal(wheel), kpa=f"{frames_col}.{wheel}")
        for wheel in WHEELS
    )
    status_struct = named_struct(
        wheel="tyre.wheel",
        min_kpa="array_min(tyre.kpa)",
        max_kpa="array_max(tyre.kpa)",
        status=f"""CASE WHEN exists(tyre.kpa, kpa -> kpa >= {min_kpa} AND kpa <= {max_kpa}) IS NOT TRUE THEN 'signal_lost'
                        WHEN array_min(tyre.kpa) < {min_kpa} AND array_max(tyre.kpa) > {max_kpa} THEN 'low_and_high'
                        WHEN array_min(tyre.kpa) < {min_kpa} THEN 'low'
                        WHEN array_max(tyre.kpa) > {max_kpa} THEN 'high'
                        ELSE 'ok' END""",
    )
    failure_text = f"""concat_ws(' ', tyre.wheel, tyre.status,
        IF(tyre.min_kpa < {min_kpa}, 'down to ' || tyre.min_kpa || ' kPa', NULL),
        IF(tyre.max_kpa > {max_kpa}, 'up to ' || tyre.max_kpa || ' kPa', NULL))"""
    failed_tyres = f"filter({tyres_col}, tyre -> tyre.status <> 'ok')"
    return Measures(
        span,
        tuple(WHEELS.values()),
        {
            frames_col: f"slice({frames_desc}, {rules.tyre_ignored_frames + 1}, {span.length})"
        },
        {
            tyres_col: f"transform({wheel_readings}, tyre -> {status_struct})",
            f"{prefix}_system_ok_tire": as_flag(f"size({failed_tyres}) = 0"),
            f"{prefix}_failure_tire_list": f"array_join(transform({failed_tyres}, tyre -> {failure_text}), '; ')",
        },
    )


def check_tyre_health(incidents: Incidents) -> DataFrame:
    """Return the tyre pressure range and status for each incident, phase and wheel."""
    return (
        incidents.measure(tyres_before, tyres_after)
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "explode(map('pre', prev_tyres, 'post', post_tyres)) AS (phase, tyres)",
        )
        .selectExpr(*VEHICLE_DAY_KEY, "phase", "inline(tyres)")
    )


def get_motor_traces(incidents: Incidents) -> DataFrame:
    """Return one row per incident and motor with its states during the crash pulse, in chronological order."""

    def build_trace_measures(rules: Rules) -> Measures:
        aggregates = {
            motor: named_struct(
                signal_name=literal(motor),
                trace=f"array_join({series.sorted_readings(motor, rules.pulse, newest_first=False)}, ', ')",
                discharged=_discharged(motor, rules),
            )
            for motor in MOTORS
        }
        return Measures(rules.pulse, MOTORS, aggregates)

    return incidents.measure(build_trace_measures).selectExpr(
        *VEHICLE_DAY_KEY, inline_structs(MOTORS)
    )
