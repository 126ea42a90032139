"""Vehicle kinematics: speed, acceleration, driving style and impact direction."""

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import named_struct
from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules, Span

ENVELOPE_COLUMNS = (
    "prev_max_speed",
    "prev_max_lonaccr",
    "prev_min_lonaccr",
    "prev_max_lataccr",
    "prev_min_lataccr",
)
MOTION_SIGNALS = ("vehspd", "pinionsteeragl", "pinionsteeraglspd", "vcuactgearlvr")
PEDAL_SIGNALS = ("brkpedlperct", "vcuaccrpedlrat")
PENULTIMATE_COLUMNS = {
    "prev_lonaccr": "lonaccr",
    "prev_lataccr": "lataccr",
    "prev_brkpedlperct_crash": "brkpedlperct",
    "prev_vcuaccrpedlrat_crash": "vcuaccrpedlrat",
    "belt_state": "drvrbucsts",
}

SECTOR_DEGREES = 45
UNDETERMINED_DIRECTION = 360


def _speed_change(span: Span) -> str:
    """Return SQL for the absolute difference between a frame's speed and the previous non-null speed in the span."""
    window_spec = f"{series.INCIDENT_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"abs(vehspd - last(IF({span.condition}, vehspd, NULL), true) OVER ({window_spec}))"


def envelope(rules: Rules) -> Measures:
    """Define measures for the pre-impact maximum speed and acceleration range, excluding the crash pulse."""
    span = rules.before_pulse
    aggregates = {"prev_max_speed": series.max_in_span("abs(vehspd)", span)}
    for axis in ("lonaccr", "lataccr"):
        aggregates[f"prev_max_{axis}"] = series.max_in_span(axis, span)
        aggregates[f"prev_min_{axis}"] = series.min_in_span(axis, span)
    return Measures(span, ("vehspd", "lonaccr", "lataccr"), aggregates)


def peaks(rules: Rules) -> Measures:
    """Define measures for the signed peak of the last few speed, steering, gear and pedal readings."""
    reading_counts = {
        **dict.fromkeys(MOTION_SIGNALS, rules.motion_peak_readings),
        **dict.fromkeys(PEDAL_SIGNALS, rules.pedal_peak_readings),
    }
    return Measures(
        rules.approach,
        tuple(reading_counts),
        {
            f"prev_{signal}": series.signed_peak(signal, count, rules.approach)
            for signal, count in reading_counts.items()
        },
    )


def before_last(rules: Rules) -> Measures:
    """Define measures for the second-to-last readings, because the last ones already reflect the impact."""
    return Measures(
        rules.approach,
        tuple(PENULTIMATE_COLUMNS.values()),
        {
            name: series.nth_latest(signal, 1, rules.approach)
            for name, signal in PENULTIMATE_COLUMNS.items()
        },
    )


def style(rules: Rules) -> Measures:
    """Define a driving style score from six threshold checks on frames with a speed. Comparisons use signed values."""
    thresholds = {
        "vehspd": rules.high_speed_kmh,
        "brkpedlperct": rules.hard_brake_percent,
        "vcuaccrpedlrat": rules.hard_accelerator_percent,
        "lataccr": rules.hard_lateral_g,
        "lonaccr": rules.hard_longitudinal_g,
    }
    exceeded_flags = (
        series.any_frame_matches(
            f"vehspd IS NOT NULL AND ({signal} > {threshold}) IS TRUE", rules.drive
        )
        for signal, threshold in thresholds.items()
    )
    return Measures(
        rules.drive,
        tuple(thresholds),
        per_frame={"_speed_change": _speed_change(rules.drive)},
        aggregates={
            "_speed_frames": series.frame_count(rules.drive, "vehspd IS NOT NULL"),
            "_jumps": series.frame_count(
                rules.drive, f"_speed_change > {rules.speed_jump_kmh}"
            ),
            "_limits_exceeded": " + ".join(exceeded_flags),
        },
    ).deriving(
        speed_jumps="IF(_speed_frames > 0, _jumps, NULL)",
        score=f"int(speed_jumps >= {rules.scoring_speed_jumps}) + _limits_exceeded",
        style=f"""CASE WHEN score = 0 THEN 'very_steady'
                       WHEN score < {rules.aggressive_score} THEN 'fairly_steady'
                       WHEN score IS NOT NULL THEN 'aggressive' END""",
    )


def direction(rules: Rules) -> Measures:
    """Define measures for the impact direction, based on peak acceleration in the frames leading up to the impact.

    The direction is opposite to the acceleration: 0 is the front, and each of the eight sectors includes its upper bound.
    """
    recent_frames = series.sorted_frames(
        rules.approach, newest_first=True, x="lonaccr", y="lataccr"
    )
    peak_sort_key = named_struct(
        magnitude="sqrt(frame.x * frame.x + frame.y * frame.y)",
        negated_ts="-frame.ts",
        force_angle="degrees(atan2(frame.y, frame.x)) + 180",
    )
    candidates = (
        "filter(_leading_frames, frame -> frame.x IS NOT NULL AND frame.y IS NOT NULL)"
    )
    peak = f"array_max(transform({candidates}, frame -> {peak_sort_key}))"
    sector = f"ceil((_peak.force_angle - {SECTOR_DEGREES / 2}) / {SECTOR_DEGREES})"
    return Measures(
        rules.drive | rules.approach,
        ("lonaccr", "lataccr"),
        {
            "_earlier_frames": series.frame_count(rules.drive, "dt < 0"),
            "_leading_frames": f"slice({recent_frames}, 1, {rules.frames_before_peak + 1})",
        },
    ).deriving(
        _peak=f"IF(_earlier_frames >= {rules.frames_before_peak}, {peak}, NULL)",
        peak_ts="-_peak.negated_ts",
        magnitude="_peak.magnitude",
        direction=f"""IF(magnitude >= {rules.min_impact_g},
                         int(pmod({sector} * {SECTOR_DEGREES}, 360)), {UNDETERMINED_DIRECTION})""",
    )


def compute_speed_changes(incidents: Incidents) -> DataFrame:
    """Compute the absolute speed change between consecutive readings in the drive span, regardless of time gaps."""
    return (
        incidents.frames(incidents.rules.drive, ["vehspd"])
        .filter("vehspd IS NOT NULL")
        .selectExpr(
            *FRAME_KEY,
            "vehspd",
            f"coalesce({_speed_change(incidents.rules.drive)}, 0) AS speed_delta",
        )
    )


def pre_impact_envelope(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``envelope`` measures."""
    return incidents.measure(envelope).selectExpr(*VEHICLE_DAY_KEY, *ENVELOPE_COLUMNS)


def signed_peaks(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``peaks`` measures."""
    return incidents.measure(peaks).drop("t0")


def readings_before_last(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``before_last`` measures."""
    return incidents.measure(before_last).drop("t0")


def driving_style(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``style`` measures."""
    return incidents.measure(style).drop("t0")


def impact_direction(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``direction`` measures."""
    return incidents.measure(direction).drop("t0")
