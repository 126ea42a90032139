"""Driver assistance system (ADAS) activity before the impact."""

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules

CHARTED_SYSTEMS = ("noa", "acc", "lcc", "aeb")
EMERGENCY_SYSTEMS = ("fcw", "aeb")


def activity(rules: Rules) -> Measures:
    """Define measures for each charted system's first active interval and whether each emergency system triggered.

    The systems are navigation assist (noa), adaptive cruise control (acc), lane centering (lcc), emergency braking
    (aeb) and forward collision warning (fcw).
    """
    systems = {
        "noa": ("noasysstsfrmadd", rules.navigation_states),
        "acc": ("adsaccstsfrmadd", rules.cruise_states),
        "lcc": ("drvpltsysstsfrmadd", rules.lane_centring_states),
        "aeb": ("adsaebstsfrmadd", rules.emergency_braking_states),
        "fcw": ("adsfcwstsfrmadd", rules.collision_warning_states),
    }
    is_active = {
        name: f"{signal} BETWEEN {low} AND {high}"
        for name, (signal, (low, high)) in systems.items()
    }
    aggregates = {}
    for name in CHARTED_SYSTEMS:
        aggregates[f"figure_{name}_start"] = series.first_run_start(
            is_active[name], rules.approach
        )
        aggregates[f"figure_{name}_end"] = series.first_run_end(
            is_active[name], rules.approach
        )
    for name in EMERGENCY_SYSTEMS:
        aggregates[f"prev_{name}_status"] = series.any_frame_matches(
            is_active[name], rules.warnings
        )
    return Measures(
        rules.approach | rules.warnings,
        [signal for signal, _ in systems.values()],
        aggregates,
    )


def assistance_activity(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``activity`` measures."""
    return incidents.measure(activity).drop("t0")
