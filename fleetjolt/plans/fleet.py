"""Fleet-wide incident and telemetry statistics."""

from pyspark.sql import DataFrame

from fleetjolt.functions.json_text import parse_object
from fleetjolt.functions.readings import valid_reading
from fleetjolt.functions.sql import (
    array_of,
    columns,
    literal,
    alias_expressions,
    is_in,
    named_struct,
    inline_structs,
)
from fleetjolt.functions.text import coalesce_unknown
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.ordered import exact_median
from fleetjolt.plans import assistance, faults, kinematics, occupants, safety, vehicle
from fleetjolt.plans.incidents import Incidents, identity
from fleetjolt.plans.weather import with_weather

THRESHOLD_SIGNALS = (
    "vehspd",
    "lonaccr",
    "lataccr",
    "brkpedlperct",
    "vcuaccrpedlrat",
    "hvbattinsulrn",
)
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 5_000
"""Accuracy for ``percentile_approx``: the relative rank error is at most 1 / accuracy."""

VEHICLE_SKETCH_BITS = 14
"""Precision of the HyperLogLog sketches that count distinct vehicles, giving a standard error of 0.8%."""


def safety_failure_rates(incidents: Incidents) -> DataFrame:
    """Compute safety function failure rates by model and software version. Missing readings are not failures."""
    group_keys = {
        name: coalesce_unknown(name) for name in ("vehicle_model", "soft_version")
    }
    checks_expr = inline_structs(
        named_struct(check_name=literal(name), passed=flag)
        for name, flag in safety.RESPONSE_CHECKS.items()
    )
    return (
        incidents.measure(identity, vehicle.model, safety.response)
        .selectExpr(*alias_expressions(group_keys), checks_expr)
        .groupBy(*group_keys, "check_name")
        .agg(
            *columns(
                incidents="count(*)",
                judged="count(passed)",
                failed="count_if(passed = 0)",
            )
        )
        .selectExpr("*", "try_divide(failed, judged) AS failure_rate")
    )


def top_pre_impact_faults(
    incidents: Incidents, mapping: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each model's brake, steering and powertrain faults by the crashes they precede, keeping the top N."""
    rank_expr = "row_number() OVER (PARTITION BY vehicle_model ORDER BY incidents DESC, dtc_number)"
    return (
        faults.describe_faults(incidents, mapping)
        .filter(
            f"phase = 'pre' AND vehicle_model IS NOT NULL AND {is_in('subsystem', faults.SUBSYSTEMS)}"
        )
        .groupBy("vehicle_model", "dtc_number", "description")
        .agg(*columns(incidents="count(DISTINCT vin, crash_date)"))
        .selectExpr(
            "vehicle_model",
            f"{rank_expr} AS fault_rank",
            "dtc_number",
            "description",
            "incidents",
        )
        .filter(f"fault_rank <= {top_n}")
    )


def crash_induced_faults(incidents: Incidents) -> DataFrame:
    """Return the codes seen only in an incident's 'post' phase, with their share of incidents per impact direction."""
    directions = materialize(
        incidents.measure(kinematics.direction).select(*VEHICLE_DAY_KEY, "direction")
    )
    totals = directions.groupBy("direction").agg(
        *columns(direction_incidents="count(*)")
    )
    return (
        faults.extract_incident_faults(incidents)
        .groupBy(*VEHICLE_DAY_KEY, "dtc_number")
        .agg(*columns(is_new="every(phase = 'post')"))
        .filter("is_new")
        .join(directions, VEHICLE_DAY_KEY)
        .groupBy("direction", "dtc_number")
        .agg(*columns(incidents="count(*)"))
        .join(totals, "direction")
        .selectExpr("*", "incidents / direction_incidents AS incident_share")
    )


def assistance_outcomes(incidents: Incidents) -> DataFrame:
    """Aggregate warnings, emergency braking and speed by the highest active assistance level and pedal input."""
    assistance_cases = " ".join(
        f"WHEN figure_{name}_start IS NOT NULL THEN '{name}'"
        for name in ("noa", "lcc", "acc")
    )
    group_keys = {
        "assistance": f"CASE {assistance_cases} ELSE 'none' END",
        "pedals": coalesce_unknown("pedals"),
    }
    crashes = materialize(
        incidents.measure(assistance.activity, occupants.conduct).selectExpr(
            *alias_expressions(group_keys),
            "prev_fcw_status",
            "prev_aeb_status",
            "abs(prev_vehspd) AS speed",
        )
    )
    totals = crashes.groupBy(*group_keys).agg(
        *columns(
            incidents="count(*)",
            warned="count_if(prev_fcw_status = 1)",
            auto_braked="count_if(prev_aeb_status = 1)",
            mean_speed="avg(speed)",
        )
    )
    return totals.join(
        exact_median(crashes, list(group_keys), "speed", "median_speed"),
        list(group_keys),
        "left",
    )


def damage_by_direction(incidents: Incidents) -> DataFrame:
    """Compute the damage rate of each door and tyre by impact direction.

    A tyre is evaluated only if its status was 'ok' before the impact.
    """
    door_struct = named_struct(
        component="one.door",
        is_judged="one.outcome.status <> 'unknown'",
        is_damaged="one.outcome.status = 'possibly_damaged'",
    )
    tyre_struct = named_struct(
        component="before.wheel",
        is_judged="before.status = 'ok'",
        is_damaged=f"before.status = 'ok' AND after.min_kpa < {incidents.rules.tyre_min_kpa}",
    )
    components_expr = f"concat(transform(doors, one -> {door_struct}), zip_with(prev_tyres, post_tyres, (before, after) -> {tyre_struct}))"
    return (
        incidents.measure(
            kinematics.direction,
            occupants.doors,
            safety.tyres_before,
            safety.tyres_after,
        )
        .selectExpr("direction", f"inline({components_expr})")
        .groupBy("direction", "component")
        .agg(*columns(judged="count_if(is_judged)", damaged="count_if(is_damaged)"))
        .selectExpr("*", "try_divide(damaged, judged) AS damage_rate")
    )


def incidents_by_city_and_month(
    incidents: Incidents, weather: DataFrame | None
) -> DataFrame:
    """Aggregate crashes by city and month, with statistics on aggressive driving, visibility and top speed."""
    incident_measures = materialize(
        incidents.measure(vehicle.place, kinematics.envelope, kinematics.style)
    )
    group_keys = columns(
        city=coalesce_unknown("city"), crash_month="int(floor(crash_date / 100))"
    )
    aggregates = columns(
        incidents="count(*)",
        vehicles="count(DISTINCT vin)",
        aggressive="count_if(style = 'aggressive')",
        with_visibility="count(env_visibility)",
        mean_visibility="avg(env_visibility)",
        top_speed="max(prev_max_speed)",
    )
    return (
        with_weather(incident_measures, weather).groupBy(*group_keys).agg(*aggregates)
    )


def signal_percentiles(telemetry: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the threshold signals per model, to show how extreme the thresholds are.

    Each task partially aggregates its rows into one small summary per model and signal, and only those are shuffled.
    """
    probabilities = array_of(map(literal, QUANTILES.values()))
    summaries = {
        signal: named_struct(
            signal_name=literal(signal),
            readings=f"count({valid_reading(signal)})",
            quantiles=f"percentile_approx({valid_reading(signal)}, {probabilities}, {QUANTILE_ACCURACY})",
        )
        for signal in THRESHOLD_SIGNALS
    }
    quantile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)
    }
    return (
        telemetry.groupBy(
            *columns(vehicle_model=coalesce_unknown(valid_reading("vehicle_model")))
        )
        .agg(*columns(**summaries))
        .selectExpr("vehicle_model", inline_structs(THRESHOLD_SIGNALS))
        .filter("readings > 0")
        .selectExpr("* EXCEPT (quantiles)", *alias_expressions(quantile_exprs))
    )


def fault_reach(telemetry: DataFrame) -> DataFrame:
    """Estimate how many vehicles raised each code, per month and overall (period 'all').

    Payloads are deduplicated per vehicle and month before parsing. The monthly HyperLogLog sketches are then
    merged for the total.
    """
    time_bounds = columns(first_ts="min(first_ts)", last_ts="max(last_ts)")
    return (
        filter_keyed_rows(telemetry)
        .filter(faults.MAY_HOLD_FAULTS)
        .groupBy("vin", "dtc_code", *columns(month="floor(crash_date / 100)"))
        .agg(*columns(first_ts="min(ts)", last_ts="max(ts)"))
        .selectExpr(
            "*",
            f"explode(map_keys({parse_object('dtc_code', 'map<string,string>')})) AS dtc_number",
        )
        .groupBy("dtc_number", "month")
        .agg(
            *time_bounds,
            *columns(sketch=f"hll_sketch_agg(xxhash64(vin), {VEHICLE_SKETCH_BITS})"),
        )
        .selectExpr("*", "explode(array(string(month), 'all')) AS period")
        .groupBy("dtc_number", "period")
        .agg(
            *time_bounds,
            *columns(vehicles="hll_sketch_estimate(hll_union_agg(sketch))"),
        )
    )
