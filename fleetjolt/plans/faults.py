"""The fault codes (DTCs) that a vehicle's controllers (ECUs) raised around the impact."""

from pyspark.sql import DataFrame

from fleetjolt.functions.json_text import parse_object, to_json_with_nulls
from fleetjolt.functions.sql import (
    array_of,
    columns,
    as_flag,
    alias_expressions,
    is_in,
    named_struct,
)
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.materialize import prepare_lookup, materialize
from fleetjolt.plans import vehicle
from fleetjolt.plans.fault_mapping import get_latest_entries
from fleetjolt.plans.incidents import Incidents, MeasureDefinition, Measures
from fleetjolt.rules import Rules

SUBSYSTEMS = ("brake", "steer", "power")
SUBSYSTEM_FLAGS = {subsystem: f"prev_system_ok_{subsystem}" for subsystem in SUBSYSTEMS}
SUBSYSTEM_TEXTS = {
    subsystem: f"prev_dtc_discription_{subsystem}" for subsystem in SUBSYSTEMS
}
FAULT_LISTS = {"pre": "prev_dtc_list", "post": "post_dtc_list"}

FAULT_KEY = [*VEHICLE_DAY_KEY, "phase", "dtc_number", "ecu"]

MAY_HOLD_FAULTS = "contains(dtc_code, '{')"
"""A cheap predicate that can be pushed down to the scan before any JSON is parsed."""


def fault_texts(rules: Rules) -> Measures:
    """Declare the span and signal that ``extract_incident_faults`` reads."""
    return Measures(rules.earlier_faults | rules.response, ["dtc_code"], {})


def extract_incident_faults(incidents: Incidents) -> DataFrame:
    """Return each incident's distinct codes and controllers, before the impact ('pre') and around it ('post').

    Faults are read from raw rows because merging a frame would drop the faults in its earlier rows. A vehicle repeats
    the same payload while its faults persist, so payloads are deduplicated per incident and phase before parsing.
    """
    rules = incidents.rules
    phase_spans = {"pre": rules.earlier_faults, "post": rules.response}
    phases_expr = array_of(
        f"IF({span.condition}, '{phase}', NULL)" for phase, span in phase_spans.items()
    )
    controllers_expr = "coalesce(try_cast(raised_by AS ARRAY<STRING>), array(try_cast(raised_by AS STRING)))"
    return (
        incidents.rows(fault_texts(rules).span)
        .filter(MAY_HOLD_FAULTS)
        .selectExpr(*VEHICLE_DAY_KEY, "dtc_code", f"explode({phases_expr}) AS phase")
        .filter("phase IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            f"explode({parse_object('dtc_code', 'map<string,variant>')}) AS (dtc_number, raised_by)",
        )
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "phase",
            "dtc_number",
            f"explode({controllers_expr}) AS ecu",
        )
        .distinct()
    )


def describe_faults(incidents: Incidents, mapping: DataFrame) -> DataFrame:
    """Enrich each fault with its model-specific description and its subsystem. Unmapped codes are kept."""
    return _join_fault_descriptions(
        incidents, incidents.measure(vehicle.model), mapping
    )


def _join_fault_descriptions(
    incidents: Incidents, models: DataFrame, mapping: DataFrame
) -> DataFrame:
    rules = incidents.rules
    subsystem_expr = f"""CASE WHEN {is_in("ecu", rules.brake_controllers)} THEN 'brake'
                         WHEN {is_in("ecu", rules.steer_controllers)} THEN 'steer'
                         WHEN {is_in("ecu", rules.power_controllers)} THEN 'power'
                         WHEN ecu <> '' THEN 'other' END"""
    entries = get_latest_entries(mapping).selectExpr(
        "configuration_level AS vehicle_model",
        "dtc_number",
        "entries",
        "dtc_description_ch",
        "dtc_level",
    )
    return (
        extract_incident_faults(incidents)
        .join(models.select(*VEHICLE_DAY_KEY, "vehicle_model"), VEHICLE_DAY_KEY)
        .join(prepare_lookup(entries), ["vehicle_model", "dtc_number"], "left")
        .selectExpr(
            *FAULT_KEY,
            "vehicle_model",
            "entries IS NOT NULL AS known",
            "dtc_description_ch AS description",
            "dtc_level",
            f"{subsystem_expr} AS subsystem",
        )
    )


def get_unresolved_codes(incidents: Incidents, mapping: DataFrame) -> DataFrame:
    """Return the codes missing from the mapping, per incident and phase."""
    return (
        describe_faults(incidents, mapping)
        .filter("NOT known")
        .groupBy(*VEHICLE_DAY_KEY, "phase", "vehicle_model")
        .agg(
            *columns(
                missing_count="bigint(size(collect_set(dtc_number)))",
                missing_codes="array_join(sort_array(collect_set(dtc_number)), ', ')",
            )
        )
    )


def aggregate_faults(
    incidents: Incidents, models: DataFrame, mapping: DataFrame
) -> DataFrame:
    """For each incident with faults, collect the enriched faults into an array sorted by code and controller."""
    fault_struct = "struct(dtc_number, ecu, phase, subsystem, description, dtc_level)"
    enriched = _join_fault_descriptions(incidents, models, mapping)
    return enriched.groupBy(VEHICLE_DAY_KEY).agg(
        *columns(_faults=f"sort_array(collect_list({fault_struct}))")
    )


def with_fault_columns(incident_measures: DataFrame, faults: DataFrame) -> DataFrame:
    """Add subsystem health columns and the report's fault lists from the output of ``aggregate_faults``.

    A fault with no description in the mapping falls back to its code and marks its subsystem as unhealthy. A fault
    with an empty description does not affect subsystem health.
    """

    def build_fault_array_expr(condition: str, item_expr: str) -> str:
        return f"transform(filter(coalesce(_faults, array()), fault -> {condition}), fault -> {item_expr})"

    column_exprs = {}
    for subsystem in SUBSYSTEMS:
        descriptions = build_fault_array_expr(
            f"fault.phase = 'pre' AND fault.subsystem = '{subsystem}'",
            "coalesce(fault.description, fault.dtc_number)",
        )
        column_exprs[SUBSYSTEM_FLAGS[subsystem]] = as_flag(
            f"array_join({descriptions}, '') = ''"
        )
        column_exprs[SUBSYSTEM_TEXTS[subsystem]] = rf"array_join({descriptions}, '\n')"
    detail_struct = named_struct(
        dtcNumber="fault.dtc_number",
        dtcDescriptionCh="fault.description",
        dtcLevel="fault.dtc_level",
        ECU="fault.ecu",
    )
    for phase, name in FAULT_LISTS.items():
        column_exprs[name] = to_json_with_nulls(
            build_fault_array_expr(f"fault.phase = '{phase}'", detail_struct)
        )
    return incident_measures.join(faults, VEHICLE_DAY_KEY, "left").selectExpr(
        "* EXCEPT (_faults)", *alias_expressions(column_exprs)
    )


def measure_with_faults(
    incidents: Incidents, mapping: DataFrame, *definitions: MeasureDefinition
) -> DataFrame:
    """Run ``Incidents.measure`` and add the fault columns.

    The lookup needs each incident's model. Materializing the measures avoids an extra telemetry scan to get it.
    """
    incident_measures = materialize(incidents.measure(vehicle.model, *definitions))
    return with_fault_columns(
        incident_measures, aggregate_faults(incidents, incident_measures, mapping)
    )


def check_subsystem_health(incidents: Incidents, mapping: DataFrame) -> DataFrame:
    """Report whether the brakes, steering and powertrain were fault-free before each impact."""
    return measure_with_faults(incidents, mapping).selectExpr(
        *VEHICLE_DAY_KEY, *SUBSYSTEM_FLAGS.values(), *SUBSYSTEM_TEXTS.values()
    )


def build_fault_lists(incidents: Incidents, mapping: DataFrame) -> DataFrame:
    """Return each incident's enriched faults as the report's 'pre' and 'post' JSON arrays."""
    return measure_with_faults(incidents, mapping).selectExpr(
        *VEHICLE_DAY_KEY, *FAULT_LISTS.values()
    )
