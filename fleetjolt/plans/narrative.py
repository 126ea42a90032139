"""Anomaly findings and a plain-text summary for each incident."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import alias_expressions
from fleetjolt.functions.text import render_template, format_decimal, coalesce_unknown
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.plans import faults, kinematics, occupants, safety, vehicle
from fleetjolt.plans.incidents import Incidents

PRE_IMPACT_CHECKS = {**faults.SUBSYSTEM_FLAGS, "tyre": "prev_system_ok_tire"}
POST_IMPACT_CHECKS = {**safety.RESPONSE_CHECKS, "tyre": "post_system_ok_tire"}

FINDING_MEASURES = (safety.tyres_before, safety.tyres_after, safety.response)
SUMMARY_MEASURES = (
    *FINDING_MEASURES,
    vehicle.snapshot,
    kinematics.style,
    occupants.conduct,
    occupants.doors,
    occupants.seat,
)

SUMMARY_TEMPLATE = (
    "Vehicle {vin} crashed on {crash_date}. "
    "Drive mode: {basic_drive_mode}; seat belt: {belt}; driving style: {style}. "
    "Motion before the impact: {motion} at {speed_text} km/h, "
    "with the accelerator at up to {accelerator_text} % and the brake at up to {brake_text} %. "
    "Acceleration at the impact: {lon_text} g lengthwise and {lat_text} g sideways. "
    "Pedals pressed: {pedals}. "
    "Findings before the impact: {pre_findings}. Findings after the impact: {post_findings}. "
    "Doors: {doors_text}. Person at the wheel: {seat_text}."
)


def _failed_checks_expr(checks: Mapping[str, str]) -> str:
    failed_names = ", ".join(
        f"IF({flag} = 0, '{name}', NULL)" for name, flag in checks.items()
    )
    return f"coalesce(nullif(concat_ws(', ', {failed_names}), ''), 'no_anomaly')"


def with_findings(measures_df: DataFrame) -> DataFrame:
    """Add the names and count of failed checks. Requires the ``FINDING_MEASURES`` and fault columns."""
    flags = [*PRE_IMPACT_CHECKS.values(), *POST_IMPACT_CHECKS.values()]
    finding_exprs = {
        "pre_findings": _failed_checks_expr(PRE_IMPACT_CHECKS),
        "post_findings": _failed_checks_expr(POST_IMPACT_CHECKS),
        "failed_checks": " + ".join(f"int({flag} <=> 0)" for flag in flags),
    }
    return measures_df.selectExpr("*", *alias_expressions(finding_exprs))


def with_summary(measures_df: DataFrame) -> DataFrame:
    """Add ``post_summary`` and its template fields. Requires the ``SUMMARY_MEASURES`` and fault columns."""

    def format_status(status: str, seconds: str) -> str:
        return f"concat_ws(' ', {status}, 'after ' || {seconds} || ' s')"

    door_group = f"members.doors || ' ' || {format_status('members.outcome.status', 'members.outcome.opened_after_s')}"
    text_exprs = {
        "speed_text": format_decimal("prev_vehspd", 0),
        "accelerator_text": format_decimal("prev_vcuaccrpedlrat", 0),
        "brake_text": format_decimal("prev_brkpedlperct", 0),
        "lon_text": format_decimal("basic_crash_lonaccr", 2),
        "lat_text": format_decimal("basic_crash_lataccr", 2),
        "doors_text": f"array_join(transform(door_groups, members -> {door_group}), '; ')",
        "seat_text": format_status("seat_status", "left_after_s"),
        "post_summary": render_template(SUMMARY_TEMPLATE),
    }
    return with_findings(measures_df).selectExpr("*", *alias_expressions(text_exprs))


def get_anomaly_findings(incidents: Incidents, mapping_df: DataFrame) -> DataFrame:
    """Return the failed pre-impact and post-impact checks for each incident."""
    measures_df = faults.measure_with_faults(incidents, mapping_df, *FINDING_MEASURES)
    return with_findings(measures_df).selectExpr(
        *VEHICLE_DAY_KEY, "pre_findings", "post_findings", "failed_checks"
    )


def build_summaries(incidents: Incidents, mapping_df: DataFrame) -> DataFrame:
    """Return each incident's summary along with the driving values used to render it."""
    summary_fields = (
        "belt",
        "style",
        "motion",
        "speed_text",
        "accelerator_text",
        "brake_text",
        "lon_text",
        "lat_text",
        "pedals",
    )
    exprs = {
        "drive_mode": coalesce_unknown("basic_drive_mode"),
        **{name: coalesce_unknown(name) for name in summary_fields},
    }
    measures_df = faults.measure_with_faults(incidents, mapping_df, *SUMMARY_MEASURES)
    return with_summary(measures_df).selectExpr(
        *VEHICLE_DAY_KEY, *alias_expressions(exprs), "post_summary"
    )
