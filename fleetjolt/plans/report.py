"""Build the crash report's four sections and summary for all incidents in one batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import alias_expressions
from fleetjolt.functions.times import local_iso_time
from fleetjolt.layouts import REPORTS, VEHICLE_DAY_KEY
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans import (
    assistance,
    faults,
    kinematics,
    narrative,
    occupants,
    safety,
    vehicle,
)
from fleetjolt.plans.incidents import Incidents, identity
from fleetjolt.plans.weather import WEATHER_COLUMNS, with_weather


def _columns_with_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(name for name in REPORTS if name.startswith(prefixes))


IDENTITY_COLUMNS = ("crash_date", "vin", "vid", "warningid", "ts", "impctevntsts")
BASIC_COLUMNS = _columns_with_prefix("basic_", "post_impact_doa")
PRE_IMPACT_COLUMNS = _columns_with_prefix("prev_", "figure_")
POST_IMPACT_COLUMNS = tuple(
    name
    for name in _columns_with_prefix("post_")
    if name not in ("post_impact_doa", "post_summary")
)
FINDING_COLUMNS = _columns_with_prefix("basic_", "env_", "prev_", "figure_", "post_")

IS_REPORTABLE = "vid IS NOT NULL AND warningid IS NOT NULL"
"""Both ids are needed to key a report, so an incident missing either is not reportable."""

_BASIC_MEASURES = (
    identity,
    vehicle.model,
    vehicle.place,
    vehicle.snapshot,
    vehicle.switches,
    kinematics.style,
    kinematics.direction,
)
_PRE_IMPACT_MEASURES = (
    kinematics.envelope,
    occupants.conduct,
    assistance.activity,
    safety.tyres_before,
)
_POST_IMPACT_MEASURES = (safety.response, safety.tyres_after)
_ALL_MEASURES = (
    *_BASIC_MEASURES,
    *_PRE_IMPACT_MEASURES,
    *_POST_IMPACT_MEASURES,
    *narrative.SUMMARY_MEASURES,
)

FINDINGS_INPUT = (*_ALL_MEASURES, faults.fault_texts)
"""All telemetry measures that ``build_findings`` reads."""

# Report columns that do not map directly to a measure of the same name. There is no signal for the eCall status.
_SOURCE_EXPRESSIONS = {
    "warningid": "warning_id",
    "ts": "t0",
    "impctevntsts": "1",
    "basic_vehicle_model": "vehicle_model",
    "basic_driving_style": "style",
    "basic_crash_time": local_iso_time("t0"),
    "basic_crash_location": "location",
    "basic_swrt": "soft_version",
    "basic_ecall_status": str(vehicle.NO_STATE),
    "env_ambrawt": "ambtraw",
    "prev_vehicle_status": "motion",
    "post_impact_doa": "direction",
}
_NUMBERS_STORED_AS_TEXT = ("env_ambrawt", "env_wet", "env_wind_speed", "env_visibility")


def _as_report_columns(column_names: Iterable[str]) -> list[str]:
    return alias_expressions(
        {name: _SOURCE_EXPRESSIONS.get(name, name) for name in column_names}
    )


def cast_to_stored_types(column_names: Iterable[str]) -> list[str]:
    """Return ``selectExpr`` arguments that map measures to report columns and cast them to the stored types.

    Numbers are rounded half away from zero to four decimal places, and become null on overflow.
    """

    def cast_column(name: str) -> str:
        expr = _SOURCE_EXPRESSIONS.get(name, name)
        if name in _NUMBERS_STORED_AS_TEXT:
            expr = f"try_cast({expr} AS DECIMAL(18,4))"
        return f"try_cast({expr} AS {REPORTS[name]})"

    return alias_expressions({name: cast_column(name) for name in column_names})


def build_basic_section(incidents: Incidents) -> DataFrame:
    """Return the crash time, location, vehicle snapshot, driving style and impact direction."""
    return incidents.measure(*_BASIC_MEASURES).selectExpr(
        *VEHICLE_DAY_KEY, *_as_report_columns(BASIC_COLUMNS)
    )


def build_environment_section(
    incidents: Incidents, weather_df: DataFrame | None
) -> DataFrame:
    """Return the ambient temperature at impact and the city's weather for that hour."""
    measures_df = with_weather(
        materialize(incidents.measure(identity, vehicle.place)), weather_df
    )
    return measures_df.selectExpr(
        *VEHICLE_DAY_KEY, "city", *_as_report_columns(["env_ambrawt", *WEATHER_COLUMNS])
    )


def build_pre_impact_section(incidents: Incidents, mapping_df: DataFrame) -> DataFrame:
    """Return the pre-impact motion, pedal, fault, tyre and driver assistance columns."""
    measures_df = faults.measure_with_faults(
        incidents, mapping_df, *_PRE_IMPACT_MEASURES
    )
    return measures_df.selectExpr(
        *VEHICLE_DAY_KEY, *_as_report_columns(PRE_IMPACT_COLUMNS)
    )


def build_post_impact_section(incidents: Incidents, mapping_df: DataFrame) -> DataFrame:
    """Return the post-impact safety response, tyre and fault columns."""
    measures_df = faults.measure_with_faults(
        incidents, mapping_df, *_POST_IMPACT_MEASURES
    )
    return measures_df.selectExpr(
        *VEHICLE_DAY_KEY, *_as_report_columns(POST_IMPACT_COLUMNS)
    )


def build_report_headers(incidents: Incidents) -> DataFrame:
    """Return only the identity and location columns needed for report notifications."""
    return incidents.measure(identity, vehicle.place).selectExpr(
        *cast_to_stored_types([*IDENTITY_COLUMNS, "basic_crash_location"])
    )


def build_envelope_update(incidents: Incidents) -> DataFrame:
    """Return only the key and envelope columns of each production report, for a partial update."""
    return (
        incidents.measure(identity, kinematics.envelope)
        .selectExpr(
            *cast_to_stored_types([*IDENTITY_COLUMNS, *kinematics.ENVELOPE_COLUMNS]),
            "warning_id AS reportid",
        )
        .filter(IS_REPORTABLE)
    )


def build_findings(
    incidents: Incidents, mapping_df: DataFrame, weather_df: DataFrame | None = None
) -> DataFrame:
    """Build all report columns that are independent of the publishing environment, cast to the stored types.

    Unreportable incidents are included.
    """
    measures_df = materialize(incidents.measure(*_ALL_MEASURES))
    faults_df = faults.aggregate_faults(incidents, measures_df, mapping_df)
    enriched_df = narrative.with_summary(
        faults.with_fault_columns(with_weather(measures_df, weather_df), faults_df)
    )
    return enriched_df.selectExpr(
        *cast_to_stored_types([*IDENTITY_COLUMNS, *FINDING_COLUMNS])
    )
