"""Audit stored reports against findings recomputed from the current telemetry and fault mapping."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import array_of, literal
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.frames import normalize_vin
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.plans.report import FINDING_COLUMNS, IS_REPORTABLE

AUDITED_COLUMNS = (
    "ts",
    *(
        name
        for name in FINDING_COLUMNS
        if not name.startswith("env_") and not name.endswith(("_list", "_summary"))
    ),
)
"""The impact timestamp and all finding columns except the environment and free-text columns."""


def detect_report_drift(stored_reports: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per stored report and audited column whose value is stale or was never populated.

    Each report is compared with the current findings for its vehicle and day, regardless of report ID or timestamp.
    Reports whose crash is no longer reportable are skipped. Values are compared and returned as strings. Both sides
    have the same types, so equal strings imply equal values. The comparison is null-safe.
    """
    values_expr = array_of(f"string({name})" for name in AUDITED_COLUMNS)
    current_findings = findings.filter(IS_REPORTABLE).selectExpr(
        *VEHICLE_DAY_KEY, f"{values_expr} AS fresh_values"
    )
    return (
        normalize_vin(stored_reports)
        .selectExpr(
            "id", *VEHICLE_DAY_KEY, "reportid", f"{values_expr} AS stored_values"
        )
        .join(prepare_lookup(current_findings), VEHICLE_DAY_KEY)
        .selectExpr("*", "posexplode(stored_values) AS (place, stored_value)")
        .selectExpr(
            "id",
            f"{array_of(map(literal, AUDITED_COLUMNS))}[place] AS column_name",
            *VEHICLE_DAY_KEY,
            "reportid",
            "stored_value",
            "fresh_values[place] AS fresh_value",
        )
        .filter("stored_value IS DISTINCT FROM fresh_value")
    )
