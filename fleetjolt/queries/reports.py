"""Queries for the crash report and its sections."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.plans import assessment, drift, narrative, publishing, report
from fleetjolt.queries.inputs import load_incidents, table, load_tables


def crash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full production report for each reportable incident, using the report table's schema."""
    delivery = publishing.Delivery.load(
        *load_tables(spark, folder, "report_categories", "config_lines")
    )
    mapping, weather = load_tables(spark, folder, "dtc_mapping", "weather_responses")
    return publishing.build_reports(
        report.build_findings(load_incidents(spark, folder), mapping, weather), delivery
    )


def report_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Build the basic section: time, location, vehicle, driving style and impact direction."""
    return report.build_basic_section(load_incidents(spark, folder))


def report_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Build the environment section: outside temperature and city weather."""
    return report.build_environment_section(
        load_incidents(spark, folder), table(spark, folder, "weather_responses")
    )


def report_pre_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pre-impact section: motion, pedals, faults, tyres and driver assistance."""
    return report.build_pre_impact_section(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def report_post_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the post-impact section: safety response, tyres and faults."""
    return report.build_post_impact_section(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def report_narrative(spark: SparkSession, folder: str) -> DataFrame:
    """Render a human-readable summary of each incident from a shared template."""
    return narrative.build_summaries(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def anomaly_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checks that failed before and after each impact."""
    return narrative.get_anomaly_findings(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def report_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored findings that differ from those recomputed from the current telemetry and fault mapping."""
    stored_reports, mapping = load_tables(
        spark, folder, "stored_reports", "dtc_mapping"
    )
    return drift.detect_report_drift(
        stored_reports, report.build_findings(load_incidents(spark, folder), mapping)
    )


def assessment_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build an LLM assessment prompt for each stored report."""
    return assessment.build_prompts(table(spark, folder, "stored_reports"))
