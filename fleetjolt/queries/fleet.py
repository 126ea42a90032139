"""Queries for fleet-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.plans import clustering, fleet
from fleetjolt.queries.inputs import load_incidents, table


def safety_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each safety function's post-crash failure rate by vehicle model and software version."""
    return fleet.safety_failure_rates(load_incidents(spark, folder))


def top_pre_impact_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent pre-impact brake, steering and powertrain faults per model."""
    return fleet.top_pre_impact_faults(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def crash_induced_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fault codes that first appear during the crash, grouped by impact direction."""
    return fleet.crash_induced_faults(load_incidents(spark, folder))


def assistance_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate warnings, emergency braking and impact speed by active driver assistance and pedal state."""
    return fleet.assistance_outcomes(load_incidents(spark, folder))


def damage_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate door and tyre damage by impact direction."""
    return fleet.damage_by_direction(load_incidents(spark, folder))


def city_month_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate crashes by city and month, with metrics for aggressive driving, visibility and top speed."""
    weather = table(spark, folder, "weather_responses")
    return fleet.incidents_by_city_and_month(load_incidents(spark, folder), weather)


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group crashes into four clusters by speed, braking and impact magnitude."""
    return clustering.cluster_crashes(load_incidents(spark, folder))


def signal_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles per vehicle model for the signals used in threshold rules."""
    return fleet.signal_percentiles(table(spark, folder, "telemetry"))


def fault_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct vehicles that raised each fault code, per month and overall."""
    return fleet.fault_reach(table(spark, folder, "telemetry"))
