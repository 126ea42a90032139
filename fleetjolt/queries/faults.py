"""Queries for incident faults and the fault code lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs import fault_tables
from fleetjolt.layouts import FAULT_DICTIONARY
from fleetjolt.plans import fault_history, fault_mapping, faults
from fleetjolt.queries.inputs import (
    load_incidents,
    create_run_store,
    table,
    load_tables,
)
from fleetjolt.sources import csv_exports


def dtc_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct fault codes and controllers before and around each impact."""
    return faults.extract_incident_faults(load_incidents(spark, folder))


def dtc_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each incident's fault descriptions by vehicle model and assign the faults to subsystems."""
    return faults.describe_faults(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def dtc_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's fault codes that the mapping does not resolve."""
    return faults.get_unresolved_codes(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def subsystem_health(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether brakes, steering and powertrain were fault-free before each impact."""
    return faults.check_subsystem_health(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def dtc_detail_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each incident's fault details to the JSON arrays stored in its report."""
    return faults.build_fault_lists(
        load_incidents(spark, folder), table(spark, folder, "dtc_mapping")
    )


def fault_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident fault with its root cause, advice and associated signal readings at onset."""
    return fault_history.build_fault_snapshots(
        load_incidents(spark, folder), table(spark, folder, "dtc_dictionary")
    )


def fault_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute when each fault code was raised, cleared and raised again, relative to the day's first impact."""
    return fault_history.compute_fault_spells(table(spark, folder, "telemetry"))


def flatten_dtc_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten successful lookup service responses into rows with the mapping table's schema."""
    return fault_mapping.flatten_responses(
        fault_mapping.parse_responses(table(spark, folder, "dtc_responses"))
    )


def dtc_response_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answered, omitted and failed lookups for each requested fault code."""
    return fault_mapping.compute_response_coverage(
        fault_mapping.parse_responses(table(spark, folder, "dtc_responses"))
    )


def dtc_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every requested fault code for every vehicle model in the fleet."""
    return fault_mapping.build_model_catalog(
        *load_tables(spark, folder, "telemetry", "dtc_responses", "dtc_mapping")
    )


def refresh_dtc_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the logged lookup service responses into the mapping table."""
    mapping, responses = load_tables(spark, folder, "dtc_mapping", "dtc_responses")
    return fault_tables.refresh_mapping(
        create_run_store(spark, "mapping"), mapping, responses
    ).drop("response_id")


def _load_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_exports.parse_records(
        table(spark, folder, "dtc_csv_records"), list(FAULT_DICTIONARY)
    )


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fault dictionary's CSV exports into columns and flag malformed records."""
    return _load_csv_records(spark, folder).drop("csv_text")


def load_dtc_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and repair the CSV exports, then append records with new IDs to the fault dictionary."""
    dictionary = table(spark, folder, "dtc_dictionary")
    return fault_tables.load_dictionary(
        create_run_store(spark, "dictionary"),
        dictionary,
        _load_csv_records(spark, folder),
    )
