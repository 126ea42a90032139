"""Queries for telemetry extraction, cleaning and incident detection."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs import exports, late_refresh
from fleetjolt.operators import frames
from fleetjolt.plans import alarms, incidents, uploads
from fleetjolt.queries.inputs import (
    load_incidents,
    create_run_store,
    table,
    load_tables,
)
from fleetjolt.session import new_run_folder
from fleetjolt.sources.signal_store import SignalStore
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse


def scan_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Export raw telemetry for all requested vehicles and days, partitioned by date."""
    return exports.export_requests(
        Warehouse(spark, folder), new_run_folder(spark, "extract")
    )


def load_telemetry_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw telemetry into a store for per-vehicle lookups and return a reconciliation of all input rows."""
    return SignalStore(Store(spark, new_run_folder(spark, "signals"))).load(
        table(spark, folder, "telemetry")
    )


def merge_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Merge partial rows and corrections into one clean frame per vehicle and timestamp."""
    return frames.merge_frames(table(spark, folder, "telemetry"))


def dedupe_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by vehicle and timestamp, keeping the first-arriving row intact."""
    return frames.deduplicate_by_first_arrival(table(spark, folder, "telemetry"))


def merge_code_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the slash-separated fault lists of rows with the same vehicle and timestamp."""
    return frames.merge_code_lists(table(spark, folder, "telemetry"))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, missing and invalid readings of every signal per vehicle and day."""
    return frames.summarize_reading_quality(table(spark, folder, "telemetry"))


def first_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first impact per vehicle and day."""
    return incidents.first_impact(load_incidents(spark, folder))


def anchor_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag incidents whose reported impact time does not match the telemetry."""
    return incidents.anchor_conflicts(load_incidents(spark, folder))


def incident_window(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw rows from ten minutes before to one minute after each first impact."""
    return incidents.extract_incident_window(load_incidents(spark, folder))


def incident_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Export the configured signals around each impact as time series for the report charts."""
    config_lines = table(spark, folder, "config_lines")
    return exports.export_timelines(
        load_incidents(spark, folder), config_lines, new_run_folder(spark, "timelines")
    )


def impact_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize impacts per vehicle and day, including later impacts that do not produce a report."""
    return uploads.sessionize_impacts(table(spark, folder, "telemetry"))


def upload_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the telemetry coverage of each incident window as an indicator of report reliability."""
    return uploads.upload_coverage(load_incidents(spark, folder))


def last_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each alarm's last known speed, odometer and position within a ten-second lookback window."""
    return alarms.get_last_known_state(
        *load_tables(spark, folder, "crash_alarms", "telemetry")
    )


def late_data_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only the incidents with late-arriving rows and return the resulting changes."""
    return late_refresh.replay_late_rows(
        create_run_store(spark, "late-refresh"), table(spark, folder, "telemetry")
    )
