"""Queries for report storage, notifications and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs import maintenance, reports
from fleetjolt.jobs.backfill import backfill
from fleetjolt.operators.frames import filter_keyed_rows
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.plans import alarms, publishing, report
from fleetjolt.plans.incidents import Incidents, prune_by_dates, find_uploads
from fleetjolt.plans.kinematics import ENVELOPE_COLUMNS
from fleetjolt.queries.inputs import (
    load_incidents,
    create_run_store,
    table,
    load_tables,
)
from fleetjolt.sources.text_lists import concat_lists
from fleetjolt.sources.warehouse import Warehouse

_REPORT_IDENTITY_COLUMNS = ("id", "vin", "crash_date", "reportid", "ts")


def _load_served_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests, telemetry = load_tables(spark, folder, "analysis_requests", "telemetry")
    return publishing.get_served_requests(
        requests,
        report.build_report_headers(Incidents.detect(telemetry, only=requests)),
    )


def publish_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published report IDs and title for each served request."""
    return publishing.expand_report_variants(
        _load_served_requests(spark, folder)
    ).select(
        "request_id",
        "reportid",
        "vin",
        "crash_date",
        "ts",
        "sets_recipients",
        "is_update",
        "card_title",
    )


def report_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON event per served request to notify its recipients that the report is ready."""
    store = create_run_store(spark, "outbox")
    delivery = publishing.Delivery.load(
        *load_tables(spark, folder, "report_categories", "config_lines")
    )
    return reports.enqueue_report_events(
        _load_served_requests(spark, folder), delivery, store
    ).drop("crash_date")


def missing_telemetry_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write an alert for each valid request with no matching telemetry or no detected impact."""
    requests, telemetry = load_tables(spark, folder, "analysis_requests", "telemetry")
    valid_requests = publishing.get_valid_requests(requests)
    uploads = prepare_lookup(
        find_uploads(
            filter_keyed_rows(prune_by_dates(telemetry, valid_requests)), valid_requests
        )
    )
    return reports.raise_alerts(
        valid_requests, uploads, create_run_store(spark, "alerts")
    )


def backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill development reports for all historical alarms and return the outcome for each crash."""
    service = reports.ReportService(
        Warehouse(spark, folder), create_run_store(spark, "backfill")
    )
    return backfill(
        service, table(spark, folder, "crash_alarms"), publishing.DEVELOPMENT
    )


def upsert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed speed and acceleration columns into the stored reports."""
    updates = report.build_envelope_update(load_incidents(spark, folder))
    merged = maintenance.update_reports(
        create_run_store(spark, "reports"),
        table(spark, folder, "stored_reports"),
        updates,
    )
    unchanged_columns = ("basic_drive_mode", "post_impact_doa", "user_list")
    return merged.select(
        *_REPORT_IDENTITY_COLUMNS,
        "vid",
        "warningid",
        "impctevntsts",
        *ENVELOPE_COLUMNS,
        *unchanged_columns,
        "action"
    )


def refresh_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the recipients of every stored report with the production recipient list."""
    stored_reports, config_lines = load_tables(
        spark, folder, "stored_reports", "config_lines"
    )
    refreshed = maintenance.refresh_recipients(
        create_run_store(spark, "reports"),
        stored_reports,
        config_lines,
        publishing.PRODUCTION,
    )
    return refreshed.select(*_REPORT_IDENTITY_COLUMNS, "user_list", "changed")


def evolve_report_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate reports with the legacy schema into the report table, casting and adding columns."""
    stored_reports, legacy_reports = load_tables(
        spark, folder, "stored_reports", "legacy_reports"
    )
    migrated = maintenance.migrate_legacy_reports(
        create_run_store(spark, "reports"), stored_reports, legacy_reports
    )
    return migrated.drop("request_id", "is_update")


def maintain_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored, legacy and requested reports into one table, replacing drafts and refreshing all recipients."""
    service = reports.ReportService(
        Warehouse(spark, folder), create_run_store(spark, "reports")
    )
    identity_columns = ("id", "legacy_id", "vin", "crash_date", "reportid", "ts")
    delivery_columns = ("action", "request_id", "is_update", "card_title", "user_list")
    return maintenance.maintain_reports(service).select(
        *identity_columns, *delivery_columns, "basic_swrt", *reports.HEADLINE_FINDINGS
    )


def upsert_category(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each database's crash report categories, updating the signal list and preserving the level."""
    categories, config_lines = load_tables(
        spark, folder, "report_categories", "config_lines"
    )
    return maintenance.register_categories(
        create_run_store(spark, "categories"), categories, config_lines
    )


def scan_text_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recipient or signal list as a comma-separated string, in original and deduplicated form."""
    return concat_lists(table(spark, folder, "config_lines"))


def alarm_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find crashes that are still missing telemetry, a request or a report."""
    return alarms.reconcile(
        *load_tables(
            spark,
            folder,
            "crash_alarms",
            "analysis_requests",
            "telemetry",
            "stored_reports",
        )
    )
