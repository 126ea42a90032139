"""Maintenance jobs for the report table and the category registry.

All jobs share one report table. The jobs in this module first insert any ``initial`` reports missing from it, so they
and the request-processing jobs can run in any order. Every write is atomic, and a job that changes only a few reports
writes just those rows.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fleetjolt.jobs.reports import ReportService
from fleetjolt.layouts import REPORT_KEY
from fleetjolt.operators.keys import Keys, anti_join
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans import categories, report_table
from fleetjolt.plans.publishing import PRODUCTION, load_recipients
from fleetjolt.plans.report_table import IS_IMPORTED, as_table
from fleetjolt.sources.store import Store

MAX_ADDED_FRACTION = 0.25
"""Above this fraction of changed reports, the table is fully rewritten so readers don't scan superseded rows."""


def insert_missing_reports(store: Store, incoming: DataFrame) -> DataFrame:
    """Insert the incoming reports missing from the table and return the table. Drafts never shadow new reports."""
    table = store.table("reports")
    if not table.exists():
        return table.replace(as_table(incoming))
    current = as_table(table.read())
    new_reports = anti_join(as_table(incoming), current, table.key)
    if new_reports.isEmpty():
        return current
    if report_table.find_reports_preceding_drafts(current, new_reports).isEmpty():
        return current.union(table.add(new_reports))
    # Merging a report into its draft changes its key, and only a full rewrite can delete the old key.
    return table.replace(report_table.merge_imported_reports(current, new_reports))


def _load_current_reports(store: Store, initial: DataFrame) -> DataFrame:
    return (
        insert_missing_reports(store, initial)
        if store.table("reports").exists()
        else as_table(initial)
    )


def update_reports(store: Store, initial: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a subset of report columns, leaving the rest unchanged. Return the table with each row's ``action``.

    Only reports matching an incoming key are merged. If the table exists, only changed rows are written.
    """
    table = store.table("reports")
    incoming = materialize(incoming)
    keys = Keys.of(incoming, REPORT_KEY)
    stored = _load_current_reports(store, initial)
    affected = table.lookup(keys) if table.exists() else keys.select(stored)
    merged = materialize(
        report_table.merge_reports(affected, incoming, datetime.now(UTC))
    )
    all_reports = (
        keys.reject(stored)
        .selectExpr("*", "'kept' AS action", "false AS changed")
        .union(merged)
    )
    if table.exists():
        table.add(as_table(merged.filter("changed")))
    else:
        table.replace(as_table(all_reports))
    return all_reports


def refresh_recipients(
    store: Store, initial: DataFrame, config_lines: DataFrame, environment: int
) -> DataFrame:
    """Restrict every report to the environment's current recipients. Return the table with a ``changed`` flag."""
    return _update_recipients(
        store, _load_current_reports(store, initial), config_lines, environment
    )


def _update_recipients(
    store: Store, reports: DataFrame, config_lines: DataFrame, environment: int
) -> DataFrame:
    refreshed = report_table.replace_recipients(
        reports, load_recipients(config_lines), environment, datetime.now(UTC)
    )
    table = store.table("reports")
    fraction = (
        refreshed.selectExpr("coalesce(avg(int(changed)), 0) AS share").first().share
        if table.exists()
        else 1
    )
    if fraction > MAX_ADDED_FRACTION:
        table.replace(refreshed.drop("changed"))
    elif fraction:
        table.add(refreshed.filter("changed").drop("changed"))
    return refreshed


def migrate_legacy_reports(
    store: Store, initial: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Upgrade legacy reports to the current schema, insert missing legacy and ``initial`` rows, and return the table."""
    return insert_missing_reports(
        store, as_table(initial).union(report_table.upgraded(legacy))
    )


def maintain_reports(
    service: ReportService, environment: int = PRODUCTION
) -> DataFrame:
    """Import the warehouse's stored and legacy reports, process its requests, and refresh all recipients.

    Returns the table with the ``action`` that requests applied to each row: 'inserted', 'updated' or 'kept'. An
    interrupted run is safe to retry, and later runs process only new requests.
    """
    store = service.store
    read = service.warehouse.read
    migrate_legacy_reports(store, read("stored_reports"), read("legacy_reports"))
    service.answer(read("analysis_requests"))
    _update_recipients(
        store, store.table("reports").read(), read("config_lines"), environment
    )
    action = f"CASE WHEN request_id IS NULL THEN 'kept' WHEN {IS_IMPORTED} THEN 'updated' ELSE 'inserted' END"
    return store.table("reports").read().selectExpr("*", f"{action} AS action")


def register_categories(
    store: Store,
    initial: DataFrame,
    config_lines: DataFrame,
    databases: Sequence[str] = categories.DATABASES,
) -> DataFrame:
    """Register each database's crash report category with the currently configured display signals."""
    table = store.table("report_categories")
    registry = materialize(
        categories.register_crash_reports(
            table.read_or(initial), config_lines, databases
        )
    )
    table.replace(registry.drop("action"))
    return registry
