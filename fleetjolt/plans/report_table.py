"""Upserts, recipient updates and schema migration for the report table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fleetjolt.functions.sql import as_flag, alias_expressions
from fleetjolt.functions.times import timestamp_literal
from fleetjolt.layouts import LEGACY_REPORTS, REPORT_KEY, REPORTS
from fleetjolt.operators.keys import Keys, semi_join
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.operators.upsert import upsert
from fleetjolt.plans.publishing import with_recipients
from fleetjolt.plans.weather import WEATHER_COLUMNS
from fleetjolt.rules import DEFAULT_RULES
from fleetjolt.sources.text_lists import TextLists

REPORT_TABLE_SCHEMA = {
    **REPORTS,
    "legacy_id": "bigint",
    "request_id": "bigint",
    "is_update": "boolean",
}
"""Schema of the report table.

Reports migrated from the legacy schema keep their original id in ``legacy_id``. Reports fully populated by a job
have ``is_update`` set, along with the latest ``request_id``, if any.
"""

IS_IMPORTED = "coalesce(id, legacy_id) IS NOT NULL"
"""Matches imported reports; reports inserted by jobs have no id."""

REPORT_ORDER = "struct(id IS NULL, id, legacy_id)"
"""Tie-breaker for reports with duplicate keys: the first in this order is updated and displayed."""


def _to_current_schema(df: DataFrame, **overrides: str) -> list[str]:
    missing = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in REPORT_TABLE_SCHEMA.items()
        if name not in df.columns
    }
    return alias_expressions(
        {**{name: name for name in REPORT_TABLE_SCHEMA}, **missing, **overrides}
    )


def as_table(df: DataFrame) -> DataFrame:
    """Align reports to the columns of ``REPORT_TABLE_SCHEMA``."""
    return (
        df
        if df.columns == list(REPORT_TABLE_SCHEMA)
        else df.selectExpr(*_to_current_schema(df))
    )


def init_report_table(source_df: DataFrame, now: datetime) -> DataFrame:
    """Build the initial report table from ``source_df``, setting both audit timestamps to ``now``."""
    now_expr = timestamp_literal(now)
    return source_df.selectExpr(
        *_to_current_schema(source_df, create_time=now_expr, update_time=now_expr)
    )


def merge_reports(
    target_df: DataFrame, source_df: DataFrame, now: datetime
) -> DataFrame:
    """Upsert full reports or a subset of their columns, adding ``action`` and ``changed``.

    A null ``user_list`` preserves the stored recipients. The title comes from the latest request,
    regardless of merge order. ``create_time`` is set on insert, and ``update_time`` is refreshed only when a
    value changes.
    """
    now_expr = timestamp_literal(now)
    request_columns = (
        ("request_id", "is_update", "card_title")
        if "request_id" in source_df.columns
        else ()
    )
    merged_df = upsert(
        as_table(target_df),
        source_df,
        REPORT_KEY,
        keep_if_null=["user_list", "request_id"],
        keep_if=dict.fromkeys(request_columns, "old.request_id > new.request_id"),
        row_id=REPORT_ORDER,
    )
    return merged_df.withColumns(
        {
            "create_time": expr(f"IF(action = 'inserted', {now_expr}, create_time)"),
            "update_time": expr(f"IF(changed, {now_expr}, update_time)"),
        }
    )


def find_reports_preceding_drafts(
    current_df: DataFrame, imported_df: DataFrame
) -> DataFrame:
    """Return the job-written reports that have a late-arriving draft in ``imported_df``."""
    return semi_join(
        current_df.filter(f"is_update IS NOT NULL OR NOT {IS_IMPORTED}"),
        imported_df,
        REPORT_KEY,
    )


def merge_imported_reports(current_df: DataFrame, imported_df: DataFrame) -> DataFrame:
    """Backfill imported reports as if they had been in the table before any job wrote to it.

    A job-written report is merged into the first draft with the same key. It inherits the draft's id, ``create_time``
    and any values the job did not supply: recipients, weather or, after a partial update, any null column.
    """
    job_reports_df = materialize(
        first_per_key(
            find_reports_preceding_drafts(current_df, imported_df),
            REPORT_KEY,
            REPORT_ORDER,
        )
    )
    source_df = job_reports_df.drop("id", "legacy_id", "create_time")
    conflicting_keys = Keys.of(job_reports_df, REPORT_KEY)
    combined_df = current_df.union(imported_df)
    merged_df = upsert(
        conflicting_keys.select(combined_df).filter(IS_IMPORTED),
        source_df,
        REPORT_KEY,
        keep_if_null=["user_list", *WEATHER_COLUMNS],
        keep_if={
            name: f"new.is_update IS NULL AND new.{name} IS NULL"
            for name in source_df.columns
        },
        row_id=REPORT_ORDER,
    )
    return conflicting_keys.reject(combined_df).union(as_table(merged_df))


def replace_recipients(
    reports_df: DataFrame, recipients: TextLists, environment: int, now: datetime
) -> DataFrame:
    """Apply one environment's recipients to all reports. Add ``changed`` and refresh ``update_time`` where true."""
    changed = ~col("user_list").eqNullSafe(col("_recipients"))
    column_updates = {
        "user_list": col("_recipients"),
        "update_time": when(changed, expr(timestamp_literal(now))).otherwise(
            col("update_time")
        ),
        "changed": changed,
    }
    with_recipients_df = with_recipients(
        as_table(reports_df), recipients, str(environment), "_recipients"
    )
    return with_recipients_df.withColumns(column_updates).drop("_recipients")


def _parse_discharge_flag(column: str) -> str:
    """Parse a legacy motor discharge string, which holds either a 0/1 flag or a comma-separated state history."""
    is_numeric_list = rf"{column} RLIKE r'^\s*\d+(\.0*)?(\s*,\s*\d+(\.0*)?)*+\s*\z'"
    is_discharged = rf"{column} RLIKE r'^\s*1(\.0*)?\s*\z|\b{DEFAULT_RULES.motor_discharge_state}\b'"
    return f"IF({is_numeric_list}, {as_flag(is_discharged)}, NULL)"


def upgraded(legacy_df: DataFrame) -> DataFrame:
    """Migrate legacy reports to the current schema without deduplicating them.

    New columns and unparseable discharge flags are null. The two tables have independent id sequences, so a
    migrated report keeps its original id in ``legacy_id`` and, like any inserted report, has a null ``id``.
    """
    flags = {
        name: _parse_discharge_flag(name)
        for name in LEGACY_REPORTS
        if LEGACY_REPORTS[name] != REPORTS[name]
    }
    renamed_df = legacy_df.withColumnRenamed("id", "legacy_id")
    return renamed_df.selectExpr(*_to_current_schema(renamed_df, **flags))
