"""The category registry that report viewers use to look up report types and the signals to chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns, literal, named_struct, inline_structs
from fleetjolt.layouts import CATEGORIES
from fleetjolt.operators.upsert import upsert
from fleetjolt.sources.text_lists import get_list_values, load_lists, with_list

# Initial values for new crash report entries. Existing entries keep their description and level.
CRASH_BUSINESS_TYPE = 1
CRASH_DESCRIPTION = "severe crash"
CRASH_LEVEL = "airbag_deployed"
DEFAULT_SHOWN_SIGNALS = ("VehSpd", "LonAccr", "LatAccr")

DATABASES = ("fleet_dev", "fleet_pre", "fleet_pro")
PRODUCTION_DATABASE = "fleet_pro"
SHOWN_SIGNALS_LIST = "signals_shown"


def get_shown_signals(config_lines: DataFrame) -> DataFrame:
    """Return the signal names configured for display, as parsed by ``get_list_values``."""
    return get_list_values(config_lines, SHOWN_SIGNALS_LIST)


def _report_table(database: str) -> str:
    return literal(f"{database}.stored_reports")


def register_crash_reports(
    categories: DataFrame, config_lines: DataFrame, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Upsert a crash report entry for each database and return the registry with each row's ``action``."""
    entries = inline_structs(
        named_struct(
            business_type=literal(CRASH_BUSINESS_TYPE),
            description=literal(CRASH_DESCRIPTION),
            level=literal(CRASH_LEVEL),
            db_source=literal(f"{database}.telemetry"),
            db_result=_report_table(database),
        )
        for database in databases
    )
    incoming = with_list(
        categories.sparkSession.range(1).selectExpr(entries),
        load_lists(config_lines, [SHOWN_SIGNALS_LIST]),
        literal(SHOWN_SIGNALS_LIST),
        "signal_list",
        ",".join(DEFAULT_SHOWN_SIGNALS),
    )
    merged = upsert(
        categories.selectExpr(*CATEGORIES),
        incoming,
        ["business_type", "db_result"],
        update=["signal_list"],
    )
    return merged.drop("changed")


def get_crash_level(categories: DataFrame, database: str = PRODUCTION_DATABASE) -> str:
    """Return the level of the database's crash report entry with the lowest ID, defaulting to ``CRASH_LEVEL``."""
    entries = categories.filter(
        f"business_type = {CRASH_BUSINESS_TYPE} AND db_result = {_report_table(database)}"
    )
    return (
        entries.agg(*columns(level=f"coalesce(min_by(level, id), '{CRASH_LEVEL}')"))
        .first()
        .level
    )
