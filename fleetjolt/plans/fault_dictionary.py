"""Validate CSV export records and convert them to fault-code dictionary rows."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import alias_expressions
from fleetjolt.functions.times import parse_timestamp_or_default
from fleetjolt.layouts import FAULT_DICTIONARY, columns_between
from fleetjolt.operators.ordered import first_per_key

REQUIRED_FIELDS = (
    "id",
    "configuration_level",
    "ecu",
    "dtc_number",
    "code_categories",
    "dtc_level",
)
INTEGER_FIELDS = ("id", "del_flag")
BLANK_BY_DEFAULT = (
    *columns_between(FAULT_DICTIONARY, "failure_scenario", "create_by"),
    "update_by",
)


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each parsed record's first validation failure, or null if it is valid."""
    reject_rules = {"malformed_record": "NOT well_formed"}
    for name in INTEGER_FIELDS:
        can_cast = f"try_cast({name} AS {FAULT_DICTIONARY[name]}) IS NOT NULL"
        reject_rules[f"{name}_not_integer"] = (
            rf"{name} IS NOT NULL AND NOT ({name} RLIKE r'^[+-]?\d+\z' AND {can_cast})"
        )
    for name in REQUIRED_FIELDS:
        reject_rules[f"{name}_missing"] = f"{name} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    return records.selectExpr("*", f"CASE {when_clauses} END AS reason")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their raw CSV text and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "record_id", "file_name", "csv_text", "reason"
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted records as typed rows with defaults applied, keeping the first record per ID."""
    column_exprs = {
        **{name: name for name in FAULT_DICTIONARY},
        **{name: f"coalesce({name}, ' ')" for name in BLANK_BY_DEFAULT},
        "id": "entry_id",
        "create_time": parse_timestamp_or_default("create_time"),
        "update_time": parse_timestamp_or_default("update_time"),
        "del_flag": "coalesce(try_cast(del_flag AS INT), 0)",
    }
    accepted = validated.filter("reason IS NULL").selectExpr(
        "*", "try_cast(id AS BIGINT) AS entry_id"
    )
    return first_per_key(accepted, ["entry_id"], "record_id").selectExpr(
        *alias_expressions(column_exprs)
    )
