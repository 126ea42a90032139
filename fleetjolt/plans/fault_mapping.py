"""The fault code mapping table and the logged lookup service responses that populate it."""

from pyspark.sql import DataFrame

from fleetjolt.functions.json_text import (
    is_json,
    quote_numbers,
    parse_json,
    blank_string_values,
)
from fleetjolt.functions.readings import valid_reading
from fleetjolt.functions.sql import columns, pushdown_barrier, alias_expressions
from fleetjolt.layouts import FAULT_MAPPING, to_ddl, columns_between
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.operators.upsert import upsert

ENTRY_KEY = ["configuration_level", "dtc_number", "dtc_level"]
MODEL_CODE_KEY = ["configuration_level", "dtc_number"]
SUCCESS_CODE = "00000"


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


ENTRY_FIELDS = {
    **{
        name: (_camel_case(name),)
        for name in columns_between(FAULT_MAPPING, "ecu", "enterprise_level")
    },
    "dtc_description_ch": ("dtcDescriptionCn", "dtcDescriptionCh"),
}
"""Candidate JSON keys for each mapping column; the first one present is used."""

RESPONSE_SCHEMA = "struct<respCode: string, respData: array<string>>"
ENTRY_SCHEMA = to_ddl(
    {key: "string" for json_keys in ENTRY_FIELDS.values() for key in json_keys}
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per logged response, with either its parsed ``items`` or a failure ``reason``.

    Items are parsed individually, so a non-object element becomes null without affecting the others.
    """
    reason_expr = f"""CASE WHEN configuration_level IS NULL THEN 'no_model'
                      WHEN body IS NULL THEN 'no_body'
                      WHEN reply IS NULL THEN 'malformed_body'
                      WHEN NOT reply.respCode <=> '{SUCCESS_CODE}' THEN 'error_code'
                      WHEN reply.respData IS NULL THEN 'no_item_list' END"""
    response_expr = f"IF({is_json('body')}, {parse_json(quote_numbers('body'), RESPONSE_SCHEMA)}, NULL)"
    blanked_items_expr = (
        f"{parse_json(blank_string_values('body'), RESPONSE_SCHEMA)}.respData"
    )
    item_expr = f"IF(startswith(shape, '{{'), from_json(text, '{ENTRY_SCHEMA}'), NULL)"
    return (
        responses.select("response_id", "configuration_level", "dtc_numbers", "body")
        .distinct()
        .selectExpr("*", f"{pushdown_barrier(response_expr)} AS reply")
        .selectExpr(
            "* EXCEPT (reply)",
            f"{reason_expr} AS reason",
            f"IF(reason IS NULL, zip_with(reply.respData, {blanked_items_expr}, (text, shape) -> {item_expr}), NULL) AS items",
        )
    )


def failed_replies(parsed_responses: DataFrame) -> DataFrame:
    """Return the failed responses with their body and failure reason."""
    return parsed_responses.filter("reason IS NOT NULL").select(
        "response_id", "configuration_level", "body", "reason"
    )


def flatten_responses(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per item in the mapping schema. Missing fields become empty strings."""
    column_exprs = {
        name: f"coalesce({', '.join(f'item.{key}' for key in json_keys)}, '')"
        for name, json_keys in ENTRY_FIELDS.items()
    }
    return (
        parsed_responses.selectExpr(
            "response_id",
            "configuration_level",
            "posexplode_outer(items) AS (place, item)",
        )
        .filter("item IS NOT NULL")
        .selectExpr(
            "response_id",
            "place + 1 AS item_no",
            "configuration_level",
            *alias_expressions(column_exprs),
        )
    )


def _with_response_id(mapping: DataFrame) -> DataFrame:
    return (
        mapping
        if "response_id" in mapping.columns
        else mapping.selectExpr("*", "bigint(NULL) AS response_id")
    )


def merge_responses(mapping: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Upsert the latest entry per key and return the mapping with the ``action`` taken on each row.

    Each row stores the ``response_id`` that last wrote it and is never overwritten by an older response, so the
    merge is idempotent and order-independent.
    """
    mapping = _with_response_id(mapping)
    applied_ids = mapping.groupBy(ENTRY_KEY).agg(
        *columns(applied_id="max(response_id)")
    )
    incoming = (
        first_per_key(
            flatten_responses(parsed_responses),
            ENTRY_KEY,
            "response_id DESC, item_no DESC",
        )
        .join(applied_ids, ENTRY_KEY, "left")
        .filter("applied_id IS NULL OR response_id >= applied_id")
        .drop("item_no", "applied_id")
    )
    return upsert(
        mapping.selectExpr(*FAULT_MAPPING, "response_id"), incoming, ENTRY_KEY
    ).drop("changed")


def compute_response_coverage(parsed_responses: DataFrame) -> DataFrame:
    """Count the requested, answered, omitted and failed lookups per model and code."""
    return (
        parsed_responses.filter("configuration_level IS NOT NULL")
        .selectExpr(
            "configuration_level",
            "array_compact(items.dtcNumber) AS answers",
            "explode(array_distinct(array_compact(dtc_numbers))) AS dtc_number",
        )
        .groupBy(MODEL_CODE_KEY)
        .agg(
            *columns(
                asked="count(*)",
                answered="count_if(array_contains(answers, dtc_number))",
                omitted="count_if(NOT array_contains(answers, dtc_number))",
                failed="count_if(answers IS NULL)",
            )
        )
    )


def get_latest_entries(mapping: DataFrame) -> DataFrame:
    """Return the latest entry per model and code, with the number of candidate ``entries``.

    The row with the highest ``response_id`` takes precedence. Rows without one are ranked by highest ``id``, and
    a null ``id`` is treated as the most recent insert.
    """
    latest_expr = "max_by(struct(ecu, dtc_level, dtc_description_ch), struct(response_id, id IS NULL, id, dtc_level))"
    return (
        _with_response_id(mapping)
        .groupBy(MODEL_CODE_KEY)
        .agg(*columns(entries="count(*)", newest=latest_expr))
        .selectExpr(*MODEL_CODE_KEY, "entries", "newest.*")
    )


def build_model_catalog(
    telemetry: DataFrame, responses: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Resolve every code ever requested for every model in the fleet.

    Only pairs present in the mapping produce a row, so filtering it by both lists avoids a cross join.
    """
    models = telemetry.selectExpr(
        f"{valid_reading('vehicle_model')} AS configuration_level"
    ).distinct()
    codes = responses.selectExpr("explode(dtc_numbers) AS dtc_number").distinct()
    entries = get_latest_entries(mapping)
    return (
        entries.join(codes, "dtc_number")
        .join(models, "configuration_level")
        .select(entries.columns)
    )
