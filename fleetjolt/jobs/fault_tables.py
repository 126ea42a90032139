"""Load the fault code dictionary and mapping tables."""

from pyspark.sql import DataFrame

from fleetjolt.operators.materialize import materialize
from fleetjolt.plans import fault_dictionary, fault_mapping
from fleetjolt.sources.store import Store


def load_dictionary(store: Store, initial: DataFrame, records: DataFrame) -> DataFrame:
    """Append new, valid parsed CSV records to the dictionary, seeding it from ``initial`` on the first run.

    Rejected records are quarantined. Returns the full dictionary, with ``appended`` set to true on the new rows.
    """
    validated = materialize(fault_dictionary.validate_records(records))
    rejected = fault_dictionary.get_rejected_records(validated)
    store.table("rejected_csv_records").add_unseen(rejected, ["file_name", "csv_text"])

    table = store.table("dtc_dictionary")
    existing = table.read() if table.exists() else table.replace(initial)
    appended = table.add(
        fault_dictionary.get_accepted_records(validated).join(
            existing, "id", "left_anti"
        )
    )
    return existing.selectExpr("*", "false AS appended").unionByName(
        appended.selectExpr("*", "true AS appended")
    )


def refresh_mapping(
    store: Store, initial: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge logged lookup service responses into the mapping, seeding it from ``initial`` on the first run.

    Failed and malformed responses are quarantined. Returns the full mapping with the ``action`` applied to each row.
    """
    parsed_responses = materialize(fault_mapping.parse_responses(responses))
    store.table("failed_replies").add_unseen(
        fault_mapping.failed_replies(parsed_responses), ["response_id"]
    )

    table = store.table("dtc_mapping")
    merged = materialize(
        fault_mapping.merge_responses(table.read_or(initial), parsed_responses)
    )
    table.replace(merged.drop("action"))
    return merged
