"""Tests for telemetry fault codes and the fault mapping table. The malformed JSON is synthetic."""

import json

import pytest

from fleetjolt.jobs.fault_tables import refresh_mapping
from fleetjolt.plans import fault_mapping, faults
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import (
    at,
    collect_by_case,
    assert_cases,
    crashes,
    make_df,
    make_mapping_entry,
    make_lookup_response,
)
from tests.comparing import assert_same_rows


def test_faults_are_extracted_only_from_valid_json_objects(spark):
    valid_payloads = [
        '{"A":"EPS"}',
        ' {"A":["EPS","BCP",null],"B":[],"a":""} ',
        '{"C":"[\\"x\\"]","C":null}',
    ]
    malformed_payloads = [
        '{"X":"EPS"',
        '{"X":"EPS"} junk',
        '{"X":"a"}/{"Y":"b"}',
        '{"X":"a"},{"Y":"b"}',
        "{'X':'EPS'}",
    ]
    non_object_payloads = ['[{"X":"a"}]', '{"X":"a"},{"Y":"b"}]', "X/Y", "17", ""]
    rows = [
        at(-5000, dtc_code=payload)
        for payload in [*valid_payloads, *malformed_payloads, *non_object_payloads]
    ]
    assert_same_rows(
        faults.extract_incident_faults(crashes(spark, {"car": rows}))
        .select("dtc_number", "ecu")
        .collect(),
        [
            ("A", "EPS"),
            ("A", "BCP"),
            ("A", None),
            ("a", ""),
            ("C", '["x"]'),
            ("C", None),
        ],
    )


def test_phase_bounds_are_inclusive(spark):
    offsets = (-30_001, -30_000, -5000, -4999, -3501, -3500, 10_000, 10_001)
    faults_df = faults.extract_incident_faults(
        crashes(spark, {"car": [at(dt, dtc_code=f'{{"{dt}":"E"}}') for dt in offsets]})
    )
    assert_same_rows(
        faults_df.select("phase", "dtc_number").collect(),
        [("pre", "-30000"), ("pre", "-5000"), ("post", "-3500"), ("post", "10000")],
    )


def test_subsystem_check_fails_unless_fault_descriptions_are_empty(spark):
    descriptions = [
        ("A", "outdated"),
        ("A", "stuck"),
        ("EMPTY", ""),
        ("BLANK", " "),
        ("NONE", None),
    ]
    entries = [
        make_mapping_entry(entry_id, code, description)
        for entry_id, (code, description) in enumerate(descriptions)
    ]
    mapping_df = make_df(spark, "dtc_mapping", entries)

    def make_fault_rows(model="M", **ecus_by_code):
        return [
            at(0, vehicle_model=model),
            at(-5000, dtc_code=json.dumps(ecus_by_code)),
        ]

    cases = {
        "described": (
            make_fault_rows(A=["EPS2", "EPS"], Z="EPS"),
            (0, "stuck\nstuck\nZ"),
        ),
        "harmless": (make_fault_rows(EMPTY=["EPS", "EPS2"]), (1, "\n")),
        "blank": (make_fault_rows(BLANK="EPS"), (0, " ")),
        "undescribed": (make_fault_rows(NONE="EPS"), (0, "NONE")),
        "other_model": (make_fault_rows(None, EMPTY="EPS"), (0, "EMPTY")),
        "other_controller": (make_fault_rows(A=["eps", "BCP", None]), (1, "")),
        "healthy": ([], (1, "")),
    }
    columns = ["prev_system_ok_steer", "prev_dtc_discription_steer"]
    assert_cases(
        spark,
        lambda incidents: faults.check_subsystem_health(incidents, mapping_df),
        columns,
        cases,
    )


def test_fault_lists_preserve_nulls_and_non_ascii_text(spark):
    description = '阀 "x"\\\n🚗'
    mapping_df = make_df(
        spark, "dtc_mapping", [make_mapping_entry(1, "A", description)]
    )
    incidents = crashes(
        spark, {"car": [at(0, vehicle_model="M", dtc_code='{"B":"X","A":["E",null]}')]}
    )
    json_keys = ("dtcNumber", "dtcDescriptionCh", "dtcLevel", "ECU")
    expected_values = [
        ("A", description, "1", None),
        ("A", description, "1", "E"),
        ("B", None, None, "X"),
    ]
    expected_faults = [
        dict(zip(json_keys, values, strict=True)) for values in expected_values
    ]
    assert collect_by_case(
        faults.build_fault_lists(incidents, mapping_df),
        "prev_dtc_list",
        "post_dtc_list",
    ) == {
        "car": (
            "[]",
            json.dumps(expected_faults, ensure_ascii=False, separators=(",", ":")),
        )
    }


def test_flatten_responses_preserves_item_position_and_number_format(spark):
    items_json = '[null,7,{"dtcNumber":"A \\"1\\"","dtcLevel":1.50,"dtcDescriptionCn":null,"dtcDescriptionCh":"\\u9600"},{}]'
    response = {
        **make_lookup_response(1),
        "body": f'{{"respCode":"00000","extra":[1e3],"respData":{items_json}}}',
    }
    entries_df = fault_mapping.flatten_responses(
        fault_mapping.parse_responses(make_df(spark, "dtc_responses", [response] * 2))
    )
    assert_same_rows(
        entries_df.select(
            "item_no", "dtc_number", "dtc_level", "dtc_description_ch", "ecu"
        ).collect(),
        [(3, 'A "1"', "1.50", "阀", ""), (4, "", "", "", "")],
    )


def test_response_coverage_counts_each_response_once_per_code(spark):
    responses = [
        {**make_lookup_response(1, A="x"), "dtc_numbers": ["A", "A", "B", None]},
        {**make_lookup_response(2), "dtc_numbers": ["A"], "body": None},
        {**make_lookup_response(3), "dtc_numbers": ["A"], "configuration_level": None},
        make_lookup_response(4, A="x"),
    ]
    coverage_df = fault_mapping.compute_response_coverage(
        fault_mapping.parse_responses(make_df(spark, "dtc_responses", responses))
    )
    assert_same_rows(
        coverage_df.collect(), [("M", "A", 2, 1, 0, 1), ("M", "B", 1, 0, 1, 0)]
    )


def test_refresh_mapping_is_idempotent_and_quarantines_failed_responses(
    spark, store, fail_once
):
    existing_df = make_df(
        spark,
        "dtc_mapping",
        [make_mapping_entry(1, "A", "first"), make_mapping_entry(2, "A", "second")],
    )
    bodies_by_reason = {
        "no_body": None,
        "malformed_body": '{"respCode":"00000","respData":[]',
        "error_code": '{"respCode":"B1","respData":[]}',
        "no_item_list": '{"respCode":"00000","respData":{}}',
    }
    failed_responses = [
        {**make_lookup_response(response_id), "body": body}
        for response_id, body in enumerate(bodies_by_reason.values(), 10)
    ]
    responses_df = make_df(
        spark,
        "dtc_responses",
        [
            make_lookup_response(2, A="new", B="added"),
            make_lookup_response(1, A="old"),
            *failed_responses,
        ],
    )

    first_run_df = refresh_mapping(store, existing_df, responses_df).select(
        "id", "dtc_description_ch", "action"
    )
    assert_same_rows(
        first_run_df.collect(),
        [(1, "new", "updated"), (2, "second", "kept"), (None, "added", "inserted")],
    )
    written_rows = store.table("dtc_mapping").read().collect()

    fail_once("dtc_mapping")
    with pytest.raises(OSError, match="stopped"):
        refresh_mapping(
            store,
            existing_df,
            make_df(spark, "dtc_responses", [make_lookup_response(3, A="lost")]),
        )
    refresh_mapping(store, existing_df, responses_df)
    assert_same_rows(store.table("dtc_mapping").read().collect(), written_rows)
    assert_same_rows(
        store.table("failed_replies").read().select("reason", "body").collect(),
        bodies_by_reason.items(),
    )


def test_latest_entries_prefer_inserted_entry_without_id(spark):
    entries = [
        make_mapping_entry(9, "A", "stored"),
        {**make_mapping_entry(None, "A", "inserted"), "dtc_level": "2"},
    ]
    (latest_entry,) = fault_mapping.get_latest_entries(
        make_df(spark, "dtc_mapping", entries)
    ).collect()
    assert latest_entry.dtc_description_ch == "inserted"


def test_refreshed_mapping_lookup_uses_latest_response(spark, store):
    older_response = {
        **make_lookup_response(1),
        "body": make_lookup_response(1, A="old", B="old")["body"].replace(
            '"dtcLevel": "1"', '"dtcLevel": "3"'
        ),
    }
    responses_df = make_df(
        spark,
        "dtc_responses",
        [older_response, make_lookup_response(2, A="new", B="new")],
    )
    refresh_mapping(
        store,
        make_df(spark, "dtc_mapping", [make_mapping_entry(1, "B", "stored")]),
        responses_df,
    )
    mapping_df = Warehouse(spark, ".", {"dtc_mapping": store.path("dtc_mapping")}).read(
        "dtc_mapping"
    )
    assert [
        row.dtc_description_ch
        for row in fault_mapping.get_latest_entries(mapping_df).collect()
    ] == ["new", "new"]


def test_malformed_json_with_valid_prefix_yields_no_faults(spark):
    malformed_payloads = [
        '{"X":"BCP"},null] junk',
        '{"X":"BCP"}]',
        '{"X":"BCP"},"',
        '{"X":"BCP"},{}',
        '{"X":"BCP","Y":01}',
    ]
    incidents = crashes(
        spark, {"car": [at(0, dtc_code=payload) for payload in malformed_payloads]}
    )
    assert faults.extract_incident_faults(incidents).collect() == []


def test_flatten_responses_keeps_only_objects_from_valid_bodies(spark):
    bodies = [
        r'{"respCode":"00000","respData":["{oops","{}","\u007b}",[{}], {"dtcNumber" : "A","ecu":"\":"}]}',
        '{"respCode":"00000","respData":[{"dtcNumber":"B",5:1}]}',
        '{"respCode":"00000","respData":[{"dtcNumber":"C"}]},null] junk',
    ]
    responses_df = make_df(
        spark,
        "dtc_responses",
        [
            {**make_lookup_response(response_id), "body": body}
            for response_id, body in enumerate(bodies)
        ],
    )
    entries_df = fault_mapping.flatten_responses(
        fault_mapping.parse_responses(responses_df)
    )
    assert entries_df.select("item_no", "dtc_number", "ecu").collect() == [
        (5, "A", '":')
    ]


def test_unresolved_codes_are_counted_once_per_phase_and_depend_on_vehicle_model(spark):
    fault_rows = [
        at(-6000, dtc_code='{"A":"E","Z":["E","F"],"B":null}'),
        at(0, dtc_code='{"A":"E"}'),
    ]
    incidents = crashes(
        spark, {"known": [*fault_rows, at(0, vehicle_model="M")], "plain": fault_rows}
    )
    unresolved_df = faults.get_unresolved_codes(
        incidents, make_df(spark, "dtc_mapping", [make_mapping_entry(1, "A", None)])
    )
    assert_same_rows(
        unresolved_df.drop("crash_date").collect(),
        [
            ("KNOWN", "pre", "M", 2, "B, Z"),
            ("PLAIN", "pre", None, 3, "A, B, Z"),
            ("PLAIN", "post", None, 1, "A"),
        ],
    )


def test_model_catalog_contains_only_requested_codes_and_observed_models(spark):
    telemetry_df = make_df(
        spark,
        "telemetry",
        [at(0, vehicle_model=model) for model in ("M", "M", "-10000", None)],
    )
    responses_df = make_df(
        spark,
        "dtc_responses",
        [
            {
                **make_lookup_response(1),
                "configuration_level": "N",
                "dtc_numbers": ["A", "C"],
            }
        ],
    )
    entries = [
        make_mapping_entry(1, "A", "old"),
        make_mapping_entry(2, "A", "new"),
        make_mapping_entry(3, "B", "never asked"),
    ]
    entries += [
        {**make_mapping_entry(4, "A", "not driven"), "configuration_level": model}
        for model in ("N", "-10000")
    ]
    catalog_df = fault_mapping.build_model_catalog(
        telemetry_df, responses_df, make_df(spark, "dtc_mapping", entries)
    )
    assert catalog_df.collect() == [("M", "A", 2, None, "1", "new")]
