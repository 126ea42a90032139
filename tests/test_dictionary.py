"""Tests for parsing CSV exports and loading them into the fault dictionary. The malformed records are synthetic."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetjolt.functions.times import UNKNOWN_TIME
from fleetjolt.jobs.fault_tables import load_dictionary
from fleetjolt.layouts import FAULT_DICTIONARY
from fleetjolt.plans.fault_dictionary import REQUIRED_FIELDS
from fleetjolt.sources import csv_exports
from tests.builders import make_df
from tests.comparing import assert_same_rows

FIELDS = ["a", "b", "c"]


def make_csv_record(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_records(spark, raw_records, fields):
    rows = [
        (index, "export.csv", index, text)
        for index, text in enumerate(["header", *raw_records])
    ]
    return csv_exports.parse_records(
        make_df(spark, "dtc_csv_records", rows), list(fields)
    )


def make_dictionary_record(**overrides) -> str:
    return make_csv_record(
        overrides.get(name, "x" if name in REQUIRED_FIELDS else "")
        for name in FAULT_DICTIONARY
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a ,"\\\n\r\t#阀🚗', max_size=6)] * 3),
        min_size=60,
        max_size=100,
    )
)
def test_csv_records_round_trip(spark, records):
    raw_records = [
        make_csv_record(record, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for record in records
    ]
    rows = sorted(
        parse_csv_records(spark, raw_records, FIELDS)
        .select("record_id", "well_formed", *FIELDS)
        .collect()
    )
    assert [row[1:] for row in rows] == [
        (True, *(value or None for value in record)) for record in records
    ] * 2


def test_malformed_record_keeps_raw_text_with_null_fields(spark):
    malformed_records = ["1,2", "1,2,3,4", '1,2,"open', '1,2,"open""', '"1,2,3', ""]
    parsed_df = parse_csv_records(spark, malformed_records, FIELDS).select(
        "csv_text", "well_formed", *FIELDS
    )
    assert_same_rows(
        parsed_df.collect(),
        [(text, False, None, None, None) for text in malformed_records],
    )


def test_long_field_is_not_truncated(spark):
    long_text = 'say "x", ' * 50_000
    assert (
        parse_csv_records(spark, [make_csv_record(["1", long_text, "3"])], FIELDS)
        .first()
        .b
        == long_text
    )


def test_parser_recovers_after_unclosed_quote(spark, tmp_path):
    valid_records = ["7,x,y", '8,x,"quoted"', '10,"two\r\nlines",', "12,x,y"]
    records = [
        '6,x,"open',
        *valid_records[:2],
        '9,"open,y',
        valid_records[2],
        '11,x,"open',
        valid_records[3],
    ]
    (tmp_path / "cut.csv").write_bytes("\r\n".join(["a,b,c", "", *records]).encode())
    parsed_df = csv_exports.read_files(spark, str(tmp_path), FIELDS).orderBy(
        "record_id"
    )
    assert parsed_df.select("csv_text", "well_formed").collect() == [
        (text, text in valid_records) for text in records
    ]


def test_record_ids_follow_file_and_line_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'a,b,c\n1,"two\nlines, ""quoted""", \\\nshort\n', encoding="utf-8"
    )
    (tmp_path / "2.csv").write_text(f'a,b,c\n2,"",{"long" * 50}\n', encoding="utf-8")
    rows = (
        csv_exports.read_files(spark, str(tmp_path), FIELDS)
        .orderBy("record_id")
        .collect()
    )
    assert [row[1:6] for row in rows] == [
        ("1.csv", True, "1", 'two\nlines, "quoted"', " \\"),
        ("1.csv", False, None, None, None),
        ("2.csv", True, "2", None, "long" * 50),
    ]
    assert rows[1].csv_text == "short"


def test_load_dictionary_cleans_appends_and_quarantines_idempotently(
    spark, store, fail_once
):
    rejected_by_reason = {
        "malformed_record": "1,2,3",
        "id_not_integer": make_dictionary_record(id="4.0"),
        "del_flag_not_integer": make_dictionary_record(id="5", del_flag="99999999999"),
        "id_missing": make_dictionary_record(id=""),
        "ecu_missing": make_dictionary_record(id="2", ecu=""),
    }
    valid_records = [
        make_dictionary_record(id="1"),
        make_dictionary_record(id="2", ecu="first", create_time="2024/02/29 01:02:03"),
        make_dictionary_record(id="02"),
    ]
    records_df = parse_csv_records(
        spark, [*rejected_by_reason.values(), *valid_records], FAULT_DICTIONARY
    )
    existing_df = make_df(spark, "dtc_dictionary", [{"id": 1, "ecu": "stored"}])

    fail_once("dtc_dictionary")
    with pytest.raises(OSError, match="stopped"):
        load_dictionary(store, existing_df, records_df)
    loaded_df = load_dictionary(store, existing_df, records_df)
    assert_same_rows(
        loaded_df.select(
            "id",
            "ecu",
            "address",
            "signal",
            "create_time",
            "update_time",
            "del_flag",
            "appended",
        ).collect(),
        [
            (1, "stored", None, None, None, None, None, False),
            (
                2,
                "first",
                None,
                " ",
                datetime(2024, 2, 29, 1, 2, 3),
                UNKNOWN_TIME,
                0,
                True,
            ),
        ],
    )

    assert (
        load_dictionary(store, existing_df, records_df).filter("appended").count() == 0
    )
    assert_same_rows(
        store.table("dtc_dictionary").read().collect(),
        loaded_df.drop("appended").collect(),
    )
    quarantine_df = store.table("rejected_csv_records").read()
    assert_same_rows(
        quarantine_df.select("reason", "csv_text").collect(), rejected_by_reason.items()
    )
