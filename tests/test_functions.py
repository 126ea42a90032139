"""Tests for datetime, numeric and string SQL expressions."""

from datetime import datetime

import pytest

from fleetjolt.functions import text, times
from fleetjolt.functions.sql import literal
from tests.builders import NAN, T0, make_df


@pytest.fixture(autouse=True)
def distant_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})


def assert_maps(spark, expression: str, data_type: str, expected: dict) -> None:
    input_df = make_df(spark, {"x": data_type}, [(value,) for value in expected])
    assert [row[0] for row in input_df.selectExpr(expression).collect()] == list(
        expected.values()
    )


def test_local_iso_time_omits_zero_fractional_seconds(spark):
    expected = {
        T0: "2024-01-01T08:00:00+08:00",
        T0 + 120: "2024-01-01T08:00:00.120000+08:00",
        1_710_009_000_007: "2024-03-10T02:30:00.007000+08:00",
        -28_800_001: "1969-12-31T23:59:59.999000+08:00",
    }
    assert_maps(spark, times.local_iso_time("x"), "bigint", expected)


def test_local_date_changes_at_local_midnight(spark):
    midnight_ms = T0 + 16 * times.HOUR_MS
    expected = {
        midnight_ms - 1: 20240101,
        midnight_ms: 20240102,
        None: None,
        2**62: None,
        10**17: None,
    }
    assert_maps(spark, times.local_date("x"), "bigint", expected)


def test_timestamp_parsing_accepts_only_four_formats(spark):
    expected_timestamp = datetime(2024, 3, 10, 2, 30)
    invalid_inputs = [
        "2023-02-30",
        "2024-03-10 24:00:00",
        "2024/03/10",
        "2024-3-1",
        " 2024-03-10",
        "0000-01-01",
        None,
    ]
    expected = {
        **dict.fromkeys(
            ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "2024/03/10 02:30:00"],
            expected_timestamp,
        ),
        "2024-03-10": datetime(2024, 3, 10),
        **dict.fromkeys(
            [*invalid_inputs, "2024-03-10 02:30:00Z", "2024-03-10\n"],
            times.UNKNOWN_TIME,
        ),
    }
    assert_maps(spark, times.parse_timestamp_or_default("x"), "string", expected)


def test_whole_days_between_rounds_down(spark):
    start = times.timestamp_literal(datetime(2024, 3, 9, 12))
    expected = {
        "2024-03-10 11:59:59.999999": 0,
        "2024-03-10 12:00": 1,
        "2024-03-09 11:00": -1,
        "2024-03-08 12:00": -1,
    }
    assert_maps(
        spark,
        times.whole_days_between(start, "CAST(x AS TIMESTAMP_NTZ)"),
        "string",
        expected,
    )


def test_format_decimal_rounds_half_away_from_zero(spark):
    expected = {
        2.675: "2.68",
        -0.125: "-0.13",
        0.00495: "0.01",
        -0.001: "0.00",
        1e40: f"1{'0' * 40}.00",
    }
    assert_maps(
        spark,
        text.format_decimal("x", 2),
        "double",
        {**expected, float("inf"): None, NAN: None, None: None},
    )
    assert_maps(
        spark,
        text.format_decimal("x", 0),
        "double",
        {2.5: "3", -0.4: "0", 100.0: "100"},
    )


def test_literals_and_templates_escape_special_characters(spark):
    special_chars = 'it\'s a \\ "test"\n阀'
    assert_maps(spark, literal(special_chars), "int", {1: special_chars})
    assert_maps(
        spark,
        text.render_template("it's {x} %"),
        "int",
        {5: "it's 5 %", None: "it's unknown %"},
    )
