"""Tests for raw telemetry cleaning and incident detection."""

import pytest

from fleetjolt.functions import series
from fleetjolt.operators import frames
from fleetjolt.plans import incidents, late_data, report, vehicle
from fleetjolt.plans.categories import get_shown_signals
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.plans.uploads import sessionize_impacts, upload_coverage
from fleetjolt.rules import Span
from tests.builders import (
    DAY,
    INVALID,
    NAN,
    T0,
    at,
    collect_by_case,
    assert_cases,
    crashes,
    make_df,
    make_case_telemetry,
)
from tests.comparing import assert_same_rows


def telemetry(spark, **cases):
    return make_df(spark, "telemetry", make_case_telemetry(cases, crash=False))


def test_merge_frames_keeps_last_received_value_per_signal(spark):
    telemetry_df = telemetry(
        spark,
        halves=[at(0, vehspd=10, driving_mode="eco"), at(0, vehspd=12, vin="HALVES")],
        withdrawn=[
            at(0, vehspd=10, driving_mode="eco"),
            at(0, vehspd=INVALID, driving_mode="-10000"),
        ],
        not_a_number=[at(0, vehspd=10), at(0, vehspd=NAN, driving_mode="")],
        reordered=[
            at(0, seq=91, vehspd=2),
            at(0, seq=90, vehspd=1),
            at(0, seq=90, vehspd=1),
        ],
        resent=[
            *[at(0, seq=80, vehspd=3)] * 3,
            *[at(0, seq=81, vin="RESENT")] * 2,
            at(0, seq=82),
        ],
        keyless=[at(0, crash_date=None), {"ts": None}, at(0, vin=None)],
    )
    assert collect_by_case(
        frames.merge_frames(telemetry_df), "source_rows", "vehspd", "driving_mode"
    ) == {
        "halves": (2, 12, "eco"),
        "withdrawn": (2, None, None),
        "not_a_number": (2, 10, ""),
        "reordered": (2, 2, None),
        "resent": (3, 3, None),
    }


def test_deduplication_keeps_first_received_row_unchanged(spark):
    telemetry_df = telemetry(
        spark,
        car=[
            at(0, seq=7, lonaccr=1),
            at(0, seq=3, vehspd=INVALID),
            at(0, seq=3, vehspd=INVALID),
        ],
    )
    assert collect_by_case(
        frames.deduplicate_by_first_arrival(telemetry_df), "seq", "vehspd", "lonaccr"
    ) == {"car": (3, INVALID, None)}


def test_merge_code_lists_unions_slash_delimited_codes_and_skips_json(spark):
    telemetry_df = telemetry(
        spark,
        lists=[at(0, dtc_code="B/A"), at(0, dtc_code="A//C/"), at(0)],
        verbatim=[at(0, dtc_code="a/ A/A")],
        json=[at(0, dtc_code='{"A":"x/y"}')],
        slashes=[at(0, dtc_code="//")],
    )
    assert collect_by_case(
        frames.merge_code_lists(telemetry_df), "codes", "code_count"
    ) == {
        "lists": ("A/B/C", 3),
        "verbatim": (" A/A/a", 3),
        "json": ("", 0),
        "slashes": ("", 0),
    }


def test_quality_summary_counts_duplicates_once_without_merging_rows(spark):
    duplicate_row = at(0, seq=50, vehspd=1, soft_version="", remotmodsts=INVALID)
    telemetry_df = telemetry(
        spark,
        car=[
            duplicate_row,
            duplicate_row,
            at(0, vehspd=NAN),
            at(0, vehspd=INVALID, soft_version="-10000"),
        ],
    )
    counts = {
        row.signal_name: row[3:]
        for row in frames.summarize_reading_quality(telemetry_df).collect()
    }
    assert len(counts) == 46
    assert (counts["vehspd"], counts["soft_version"], counts["remotmodsts"]) == (
        (1, 1, 1),
        (1, 1, 1),
        (0, 2, 1),
    )


def test_first_impact_time_is_unaffected_by_corrections_and_later_impacts(spark):
    cases = {
        "corrected": ([at(0, impctevntsts=0, vid="new")], (T0, "new")),
        "twice": ([at(5000, impctevntsts=1, vid="later")], (T0, "id-twice")),
        "earlier": ([at(-5000, impctevntsts=1)], (T0 - 5000, None)),
    }
    assert_cases(spark, incidents.first_impact, ["t0", "vid"], cases)


def test_anchor_conflicts_flag_one_millisecond_mismatch(spark):
    cases = {
        "exact": ([at(0, impctevntsts_ts=T0)], (0, False)),
        "early": ([at(0, impctevntsts_ts=T0 - 1)], (-1, True)),
        "invalid": ([at(0, impctevntsts_ts=INVALID)], (None, None)),
    }
    assert_cases(spark, incidents.anchor_conflicts, ["gap_ms", "conflict"], cases)


def test_incident_window_is_inclusive_and_limited_to_crash_date(spark):
    rows = [
        at(-600_001),
        at(-600_000),
        at(60_000, seq=9),
        at(60_000, seq=9),
        at(60_001),
        at(1, crash_date=DAY + 1),
    ]
    window_df = incidents.extract_incident_window(crashes(spark, {"car": rows}))
    assert sorted(row.dt for row in window_df.collect()) == [
        -600_000,
        0,
        60_000,
        60_000,
    ]


def test_detection_can_be_limited_to_requested_days(spark):
    telemetry_df = make_df(spark, "telemetry", make_case_telemetry({"A": [], "B": []}))
    requests_df = make_df(
        spark,
        "analysis_requests",
        [(1, "a", DAY), (2, "a", DAY), (3, "B", DAY + 1), (4, None, DAY)],
    )
    assert Incidents.detect(telemetry_df, only=requests_df).anchors.collect() == [
        ("A", DAY, T0)
    ]
    assert [
        row.vin
        for row in incidents.get_requested_telemetry(
            telemetry_df, requests_df
        ).collect()
    ] == ["A"]


def test_timeline_keeps_unknown_signals_and_handles_empty_signal_list(spark):
    detected_incidents = crashes(
        spark, {"car": [at(-10_001, vehspd=1), at(-10_000, vehspd=2, position="x")]}
    )
    config_lines = [
        (1, "signals_shown", name)
        for name in ("VehSpd", "vehspd", "position", "it's odd")
    ]
    timeline_df = vehicle.build_timeline(
        detected_incidents,
        get_shown_signals(make_df(spark, "config_lines", config_lines)),
    )
    expected_readings = {
        "vehspd": [2.0, None],
        "position": [None, None],
        "it's odd": [None, None],
    }
    assert_same_rows(
        timeline_df.select("signal_name", "frame_no", "reading").collect(),
        [
            (name, frame_no, value)
            for name, values in expected_readings.items()
            for frame_no, value in enumerate(values, 1)
        ],
    )
    assert (
        vehicle.build_timeline(
            detected_incidents, get_shown_signals(make_df(spark, "config_lines", []))
        ).collect()
        == []
    )


def test_measure_accepts_custom_measures_and_rejects_name_conflicts(spark):
    def build_torque_measures(rules):
        return Measures(
            rules.approach,
            ["steerwhltq"],
            {"torque": series.max_in_span("steerwhltq", rules.approach)},
        )

    detected_incidents = crashes(
        spark, {"car": [at(-1, steerwhltq=3, vehicle_model="M")]}
    )
    assert collect_by_case(
        detected_incidents.measure(build_torque_measures, vehicle.model),
        "torque",
        "vehicle_model",
    ) == {"car": (3, "M")}
    with pytest.raises(ValueError, match="torque"):
        detected_incidents.measure(
            build_torque_measures,
            lambda rules: Measures(Span(0, 1), [], {"torque": "count(*)"}),
        )


def test_impact_session_ends_when_gap_exceeds_one_minute(spark):
    telemetry_df = telemetry(
        spark,
        car=[at(dt, impctevntsts=1) for dt in (0, 0, 59_999, 119_999, 180_000)]
        + [at(150_000)],
    )
    assert_same_rows(
        sessionize_impacts(telemetry_df).drop("vin", "crash_date").collect(),
        [(1, T0, T0 + 119_999, 3), (2, T0 + 180_000, T0 + 180_000, 1)],
    )


def test_coverage_distinguishes_partial_and_complete_uploads(spark):
    cases = {
        "whole": (
            [at(-700_000), at(-10_000), at(-3000), at(10_000)],
            (4, 10_000, True, True),
        ),
        "fragment": ([], (1, None, False, False)),
        "only_ends": ([at(-600_000), at(60_000)], (3, 600_000, False, False)),
        "hole_in_approach": (
            [at(-20_000), at(-4000), at(5000), at(10_000)],
            (5, 16_000, False, True),
        ),
        "holes_outside": (
            [at(-600_000), at(-10_000), at(10_000), at(60_000)],
            (5, 590_000, True, True),
        ),
    }
    assert_cases(
        spark,
        upload_coverage,
        ["frames", "longest_gap_ms", "covers_approach", "covers_response"],
        cases,
    )


def test_extreme_timestamps_do_not_overflow(spark):
    min_ts, max_ts = -(2**63), 2**63 - 1
    cases = {
        "last": [
            {"ts": max_ts, "impctevntsts": 1, "impctevntsts_ts": min_ts},
            {"ts": max_ts - 1},
            {"ts": min_ts},
        ],
        "first": [
            {"ts": min_ts, "impctevntsts": 1, "impctevntsts_ts": min_ts},
            {"ts": max_ts, "impctevntsts": 1},
        ],
    }
    telemetry_df = make_df(spark, "telemetry", make_case_telemetry(cases, crash=False))
    detected_incidents = Incidents.detect(telemetry_df)
    window_df = incidents.extract_incident_window(detected_incidents).select(
        "vin", "dt"
    )
    assert_same_rows(window_df.collect(), [("LAST", 0), ("LAST", -1), ("FIRST", 0)])
    conflicts_df = incidents.anchor_conflicts(detected_incidents)
    assert collect_by_case(conflicts_df, "gap_ms", "conflict") == {
        "last": (None, True),
        "first": (0, False),
    }
    assert collect_by_case(
        report.build_basic_section(detected_incidents), "basic_crash_time"
    ) == {"last": None, "first": None}
    assert sessionize_impacts(telemetry_df).count() == 3
    assert [
        row.seq for row in late_data.find_late_arrivals(telemetry_df).collect()
    ] == [2]
