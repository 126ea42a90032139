"""Tests for per-signal listings and fleet statistics, with hand-computed expected results."""

import json
from datetime import datetime

from fleetjolt.plans import alarms, fleet, occupants, safety, vehicle
from tests.builders import (
    DAY,
    INVALID,
    NAN,
    T0,
    at,
    collect_by_case,
    crashes,
    make_rows_per_second,
    make_df,
    make_mapping_entry,
    make_case_telemetry,
)
from tests.comparing import assert_same_rows

FRONTAL_IMPACT_ROWS = make_rows_per_second(
    -5000, lonaccr=[0, 0, 0, 0, 0, -2], lataccr=[0] * 6
)


def test_partial_rows_merge_into_complete_frame(spark):
    front_signals = {"doordrvrsts": 1, "doorpasssts": 2}
    rear_signals = {"doorlerests": 2, "doorrirests": 0, "drvrocupcysts": 1}
    rows = [
        at(1, **front_signals),
        at(1, **rear_signals),
        at(2, **front_signals),
        at(3, **front_signals, **rear_signals),
        at(3, doorlerests=INVALID),
    ]
    rows += [at(dt, **front_signals, **rear_signals) for dt in (-1, 60_000, 60_001)]
    complete_frames_df = occupants.get_complete_frames(
        crashes(spark, {"car": rows})
    ).select("dt", *front_signals, *rear_signals)
    assert_same_rows(
        complete_frames_df.collect(), [(1, 1, 2, 2, 0, 1), (60_000, 1, 2, 2, 0, 1)]
    )


def test_pulse_extremes_are_signed_and_use_only_valid_frames_in_window(spark):
    speeds = [
        (-3001, -99),
        (-3000, -7),
        (-1, NAN),
        (1, INVALID),
        (2, 90),
        (2, 3),
        (3000, 5),
        (3001, 99),
    ]
    extremes_df = vehicle.compute_pulse_extremes(
        crashes(spark, {"car": [at(dt, vehspd=speed) for dt, speed in speeds]})
    )
    missing_signal_rows = [
        (signal, 0, None, None)
        for signal in ("hvbattinsulrn", "stsofindcr", "lonaccr", "lataccr")
    ]
    assert_same_rows(
        extremes_df.drop("vin", "crash_date").collect(),
        [("vehspd", 3, -7.0, 5.0), *missing_signal_rows],
    )


def test_motor_trace_is_time_ordered_and_matches_discharge_state_exactly(spark):
    rows = [
        at(dt, frntmotmodsts=state)
        for dt, state in ((3000, 4), (-3000, 19), (1, INVALID), (2, 4), (3001, 9))
    ]
    traces_df = safety.get_motor_traces(
        crashes(spark, {"car": [*rows, at(9, remotmodsts=10), at(10, remotmodsts=9)]})
    )
    assert_same_rows(
        traces_df.select("signal_name", "trace", "discharged").collect(),
        [("frntmotmodsts", "19, 4, 4", 0), ("remotmodsts", "10, 9", 1)],
    )


def test_reconcile_assigns_all_five_states(spark):
    reports = [("done", T0), ("DONE", T0 + 1), ("STALE", T0 + 1), ("ONLY_STORED", T0)]
    reconciled_df = alarms.reconcile(
        make_df(
            spark,
            "crash_alarms",
            [(warning_id, "quiet", None, T0) for warning_id in "aab"],
        ),
        make_df(
            spark,
            "analysis_requests",
            [(1, "asked", DAY), (1, "asked", DAY), (2, "STALE", DAY)],
        ),
        make_df(
            spark,
            "telemetry",
            make_case_telemetry(
                {vin: [] for vin in ("DONE", "STALE", "ASKED", "UNNOTICED")}
            ),
        ),
        make_df(
            spark,
            "stored_reports",
            [{"vin": vin, "crash_date": DAY, "ts": ts} for vin, ts in reports],
        ),
    )
    assert collect_by_case(reconciled_df, "alarms", "requests", "reports", "state") == {
        "quiet": (2, 0, 0, "no_incident"),
        "done": (0, 0, 2, "reported"),
        "stale": (0, 1, 1, "stale_report"),
        "asked": (0, 1, 0, "pending"),
        "unnoticed": (0, 0, 0, "unrequested"),
    }


def test_failure_rates_exclude_checks_without_readings(spark):
    cases = {"on": [at(0, stsofindcr=3)], "off": [at(0, stsofindcr=0)], "silent": []}
    rates_df = fleet.safety_failure_rates(crashes(spark, cases)).filter(
        "check_name IN ('hazard_lights', 'insulation')"
    )
    assert_same_rows(
        rates_df.collect(),
        [
            ("unknown", "unknown", "hazard_lights", 3, 2, 1, 0.5),
            ("unknown", "unknown", "insulation", 3, 0, 0, None),
        ],
    )


def test_top_ten_faults_break_ties_by_ascending_code(spark):
    ecus_by_code = {
        **dict.fromkeys("ABCDEFGHIJ", "EPS"),
        "Z": ["BCP", "BCS"],
        "0": "RADIO",
    }
    cases = {
        "many": [at(-6000, vehicle_model="M", dtc_code=json.dumps(ecus_by_code))],
        "few": [
            at(-6000, vehicle_model="M", dtc_code='{"Z":"BCP","0":"RADIO"}'),
            at(0, dtc_code='{"J":"EPS"}'),
        ],
    }
    mapping_df = make_df(spark, "dtc_mapping", [make_mapping_entry(1, "Z", "valve")])
    expected_tied_rows = [
        ("M", rank, code, None, 1) for rank, code in enumerate("ABCDEFGHI", 2)
    ]
    top_faults_df = fleet.top_pre_impact_faults(crashes(spark, cases), mapping_df)
    assert_same_rows(
        top_faults_df.collect(), [("M", 1, "Z", "valve", 2), *expected_tied_rows]
    )


def test_crash_induced_faults_exclude_pre_impact_codes_from_any_ecu(spark):
    fault_rows = [
        at(-6000, dtc_code='{"OLD":"E"}'),
        at(1000, dtc_code='{"OLD":"F","NEW":["E","F"]}'),
    ]
    cases = {
        "hit": [*FRONTAL_IMPACT_ROWS, *fault_rows],
        "spared": FRONTAL_IMPACT_ROWS,
        "undetermined": fault_rows,
    }
    induced_faults_df = fleet.crash_induced_faults(crashes(spark, cases))
    assert_same_rows(
        induced_faults_df.collect(), [(0, "NEW", 1, 2, 0.5), (360, "NEW", 1, 1, 1.0)]
    )


def test_assistance_outcomes_use_highest_assistance_level_and_interpolated_median(
    spark,
):
    cases = {
        f"cruising{speed}": [at(0, adsaccstsfrmadd=2, vehspd=speed)]
        for speed in (10, -20, 30, 100)
    }
    cases["cruising10"] += [at(-15_000, adsfcwstsfrmadd=2)]
    cases["navigating"] = [
        at(0, adsaccstsfrmadd=2, noasysstsfrmadd=3, adsaebstsfrmadd=2)
    ]
    assert_same_rows(
        fleet.assistance_outcomes(crashes(spark, cases)).collect(),
        [
            ("acc", "unknown", 4, 1, 0, 40.0, 25.0),
            ("noa", "unknown", 1, 0, 1, None, None),
        ],
    )


def test_damage_rates_exclude_unknown_and_already_damaged_components(spark):
    tyre_rows = make_rows_per_second(
        -10_000, frntletyrepval=[250] * 11 + [90] * 10, frntrityrepval=[90] * 21
    )
    cases = {
        "hit": [*FRONTAL_IMPACT_ROWS, *tyre_rows, at(1, doordrvrsts=0)],
        "spared": [*FRONTAL_IMPACT_ROWS, at(1, doordrvrsts=2)],
    }
    damage_df = fleet.damage_by_direction(crashes(spark, cases)).filter(
        "component IN ('driver', 'passenger', 'FL', 'FR')"
    )
    assert_same_rows(
        damage_df.collect(),
        [
            (0, "driver", 2, 1, 0.5),
            (0, "passenger", 0, 0, None),
            (0, "FL", 1, 1, 1.0),
            (0, "FR", 0, 0, None),
        ],
    )


def test_counts_crashes_and_vehicles_by_city_and_month(spark):
    next_day_impact = at(
        86_400_000, crash_date=DAY + 1, impctevntsts=1, position="Town"
    )
    cases = {
        "twice": [
            at(-1000, position="Town", vehspd=180, brkpedlperct=90, lataccr=0.5),
            next_day_impact,
        ],
        "lost": [],
    }
    weather_df = make_df(
        spark,
        "weather_responses",
        [(1, "Town", datetime(2024, 1, 1), '{"cod":200,"visibility":800}')],
    )
    assert_same_rows(
        fleet.incidents_by_city_and_month(crashes(spark, cases), weather_df).collect(),
        [
            ("Town", 202401, 2, 1, 1, 1, 800.0, 180.0),
            ("unknown", 202401, 1, 1, 0, 0, None, None),
        ],
    )
