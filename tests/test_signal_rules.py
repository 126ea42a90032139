"""Hand-computed boundary cases for each time window and threshold."""

import math

from fleetjolt.plans import assistance, kinematics, occupants, safety, vehicle
from fleetjolt.rules import Rules
from tests.builders import (
    INVALID,
    NAN,
    T0,
    at,
    collect_by_case,
    assert_cases,
    crashes,
    make_rows_per_second,
)
from tests.comparing import assert_same_rows

FIVE_EARLIER_FRAMES = [at(-20_000 - i) for i in range(5)]


def test_pre_impact_envelope_excludes_crash_pulse(spark):
    boundary_rows = [
        at(-10_001, vehspd=99),
        at(-10_000, vehspd=-30, lonaccr=-1),
        at(-900, vehspd=20, lonaccr=-2),
    ]
    cases = {
        "edges": ([*boundary_rows, at(-899, vehspd=99)], (30, -1, -2)),
        "silent": ([at(-5000, vehspd=INVALID, lonaccr=NAN)], (None, None, None)),
        "nothing": ([], (None, None, None)),
    }
    assert_cases(
        spark, kinematics.pre_impact_envelope, kinematics.ENVELOPE_COLUMNS[:3], cases
    )


def test_second_to_last_reading_skips_invalid_values(spark):
    cases = {
        "several": (make_rows_per_second(-3000, lonaccr=[5, 7, INVALID, 9]), 7),
        "equal": (make_rows_per_second(-3000, lonaccr=[1, 4, 4]), 4),
        "lone": ([at(-10_001, lonaccr=1), at(-10_000, lonaccr=5), at(1, lonaccr=2)], 5),
        "none": ([], None),
    }
    assert_cases(spark, kinematics.readings_before_last, ["prev_lonaccr"], cases)


def test_peaks_preserve_sign(spark):
    cases = {
        "negative": (
            make_rows_per_second(-4000, vehspd=[99, -8, 3, None, 5]),
            (-8, None),
        ),
        "tie": (make_rows_per_second(-2000, vehspd=[4, -4, 1]), (4, None)),
        "pedal": (
            make_rows_per_second(-10_000, brkpedlperct=[99, 50, *[1] * 9]),
            (None, 50),
        ),
    }
    assert_cases(
        spark, kinematics.signed_peaks, ["prev_vehspd", "prev_brkpedlperct"], cases
    )


def test_speed_changes_skip_frames_with_null_speed(spark):
    changes_df = kinematics.compute_speed_changes(
        crashes(
            spark, {"car": make_rows_per_second(-3000, vehspd=[10, None, 35, 30, 0])}
        )
    )
    assert [row.speed_delta for row in changes_df.orderBy("ts").collect()] == [0, 25, 5]


def test_driving_style_scores_only_values_above_thresholds(spark):
    threshold_row = at(
        -1, vehspd=175, brkpedlperct=80, vcuaccrpedlrat=80, lataccr=0.4, lonaccr=0.8
    )
    cases = {
        "at_limits": ([threshold_row], (0, 0, "very_steady")),
        "above": (
            [at(-1, vehspd=176, brkpedlperct=81, vcuaccrpedlrat=81)],
            (0, 3, "aggressive"),
        ),
        "swerving": (
            [at(-1, vehspd=1, lataccr=0.41, lonaccr=0.81)],
            (0, 2, "fairly_steady"),
        ),
        "signed": (
            [at(-1, vehspd=1, lataccr=-2, lonaccr=-2), at(-2, brkpedlperct=99)],
            (0, 0, "very_steady"),
        ),
        "one_jump": (
            make_rows_per_second(-3000, vehspd=[0, 20, 41]),
            (1, 0, "very_steady"),
        ),
        "two_jumps": (
            make_rows_per_second(-3000, vehspd=[0, 21, None, 0, 99]),
            (2, 1, "fairly_steady"),
        ),
        "no_speed": ([at(-1, brkpedlperct=99)], (None, None, None)),
    }
    assert_cases(
        spark, kinematics.driving_style, ["speed_jumps", "score", "style"], cases
    )


def test_impact_direction_is_opposite_to_acceleration(spark):
    def make_impact_rows(longitudinal, lateral):
        return [*FIVE_EARLIER_FRAMES, at(0, lonaccr=longitudinal, lataccr=lateral)]

    def make_rows_for_angle(degrees):
        return make_impact_rows(
            -math.cos(math.radians(degrees)), -math.sin(math.radians(degrees))
        )

    cases = {
        "front": (make_impact_rows(-1, 0), 0),
        "front_negative_zero": (make_impact_rows(-1, -0.0), 0),
        "corner": (make_impact_rows(-1, -1), 45),
        "side": (make_impact_rows(0, -1), 90),
        "rear": (make_impact_rows(0.1, 0), 180),
        "other_side": (make_impact_rows(0, 1), 270),
        "below_edge": (make_rows_for_angle(22.4), 0),
        "above_edge": (make_rows_for_angle(22.6), 45),
        "below_last_edge": (make_rows_for_angle(337.4), 315),
        "above_last_edge": (make_rows_for_angle(337.6), 0),
        "weak": (make_impact_rows(0.09, 0), 360),
        "short_history": (make_impact_rows(1, 0)[1:], 360),
    }
    assert_cases(spark, kinematics.impact_direction, ["direction"], cases)


def test_impact_peak_is_earliest_maximum_of_last_six_frames(spark):
    cases = {
        "seventh_frame": (
            make_rows_per_second(
                -6000, lonaccr=[9, 2, 1, 1, 1, -2, 1], lataccr=[0] * 7
            ),
            (T0 - 5000, 2),
        ),
        "half_a_reading": (
            [*FIVE_EARLIER_FRAMES, at(-1, lonaccr=9), at(0, lonaccr=3, lataccr=4)],
            (T0, 5),
        ),
        "too_old": (
            [*FIVE_EARLIER_FRAMES, at(-10_001, lonaccr=1, lataccr=1)],
            (None, None),
        ),
    }
    assert_cases(spark, kinematics.impact_direction, ["peak_ts", "magnitude"], cases)


def test_most_frequent_state_breaks_ties_by_lowest_value(spark):
    cases = {
        "tie": (
            [
                *make_rows_per_second(-4000, expipvswitch=[2, 2, 1, 1]),
                at(-4000, expipvswitch=2),
            ],
            (1, 2, 4),
        ),
        "none": ([at(0, expipvswitch=INVALID)], (-1, 0, 0)),
    }
    assert_cases(
        spark,
        lambda incidents: vehicle.get_most_frequent_states(incidents).filter(
            "signal_name = 'expipvswitch'"
        ),
        ["top_state", "top_readings", "readings"],
        cases,
    )


def test_extracts_city_from_each_address_format(spark):
    city_by_address = {
        "甲省-乙市-丙区": "乙市",
        "丁市-丁城区-戊区": "丁市",
        "open road": "open road",
        "a--b": "",
        "-10000": None,
    }
    cases = {
        str(i): ([at(0, position=address)], city)
        for i, (address, city) in enumerate(city_by_address.items())
    }
    assert_cases(spark, vehicle.incident_city, ["city"], cases)


def test_tyre_health_excludes_last_three_frames(spark):
    def make_pressure_rows(*kpa):
        return make_rows_per_second(-10_000, frntletyrepval=[*kpa, 1, None, 1])

    cases = {
        "limits": (make_pressure_rows(228, 440), (228, 440, "ok")),
        "low": (make_pressure_rows(250, 227.9), (227.9, 250, "low")),
        "high": (make_pressure_rows(250, 441, INVALID), (250, 441, "high")),
        "both": (make_pressure_rows(250, 100, 450), (100, 450, "low_and_high")),
        "always_low": (make_pressure_rows(100, 100), (100, 100, "signal_lost")),
        "too_few": (make_pressure_rows(), (None, None, "signal_lost")),
    }
    assert_cases(
        spark,
        lambda incidents: safety.check_tyre_health(incidents).filter(
            "phase = 'pre' AND wheel = 'FL'"
        ),
        ["min_kpa", "max_kpa", "status"],
        cases,
    )


def test_safety_response_checks_return_pass_fail_or_null(spark):
    passing_rows = make_rows_per_second(
        2000,
        drvrwinperctposn=[0, 20],
        stsofindcr=[3, 0],
        vcuhvst=[1, 3],
        hvbattinsulrn=[450, INVALID, 1],
    )
    failing_rows = make_rows_per_second(
        2000,
        drvrwinperctposn=[90, 19.9],
        stsofindcr=[3, 4],
        vcuhvst=[0, 1],
        hvbattinsulrn=[449],
    )
    cases = {
        "passing": (
            [*passing_rows, at(3000, frntmotmodsts=9), at(10_001, vcuhvst=1)],
            (1,) * 5,
        ),
        "failing": (
            [*failing_rows, at(0, frntmotmodsts=19), at(3001, frntmotmodsts=9)],
            (0,) * 5,
        ),
        "unknown": ([at(0, frntmotmodsts=INVALID, hvbattinsulrn=NAN)], (None,) * 5),
    }
    checks = (
        "window_driver",
        "hazard_lights",
        "high_voltage",
        "insulation",
        "front_motor",
    )
    flag_columns = [safety.RESPONSE_CHECKS[check] for check in checks]
    assert_cases(
        spark, lambda incidents: incidents.measure(safety.response), flag_columns, cases
    )


def test_thresholds_are_configurable(spark):
    incidents = crashes(
        spark, {"car": [at(0, hvbattinsulrn=400)]}, Rules(min_insulation=300)
    )
    assert collect_by_case(
        incidents.measure(safety.response), "post_hvbattinsulrn_ok"
    ) == {"car": 1}


def test_assistance_activity_uses_first_contiguous_active_period(spark):
    rows_with_gap = [at(-9000, noasysstsfrmadd=9), at(0, noasysstsfrmadd=3)]
    cases = {
        "broken": (
            make_rows_per_second(-5000, noasysstsfrmadd=[0, 3, 4, None, 5]),
            (T0 - 4000, T0 - 3000, None),
        ),
        "gap": ([*rows_with_gap, at(-20_000, adsfcwstsfrmadd=2)], (T0 - 9000, T0, 1)),
        "idle": (
            [
                at(0, noasysstsfrmadd=10, adsfcwstsfrmadd=1),
                at(-20_001, adsfcwstsfrmadd=2),
            ],
            (None, None, 0),
        ),
    }
    columns = ["figure_noa_start", "figure_noa_end", "prev_fcw_status"]
    assert_cases(spark, assistance.assistance_activity, columns, cases)


def test_driver_state_classifies_pedals_belt_and_motion(spark):
    def make_state_rows(brake, accelerator, belt, speed, gear):
        pedals = {"brkpedlperct": brake, "vcuaccrpedlrat": accelerator}
        return [at(0, **pedals, drvrbucsts=belt, vehspd=speed, vcuactgearlvr=gear)]

    cases = {
        "resting": (
            make_state_rows(0.01, 0, 0, 0.9, 3),
            ("neither", "worn", "stationary"),
        ),
        "braking": (
            make_state_rows(0.02, 0, 1, 1, 3),
            ("brake_only", "not_worn", "forward"),
        ),
        "backing": (
            make_state_rows(0, 5, None, 5, 1),
            ("accelerator_only", None, "reversing"),
        ),
        "coasting": (
            make_state_rows(5, 5, 0, 5, 2),
            ("both", "worn", "neutral_coasting"),
        ),
        "parked_gear": (make_state_rows(5, None, 0, 5, 0), (None, "worn", "unknown")),
        "negative": (make_state_rows(None, 0, 0, -5, 1), (None, "worn", "stationary")),
        "silent": ([], (None, None, None)),
    }
    assert_cases(spark, occupants.driver_state, ["pedals", "belt", "motion"], cases)


def test_door_outcomes_are_evaluated_independently(spark):
    cases = {
        "closed": (
            make_rows_per_second(-1000, doordrvrsts=[1, 2, 2]),
            ("stayed_closed", None),
        ),
        "damaged": (
            make_rows_per_second(0, doordrvrsts=[2, 1, 0]),
            ("possibly_damaged", None),
        ),
        "opened": (
            [at(2500, doordrvrsts=1), at(60_001, doordrvrsts=0)],
            ("opened", 2.5),
        ),
        "other_code": (make_rows_per_second(0, doordrvrsts=[2, 3]), ("unknown", None)),
        "silent": ([at(0, doorpasssts=2)], ("unknown", None)),
    }
    columns = ["status", "opened_after_s"]
    assert_cases(
        spark,
        lambda incidents: occupants.get_door_outcomes(incidents).filter(
            "door = 'driver'"
        ),
        columns,
        cases,
    )


def test_doors_opened_at_different_times_are_grouped_separately(spark):
    rows = make_rows_per_second(
        0,
        doordrvrsts=[2, 1],
        doorpasssts=[2, 2],
        doorlerests=[1, 1],
        doorrirests=[2, 2],
    )
    assert_same_rows(
        occupants.group_doors_by_outcome(crashes(spark, {"car": rows}))
        .drop("vin", "crash_date")
        .collect(),
        [
            (1, "opened", 1.0, "driver"),
            (2, "stayed_closed", None, "passenger,rear_right"),
            (3, "opened", 0.0, "rear_left"),
        ],
    )


def test_detects_driver_exit_from_seat_occupancy(spark):
    cases = {
        "left": (make_rows_per_second(59_000, drvrocupcysts=[1, 0]), ("left", 60)),
        "empty": ([at(0, drvrocupcysts=0)], ("left", 0)),
        "stayed": (
            make_rows_per_second(60_000, drvrocupcysts=[1, 0]),
            ("not_seen_leaving", None),
        ),
        "silent": ([], ("unknown", None)),
    }
    assert_cases(spark, occupants.driver_exit, ["status", "left_after_s"], cases)
