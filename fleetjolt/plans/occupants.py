"""Occupant behaviour: pre-impact pedal and seat belt use, and post-impact door and seat status."""

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import array_of, literal, named_struct
from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.plans import kinematics
from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules

DOORS = {
    "driver": "doordrvrsts",
    "passenger": "doorpasssts",
    "rear_left": "doorlerests",
    "rear_right": "doorrirests",
}
SEAT_OCCUPANCY_SIGNAL = "drvrocupcysts"

# Status codes for the door, seat, belt and gear signals.
DOOR_DAMAGED, DOOR_OPEN, DOOR_CLOSED = 0, 1, 2
SEAT_EMPTY = 0
BELT_WORN = 0
GEAR_REVERSE, GEAR_NEUTRAL, GEAR_DRIVE = 1, 2, 3


def conduct(rules: Rules) -> Measures:
    """Define measures for pedal use, seat belt use and vehicle motion. Each is null if its readings are missing."""
    return (kinematics.before_last(rules) + kinematics.peaks(rules)).deriving(
        _braking=f"prev_brkpedlperct_crash > {rules.pedal_pressed_percent}",
        _accelerating=f"prev_vcuaccrpedlrat_crash > {rules.pedal_pressed_percent}",
        pedals="""CASE WHEN _braking IS NULL OR _accelerating IS NULL THEN NULL
                       WHEN _braking AND _accelerating THEN 'both'
                       WHEN _braking THEN 'brake_only'
                       WHEN _accelerating THEN 'accelerator_only'
                       ELSE 'neither' END""",
        belt=f"CASE WHEN belt_state = {BELT_WORN} THEN 'worn' WHEN belt_state IS NOT NULL THEN 'not_worn' END",
        motion=f"""CASE WHEN prev_vehspd IS NULL THEN NULL
                        WHEN prev_vehspd < {rules.moving_kmh} THEN 'stationary'
                        WHEN prev_vcuactgearlvr = {GEAR_DRIVE} THEN 'forward'
                        WHEN prev_vcuactgearlvr = {GEAR_NEUTRAL} THEN 'neutral_coasting'
                        WHEN prev_vcuactgearlvr = {GEAR_REVERSE} THEN 'reversing'
                        ELSE 'unknown' END""",
    )


def _door_outcome(signal: str, rules: Rules) -> str:
    opened_after = series.seconds_until(f"{signal} = {DOOR_OPEN}", rules.aftermath)
    damaged = (
        f"{series.any_frame_matches(f'{signal} = {DOOR_DAMAGED}', rules.aftermath)} = 1"
    )
    always_closed = (
        f"{series.any_frame_matches(f'{signal} <> {DOOR_CLOSED}', rules.aftermath)} = 0"
    )
    return named_struct(
        status=f"""CASE WHEN {always_closed} THEN 'stayed_closed'
                        WHEN {damaged} THEN 'possibly_damaged'
                        WHEN {opened_after} IS NOT NULL THEN 'opened'
                        ELSE 'unknown' END""",
        opened_after_s=f"IF({damaged}, NULL, {opened_after})",
    )


def doors(rules: Rules) -> Measures:
    """Define measures that classify each door independently and group the doors by outcome."""
    outcomes = array_of(
        named_struct(door=literal(door), outcome=_door_outcome(signal, rules))
        for door, signal in DOORS.items()
    )
    group = named_struct(
        outcome="shared",
        doors="array_join(filter(doors, one -> one.outcome = shared).door, ',')",
    )
    return Measures(
        rules.aftermath, tuple(DOORS.values()), {"doors": outcomes}
    ).deriving(
        door_groups=f"transform(array_distinct(doors.outcome), shared -> {group})"
    )


def seat(rules: Rules) -> Measures:
    """Define measures for whether and when the driver's seat was vacated."""
    aggregates = {
        "_seat_readings": series.frame_count(
            rules.aftermath, f"{SEAT_OCCUPANCY_SIGNAL} IS NOT NULL"
        ),
        "left_after_s": series.seconds_until(
            f"{SEAT_OCCUPANCY_SIGNAL} = {SEAT_EMPTY}", rules.aftermath
        ),
    }
    return Measures(rules.aftermath, (SEAT_OCCUPANCY_SIGNAL,), aggregates).deriving(
        seat_status="""CASE WHEN left_after_s IS NOT NULL THEN 'left'
                            WHEN _seat_readings > 0 THEN 'not_seen_leaving'
                            ELSE 'unknown' END"""
    )


def driver_state(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``conduct`` measures."""
    return incidents.measure(conduct).selectExpr(
        *VEHICLE_DAY_KEY, "pedals", "belt", "motion"
    )


def get_door_outcomes(incidents: Incidents) -> DataFrame:
    """Return one row per incident and door with the door's outcome."""
    return (
        incidents.measure(doors)
        .selectExpr(*VEHICLE_DAY_KEY, "inline(doors)")
        .selectExpr(*VEHICLE_DAY_KEY, "door", "outcome.*")
    )


def group_doors_by_outcome(incidents: Incidents) -> DataFrame:
    """Return one row per incident and distinct door outcome, numbering groups in order of their first door."""
    return (
        incidents.measure(doors)
        .selectExpr(*VEHICLE_DAY_KEY, "posexplode(door_groups) AS (place, members)")
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "place + 1 AS group_no",
            "members.outcome.*",
            "members.doors",
        )
    )


def driver_exit(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``seat`` measures."""
    return incidents.measure(seat).selectExpr(
        *VEHICLE_DAY_KEY, "seat_status AS status", "left_after_s"
    )


def get_complete_frames(incidents: Incidents) -> DataFrame:
    """Return the post-impact frames in which all door and seat signals are non-null."""
    signals = [*DOORS.values(), SEAT_OCCUPANCY_SIGNAL]
    frames_df = incidents.frames(incidents.rules.aftermath, signals)
    return frames_df.dropna(subset=signals).selectExpr(*FRAME_KEY, "dt", *signals)
