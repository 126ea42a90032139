"""Queries for per-incident signal analysis."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.plans import assistance, kinematics, occupants, safety, vehicle
from fleetjolt.queries.inputs import load_incidents


def frame_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the speed change between consecutive readings in the ten minutes before each impact."""
    return kinematics.compute_speed_changes(load_incidents(spark, folder))


def pre_impact_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum speed and the acceleration range in the ten seconds before each impact."""
    return kinematics.pre_impact_envelope(load_incidents(spark, folder))


def nth_latest_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second-to-last valid acceleration, pedal and seat belt readings."""
    return kinematics.readings_before_last(load_incidents(spark, folder))


def signed_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recent speed, steering, gear and pedal readings with the largest magnitude, preserving sign."""
    return kinematics.signed_peaks(load_incidents(spark, folder))


def driving_style(spark: SparkSession, folder: str) -> DataFrame:
    """Score the driving style in the ten minutes before each impact."""
    return kinematics.driving_style(load_incidents(spark, folder))


def impact_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate from which of eight directions each vehicle was hit."""
    return kinematics.impact_direction(load_incidents(spark, folder))


def window_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum and maximum of five signals within three seconds of each impact."""
    return vehicle.compute_pulse_extremes(load_incidents(spark, folder))


def most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent switch and authorisation states before each impact."""
    return vehicle.get_most_frequent_states(load_incidents(spark, folder))


def incident_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known address and city for each incident."""
    return vehicle.incident_city(load_incidents(spark, folder))


def state_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each motor's states within three seconds of the impact, and whether it discharged."""
    return safety.get_motor_traces(load_incidents(spark, folder))


def tyre_health(spark: SparkSession, folder: str) -> DataFrame:
    """Check every tyre's pressure before and after each impact."""
    return safety.check_tyre_health(load_incidents(spark, folder))


def assistance_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each assistance system was active, and whether warnings and emergency braking triggered."""
    return assistance.assistance_activity(load_incidents(spark, folder))


def driver_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pedal, seat belt and vehicle motion states at each impact."""
    return occupants.driver_state(load_incidents(spark, folder))


def door_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each door as closed, opened or possibly damaged in the minute after the impact."""
    return occupants.get_door_outcomes(load_incidents(spark, folder))


def door_status_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each incident's doors by outcome."""
    return occupants.group_doors_by_outcome(load_incidents(spark, folder))


def driver_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time from each impact until the driver's seat became unoccupied."""
    return occupants.driver_exit(load_incidents(spark, folder))


def complete_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post-impact frames that have readings for all doors and the seat."""
    return occupants.get_complete_frames(load_incidents(spark, folder))
