"""Late-arriving telemetry and its effect on incidents that were already analysed."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import saturating_add
from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.operators.ordered import aggregate_preceding
from fleetjolt.plans import kinematics
from fleetjolt.plans.incidents import IS_IMPACT, Incidents, get_first_impact_times
from fleetjolt.rules import AT_IMPACT, DEFAULT_RULES

ARRIVALS_PER_SLICE = 2**18


def find_late_arrivals(telemetry: DataFrame, tolerance_ms: int = 60_000) -> DataFrame:
    """Return the vehicle-day and ``seq`` of each row that arrived after a row more than ``tolerance_ms`` newer."""
    arrivals = filter_keyed_rows(telemetry).select(*FRAME_KEY, "seq").distinct()
    with_high_watermark = aggregate_preceding(
        arrivals,
        VEHICLE_DAY_KEY,
        order="seq",
        slice_by=f"seq div {ARRIVALS_PER_SLICE}",
        function="max",
        value="ts",
        name="newest_ts",
    )
    return with_high_watermark.filter(
        f"newest_ts > {saturating_add('ts', tolerance_ms)}"
    ).select(*VEHICLE_DAY_KEY, "seq")


def detect_incidents_without_late_rows(
    telemetry: DataFrame, late_arrivals: DataFrame
) -> Incidents:
    """Detect incidents from on-time rows, keeping only the telemetry that ``impact_speeds`` reads.

    Rows are first filtered to impacts and the seconds before them, so only those are joined to the late arrivals.
    """
    late_flags = prepare_lookup(late_arrivals.selectExpr("seq", "true AS _late"))

    def drop_late_rows(rows: DataFrame) -> DataFrame:
        # Use a left join and a null check: Spark would push an anti join below the filtering.
        return (
            rows.join(late_flags, "seq", "left").filter("_late IS NULL").drop("_late")
        )

    rows = filter_keyed_rows(telemetry)
    on_time_incidents = Incidents.at(
        rows, get_first_impact_times(drop_late_rows(rows.filter(IS_IMPACT)))
    )
    window_rows = on_time_incidents.rows(
        kinematics.envelope(DEFAULT_RULES).span | AT_IMPACT
    )
    return Incidents(
        drop_late_rows(window_rows.drop("t0", "dt")), on_time_incidents.anchors
    )


def impact_speeds(incidents: Incidents) -> DataFrame:
    """Return each impact's time and maximum pre-impact speed, both of which late rows can change."""
    return incidents.measure(kinematics.envelope).select(
        *VEHICLE_DAY_KEY, "t0", "prev_max_speed"
    )


def compare_impact_speeds(
    on_time: DataFrame, refreshed: DataFrame, late_arrivals: DataFrame
) -> DataFrame:
    """Compare the ``impact_speeds`` results computed without and with the late rows."""
    baseline = on_time.withColumnsRenamed(
        {"t0": "early_t0", "prev_max_speed": "early_max_speed"}
    )
    late_counts = late_arrivals.groupBy(VEHICLE_DAY_KEY).agg(
        *columns(late_rows="count(*)")
    )
    return (
        refreshed.join(baseline, VEHICLE_DAY_KEY, "left")
        .join(late_counts, VEHICLE_DAY_KEY, "left")
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "coalesce(late_rows, 0) AS late_rows",
            "early_t0",
            "early_max_speed",
            "t0",
            "prev_max_speed",
            "NOT (early_t0 <=> t0 AND early_max_speed <=> prev_max_speed) AS changed",
        )
    )
