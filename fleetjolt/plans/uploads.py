"""Detect what a report omits: telemetry gaps in its time window and impacts after the first."""

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import saturating_add
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows
from fleetjolt.plans.incidents import IS_IMPACT, Incidents, Measures
from fleetjolt.rules import Rules, Span


def coverage(rules: Rules) -> Measures:
    """Define measures for the time range of frames around the impact and the longest gap between them.

    The approach or safety response span is covered if frames extend to both its boundaries and no gap that
    overlaps it, fully or partially, exceeds ``rules.max_silence_ms``.
    """

    def max_gap_expr(span: Span) -> str:
        return series.max_in_span(
            f"IF(dt > {span.start} AND dt - _gap < {span.end}, _gap, 0)", rules.window
        )

    def is_covered_expr(span: Span, gap_col: str) -> str:
        return f"first_dt <= {span.start} AND last_dt >= {span.end} AND {gap_col} <= {rules.max_silence_ms}"

    return Measures(
        rules.window,
        signals=(),
        per_frame={"_gap": f"ts - lag(ts) OVER ({series.INCIDENT_WINDOW_SPEC})"},
        aggregates={
            "frames": series.frame_count(rules.window),
            "first_dt": series.min_in_span("dt", rules.window),
            "last_dt": series.max_in_span("dt", rules.window),
            "longest_gap_ms": series.max_in_span("_gap", rules.window),
            "_approach_gap": max_gap_expr(rules.approach),
            "_response_gap": max_gap_expr(rules.response),
        },
    ).deriving(
        covers_approach=is_covered_expr(rules.approach, "_approach_gap"),
        covers_response=is_covered_expr(rules.response, "_response_gap"),
    )


def upload_coverage(incidents: Incidents) -> DataFrame:
    """Return one row per incident with its ``coverage`` measures."""
    return incidents.measure(coverage)


def sessionize_impacts(telemetry_df: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Sessionize impact frames into numbered episodes per vehicle and day, splitting on gaps over ``gap_ms``.

    A bucket of width ``gap_ms`` cannot contain two episodes, so rows are pre-aggregated by bucket and the
    window function processes at most one row per bucket of the day.
    """
    over_clause = "OVER (PARTITION BY vin, crash_date ORDER BY first_ts)"
    return (
        filter_keyed_rows(telemetry_df)
        .filter(IS_IMPACT)
        .groupBy(*VEHICLE_DAY_KEY, *columns(bucket=f"floor(ts / {gap_ms})"))
        .agg(
            *columns(first_ts="min(ts)", last_ts="max(ts)", frames="count(DISTINCT ts)")
        )
        .selectExpr(
            "*",
            f"(first_ts > lag({saturating_add('last_ts', gap_ms)}) {over_clause}) IS NOT FALSE AS begins",
        )
        .selectExpr("*", f"int(count_if(begins) {over_clause}) AS episode_no")
        .groupBy(*VEHICLE_DAY_KEY, "episode_no")
        .agg(
            *columns(
                start_ts="min(first_ts)",
                end_ts="max(last_ts)",
                impact_frames="sum(frames)",
            )
        )
    )
