"""Aggregate expressions over the frames of one incident.

Each frame has a unique ``ts`` and a unique offset ``dt`` from the impact. Order-dependent aggregates sort only
the frames within their span, so array size is bounded by ``span.length``.
"""

from fleetjolt.functions.sql import as_flag, named_struct
from fleetjolt.rules import Span

INCIDENT_WINDOW_SPEC = "PARTITION BY vin, crash_date, t0 ORDER BY ts"
"""Window specification for the frames of one incident."""


def _filtered_aggregate(aggregate: str, span: Span, condition: str = "true") -> str:
    return f"{aggregate} FILTER (WHERE {span.condition} AND ({condition}))"


def min_in_span(value: str, span: Span) -> str:
    """Return the signed minimum within the span."""
    return _filtered_aggregate(f"min({value})", span)


def max_in_span(value: str, span: Span) -> str:
    """Return the signed maximum within the span."""
    return _filtered_aggregate(f"max({value})", span)


def frame_count(span: Span, condition: str = "true") -> str:
    """Count the frames that match the condition."""
    return _filtered_aggregate("count(*)", span, condition)


def any_frame_matches(condition: str, span: Span) -> str:
    """Return 1 if any frame matches the condition, else 0; null if no frame has a reading to test."""
    return as_flag(_filtered_aggregate(f"bool_or({condition})", span))


def seconds_until(condition: str, span: Span) -> str:
    """Return the seconds from the impact to the first frame that matches the condition."""
    return f"{_filtered_aggregate('min(dt)', span, condition)} / 1000"


def latest_reading(signal: str, span: Span) -> str:
    """Return the latest non-null reading within the span."""
    return _filtered_aggregate(f"max_by({signal}, dt)", span, f"{signal} IS NOT NULL")


def most_frequent(signal: str, span: Span) -> str:
    """Return the mode of the readings, breaking ties by the smallest value."""
    return _filtered_aggregate(f"mode({signal}, true)", span)


def sorted_frames(
    span: Span, *, newest_first: bool, condition: str = "true", **fields: str
) -> str:
    """Collect ``ts`` and the given fields of every matching frame into an array sorted by ``ts``."""
    frames = _filtered_aggregate(
        f"collect_list({named_struct(ts='ts', **fields)})", span, condition
    )
    return f"sort_array({frames}, {not newest_first})"


def sorted_readings(signal: str, span: Span, *, newest_first: bool) -> str:
    """Collect the signal's non-null readings into an array sorted by ``ts``."""
    frames = sorted_frames(
        span, newest_first=newest_first, condition=f"{signal} IS NOT NULL", value=signal
    )
    return f"{frames}.value"


def _latest_readings(signal: str, count: int, span: Span) -> str:
    return f"slice({sorted_readings(signal, span, newest_first=True)}, 1, {count})"


def nth_latest(signal: str, rank: int, span: Span) -> str:
    """Return the reading ``rank`` positions before the latest, or the oldest if there are too few."""
    return f"try_element_at({_latest_readings(signal, rank + 1, span)}, -1)"


def signed_peak(signal: str, count: int, span: Span) -> str:
    """Return the signed value of largest magnitude among the latest ``count`` readings, preferring positive on ties."""
    by_magnitude = named_struct(magnitude="abs(double(reading))", value="reading")
    return f"array_max(transform({_latest_readings(signal, count, span)}, reading -> {by_magnitude})).value"


def first_run_start(condition: str, span: Span) -> str:
    """Return the ``ts`` of the first frame that matches the condition."""
    return _filtered_aggregate("min(ts)", span, condition)


def first_run_end(condition: str, span: Span) -> str:
    """Return the last ``ts`` of the first run of consecutive frames that match the condition.

    A frame with a missing reading ends the run; a time gap does not.
    """
    frames = sorted_frames(span, newest_first=False, active=f"({condition}) IS TRUE")
    initial_state = named_struct(last_ts="bigint(NULL)", ended="false")
    active_state = named_struct(last_ts="frame.ts", ended="false")
    inactive_state = named_struct(
        last_ts="run.last_ts", ended="run.last_ts IS NOT NULL"
    )
    merge_expr = f"(run, frame) -> IF(frame.active AND NOT run.ended, {active_state}, {inactive_state})"
    return f"aggregate({frames}, {initial_state}, {merge_expr}).last_ts"
