"""Expressions for validating and merging telemetry readings.

A null or NaN value means the row has no reading for that signal. The sentinel value explicitly marks the
sensor as invalid.
"""

from fleetjolt.layouts import TELEMETRY

SENTINEL = -10000


def _sentinel_literal(signal: str) -> str:
    return f"'{SENTINEL}'" if TELEMETRY[signal] == "string" else str(SENTINEL)


def _nan_to_null(signal: str) -> str:
    return f"nanvl({signal}, NULL)" if TELEMETRY[signal] == "double" else signal


def is_sentinel(signal: str) -> str:
    """Check whether a raw row marks the signal as invalid; null if the reading is missing."""
    return f"({_nan_to_null(signal)} = {_sentinel_literal(signal)})"


def valid_reading(signal: str) -> str:
    """Return the reading of a raw row, or null if it is missing or invalid."""
    return f"nullif({_nan_to_null(signal)}, {_sentinel_literal(signal)})"


def merged_reading(signal: str) -> str:
    """Aggregate a frame's raw rows to the latest non-missing value by ``seq``, or null if that value is invalid.

    The sentinel is converted to null after aggregation, so a correction can invalidate an earlier reading.
    """
    return f"nullif(max_by({signal}, seq) FILTER (WHERE {_nan_to_null(signal)} IS NOT NULL), {_sentinel_literal(signal)})"


def is_finite(value: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"
