"""Time-based range and as-of joins between events and readings.

Timestamps are bucketed, and the bucket becomes part of the join key. This turns a range join into an equi-join
and spreads a high-volume vehicle's daily data across many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns, alias_expressions, named_struct
from fleetjolt.functions.times import saturating_add
from fleetjolt.operators.bloom import (
    BYTES_PER_KEY,
    MAX_FILTER_BYTES,
    KeyFilter,
    bloom_filter_join,
)
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.rules import Span

BUCKET_COLUMN = "_bucket"

FILTER_BUCKETS_PER_SPAN = 4
"""Bloom filter buckets per span, capacity permitting. The filter then matches a time range 25% wider than the span."""


def with_time_bucket(readings: DataFrame, bucket_ms: int) -> DataFrame:
    """Add a time bucket column derived from ``ts``."""
    return readings.selectExpr("*", f"ts div {bucket_ms} AS {BUCKET_COLUMN}")


def explode_span_buckets(
    events: DataFrame, time_col: str, span: Span, bucket_ms: int
) -> DataFrame:
    """Explode each event into one row per time bucket that its span overlaps."""
    first, last = (
        f"{saturating_add(time_col, offset)} div {bucket_ms}"
        for offset in (span.start, span.end)
    )
    return events.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS {BUCKET_COLUMN}"
    )


def join_within(
    readings: DataFrame, events: DataFrame, key: list[str], time_col: str, span: Span
) -> DataFrame:
    """Join events to readings on ``key`` within the span around ``time_col``, adding the time offset ``dt``."""
    return (
        with_time_bucket(readings, span.length)
        .join(
            explode_span_buckets(events, time_col, span, span.length),
            [*key, BUCKET_COLUMN],
        )
        .selectExpr(f"* EXCEPT ({BUCKET_COLUMN})", f"ts - {time_col} AS dt")
        .filter(span.condition)
    )


def prefilter_near_events(
    readings: DataFrame,
    events: DataFrame,
    key: list[str],
    time_col: str,
    span: Span,
    event_count: int,
) -> DataFrame:
    """Use a Bloom filter to drop nearly all readings that ``join_within`` would not match, without shuffling them."""
    max_buckets = MAX_FILTER_BYTES // (BYTES_PER_KEY * event_count) - 1
    num_buckets = max(min(FILTER_BUCKETS_PER_SPAN, max_buckets, span.length), 1)
    bucket_ms = math.ceil(span.length / num_buckets)
    event_buckets = explode_span_buckets(events, time_col, span, bucket_ms)
    bloom_filter = KeyFilter.of(
        event_buckets, [*key, BUCKET_COLUMN], event_count * (num_buckets + 1)
    )
    return bloom_filter.sift(readings, [*key, f"ts div {bucket_ms}"])


def filter_to_event_buckets(
    readings: DataFrame, events: DataFrame, key: list[str], time_col: str, span: Span
) -> DataFrame:
    """Keep readings in buckets that overlap any event's span, without duplicating those that match several events."""
    event_buckets = (
        explode_span_buckets(events, time_col, span, span.length)
        .select(*key, BUCKET_COLUMN)
        .distinct()
    )
    return bloom_filter_join(
        with_time_bucket(readings, span.length), event_buckets, [*key, BUCKET_COLUMN]
    ).drop(BUCKET_COLUMN)


def as_of(
    events: DataFrame,
    frames: DataFrame,
    key: list[str],
    time_col: str,
    signals: Sequence[str],
    max_age_ms: int,
) -> DataFrame:
    """As-of join each event to the latest reading of every signal that is at most ``max_age_ms`` old.

    Each signal becomes a struct of ``ts`` and ``value``, or null if there is no reading. Events and frames are sorted
    together within a bucket and readings are forward-filled, so the cost scales with the sum of their row counts
    rather than the product. Each event is also replicated to the previous bucket to cover its full lookback window.
    """
    span = Span(-max_age_ms, 0)
    reading_exprs = {
        name: f"IF({name} IS NULL, NULL, {named_struct(ts='ts', value=name)})"
        for name in signals
    }
    frame_rows = with_time_bucket(frames, span.length).selectExpr(
        *key,
        BUCKET_COLUMN,
        f"ts AS {time_col}",
        "false AS _is_event",
        *alias_expressions(reading_exprs),
    )
    event_times = events.select(*key, time_col).distinct()
    event_rows = explode_span_buckets(
        event_times, time_col, span, span.length
    ).selectExpr("*", "true AS _is_event")

    window = f"PARTITION BY {', '.join(key)}, {BUCKET_COLUMN} ORDER BY {time_col}, _is_event ROWS UNBOUNDED PRECEDING"
    forward_fill_exprs = {
        name: f"last({name}, true) OVER ({window})" for name in signals
    }
    latest_exprs = {
        name: f"max({name}) FILTER (WHERE {time_col} - {name}.ts <= {max_age_ms})"
        for name in signals
    }
    latest_readings = (
        frame_rows.unionByName(event_rows, allowMissingColumns=True)
        .selectExpr(*key, time_col, "_is_event", *alias_expressions(forward_fill_exprs))
        .filter("_is_event")
        .groupBy(*key, time_col)
        .agg(*columns(**latest_exprs))
    )
    return events.join(prepare_lookup(latest_readings), [*key, time_col], "left")
