"""Incident detection and aggregation of the telemetry around each incident.

An *incident* is a vehicle-day with at least one impact row; ``t0`` is the time of the first impact. Each analysis
declares what it needs as ``Measures``, so multiple analyses can share a single pass over the telemetry.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import add

from pyspark.sql import DataFrame

from fleetjolt.functions import series
from fleetjolt.functions.sql import columns, alias_expressions
from fleetjolt.functions.times import normalize_date, date_partition_filter
from fleetjolt.layouts import TELEMETRY, VEHICLE_DAY_KEY
from fleetjolt.operators.bloom import bloom_filter_join
from fleetjolt.operators.frames import filter_keyed_rows, merge_rows, normalize_vin
from fleetjolt.operators.intervals import join_within, prefilter_near_events
from fleetjolt.operators.materialize import prepare_lookup_with_metrics
from fleetjolt.rules import AT_IMPACT, DEFAULT_RULES, Rules, Span

IS_IMPACT = "impctevntsts = 1"
IDENTITY_SIGNALS = ("vid", "warning_id", "soft_version", "ambtraw")

LONG_SPAN_MS = 60_000


@dataclass(frozen=True)
class Measures:
    """Named SQL expressions to compute from each incident's frames.

    ``aggregates`` read the ``signals`` within ``span``, and any ``per_frame`` window expressions. ``derived``
    values read aggregates and earlier derived values. Names that start with an underscore are intermediate
    columns and are dropped from the result.
    """

    span: Span
    signals: Sequence[str]
    aggregates: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    per_frame: Mapping[str, str] = field(default_factory=dict)

    def deriving(self, **expressions: str) -> "Measures":
        """Return a copy with additional derived expressions."""
        return replace(self, derived=_merge_expressions(self.derived, expressions))

    def __add__(self, other: "Measures") -> "Measures":
        return Measures(
            self.span | other.span,
            tuple(dict.fromkeys([*self.signals, *other.signals])),
            _merge_expressions(self.aggregates, other.aggregates),
            _merge_expressions(self.derived, other.derived),
            _merge_expressions(self.per_frame, other.per_frame),
        )


def _merge_expressions(
    first: Mapping[str, str], second: Mapping[str, str]
) -> dict[str, str]:
    if conflicts := [
        name for name in first if second.get(name, first[name]) != first[name]
    ]:
        raise ValueError(f"measures define {', '.join(conflicts)} in different ways")
    return {**first, **second}


MeasureDefinition = Callable[[Rules], Measures]


@dataclass(frozen=True)
class Incidents:
    """Keyed telemetry together with the anchor ``(vin, crash_date, t0)`` of each of its incidents.

    Anchors are broadcast when small enough. Otherwise ``shuffled`` holds their count, and each pass prefilters the
    telemetry with a Bloom filter built for its span, so that only rows near an impact are shuffled.
    """

    telemetry: DataFrame
    anchors: DataFrame
    rules: Rules = DEFAULT_RULES
    shuffled: int = 0

    @classmethod
    def detect(
        cls,
        telemetry: DataFrame,
        rules: Rules = DEFAULT_RULES,
        only: DataFrame | None = None,
    ) -> "Incidents":
        """Eagerly detect incidents, optionally restricted to the vehicle-days in ``only``."""
        rows = filter_keyed_rows(
            telemetry if only is None else prune_by_dates(telemetry, only)
        )
        anchors = get_first_impact_times(rows)
        if only is not None:
            # Use an inner join: Spark would push a semi join below the aggregation and shuffle raw rows by vehicle.
            anchors = anchors.join(distinct_vehicle_days(only), VEHICLE_DAY_KEY)
        return cls.at(rows, anchors, rules)

    @classmethod
    def at(
        cls, rows: DataFrame, anchors: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> "Incidents":
        """Build incidents from keyed rows, eagerly evaluating the anchors. A null ``t0`` matches no rows."""
        anchors, metrics = prepare_lookup_with_metrics(anchors)
        return cls(
            rows, anchors, rules, 0 if metrics["broadcast"] else metrics["count"]
        )

    def rows(self, span: Span) -> DataFrame:
        """Return the raw rows in the span around each impact, with ``t0`` and their offset ``dt`` from it."""
        join_args = self.anchors, VEHICLE_DAY_KEY, "t0", span
        candidate_rows = (
            prefilter_near_events(self.telemetry, *join_args, self.shuffled)
            if self.shuffled
            else self.telemetry
        )
        return join_within(candidate_rows, *join_args)

    def frames(self, span: Span, signals: Sequence[str]) -> DataFrame:
        """Return the frames of the given signals in the span around each impact, with ``t0`` and ``dt``."""
        return merge_rows(self.rows(span), signals, carry=["dt"]).selectExpr(
            "*", "ts - dt AS t0"
        )

    def passes(self, *definitions: MeasureDefinition) -> list[Measures]:
        """Combine the definitions into one ``Measures`` per pass over the telemetry.

        Long spans (minutes) need few signals, while short spans (seconds) need many. Each group gets its own pass
        to avoid carrying the wide set of signals across the long span.
        """
        span_groups: dict[bool, list[Measures]] = {}
        for definition in definitions:
            measures = definition(self.rules)
            span_groups.setdefault(measures.span.length > LONG_SPAN_MS, []).append(
                measures
            )
        return [reduce(add, group) for group in span_groups.values()]

    def measure(self, *definitions: MeasureDefinition) -> DataFrame:
        """Return one row per incident with its anchor and the measures from all the definitions."""
        results = map(self._aggregate, self.passes(*definitions))
        return reduce(
            lambda left, right: left.join(
                right.hint("merge"), [*VEHICLE_DAY_KEY, "t0"]
            ),
            results,
        )

    def _aggregate(self, measures: Measures) -> DataFrame:
        # The impact frame always exists, so including it preserves incidents with no other frames in the span.
        frames = self.frames(measures.span | AT_IMPACT, measures.signals)
        # An incident fits in one task only after its rows are merged into frames: see Span.length.
        aggregated = (
            frames.repartition(*VEHICLE_DAY_KEY, "t0")
            .selectExpr("*", *alias_expressions(measures.per_frame))
            .groupBy(*VEHICLE_DAY_KEY, "t0")
            .agg(*columns(**measures.aggregates))
            .selectExpr("*", *alias_expressions(measures.derived))
        )
        return aggregated.drop(
            *(name for name in aggregated.columns if name.startswith("_"))
        )


def get_first_impact_times(rows: DataFrame) -> DataFrame:
    """Return the first impact time per vehicle-day. Uses raw keyed rows, so a correction cannot undo an impact."""
    return rows.filter(IS_IMPACT).groupBy(VEHICLE_DAY_KEY).agg(*columns(t0="min(ts)"))


def find_uploads(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested vehicle-days that have keyed rows, with ``t0`` (null if there is no impact)."""
    first_impact = columns(t0=f"min(ts) FILTER (WHERE {IS_IMPACT})")
    return (
        rows.groupBy(VEHICLE_DAY_KEY)
        .agg(*first_impact)
        .join(distinct_vehicle_days(requests), VEHICLE_DAY_KEY)
    )


def distinct_vehicle_days(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null vehicle-day keys in ``requests``."""
    return normalize_vin(requests.select(VEHICLE_DAY_KEY)).dropna().distinct()


def collect_dates(requests: DataFrame) -> list[int]:
    """Collect the sorted distinct dates in ``requests``, after applying ``normalize_date``."""
    dates = (
        requests.filter("crash_date IS NOT NULL")
        .selectExpr(normalize_date("crash_date"))
        .distinct()
    )
    return sorted(date for (date,) in dates.collect())


def prune_by_dates(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply a partition filter so that the scan of ``rows`` skips dates not in ``requests``."""
    return rows.filter(date_partition_filter("crash_date", collect_dates(requests)))


def identity(rules: Rules) -> Measures:
    """Define measures for the vehicle's identifiers and attributes in the impact frame."""
    return Measures(
        AT_IMPACT,
        IDENTITY_SIGNALS,
        {name: series.latest_reading(name, AT_IMPACT) for name in IDENTITY_SIGNALS},
    )


def get_requested_telemetry(telemetry: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the raw rows for each requested vehicle-day. Duplicate requests do not duplicate rows."""
    rows = normalize_vin(prune_by_dates(telemetry, requests))
    return bloom_filter_join(
        rows, distinct_vehicle_days(requests), VEHICLE_DAY_KEY
    ).selectExpr(*TELEMETRY)


def first_impact(incidents: Incidents) -> DataFrame:
    """Return each incident with the vehicle's identifiers and attributes at the time of impact."""
    return incidents.frames(AT_IMPACT, IDENTITY_SIGNALS).selectExpr(
        *VEHICLE_DAY_KEY, "t0", *IDENTITY_SIGNALS
    )


def anchor_conflicts(incidents: Incidents) -> DataFrame:
    """Compare the impact time reported upstream with the observed one."""
    return incidents.frames(AT_IMPACT, ["impctevntsts_ts"]).selectExpr(
        *VEHICLE_DAY_KEY,
        "t0",
        "impctevntsts_ts AS reported_ts",
        "try_subtract(reported_ts, t0) AS gap_ms",
        f"abs(CAST(reported_ts AS DECIMAL(20)) - t0) > {incidents.rules.claimed_time_tolerance_ms} AS conflict",
    )


def extract_incident_window(incidents: Incidents) -> DataFrame:
    """Return the raw rows in the window around each impact, from which its report is built."""
    return incidents.rows(incidents.rules.window).selectExpr(*TELEMETRY, "t0", "dt")
