"""Stage the telemetry around each impact once, for reuse by every pass of a job.

Most signals are needed for a few seconds, and only a few for minutes. The extract is therefore split into *tiers*: rows
closest to the impact keep every required signal, while rows further out keep only the signals needed at that offset. It
is stored as Parquet with each row's offset from its impact, so later passes avoid a join and prune columns and tiers.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.plans.incidents import Incidents, MeasureDefinition, Measures
from fleetjolt.rules import AT_IMPACT, Span
from fleetjolt.session import new_run_folder
from fleetjolt.sources.files import remove_folder


class Tier(NamedTuple):
    """The rows within ``span`` that no inner tier covers, and the signals stored for them."""

    span: Span
    signals: Sequence[str]


@dataclass(frozen=True, kw_only=True)
class StagedIncidents(Incidents):
    """Incidents backed by a staged extract. Requesting unstaged data raises an error instead of omitting readings."""

    tiers: Sequence[Tier]

    def rows(self, span: Span) -> DataFrame:
        max_tier = next(
            (
                index
                for index, tier in enumerate(self.tiers)
                if tier.span | span == tier.span
            ),
            None,
        )
        if max_tier is None:
            raise ValueError(f"{span} has not been staged")
        span_rows = self.telemetry.filter(f"tier <= {max_tier} AND {span.condition}")
        return span_rows.select(
            *VEHICLE_DAY_KEY, "ts", "t0", "dt", "seq", *self.tiers[max_tier].signals
        )


@contextmanager
def staged(
    incidents: Incidents, *definitions: MeasureDefinition
) -> Iterator[StagedIncidents]:
    """Yield incidents backed by an extract of the telemetry the definitions read. The extract is deleted on exit."""
    spark = incidents.telemetry.sparkSession
    tiers = _build_tiers(incidents.passes(*definitions))
    tier_dfs = []
    for index, tier in enumerate(tiers):
        span_rows = incidents.rows(tier.span)
        tier_rows = (
            span_rows.filter(f"NOT {tiers[index - 1].span.condition}")
            if index
            else span_rows
        )
        tier_dfs.append(
            tier_rows.selectExpr(
                f"{index} AS tier", *VEHICLE_DAY_KEY, "t0", "dt", "seq", *tier.signals
            )
        )
    extract = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tier_dfs)

    folder = new_run_folder(spark, "windows")
    try:
        # Parquet v2 uses delta encoding, which stores increasing integers compactly.
        extract.write.option("parquet.writer.version", "v2").parquet(
            folder, compression="zstd"
        )
        staged_telemetry = (
            spark.read.schema(extract.schema)
            .parquet(folder)
            .selectExpr("*", "t0 + dt AS ts")
        )
        yield StagedIncidents(
            staged_telemetry, incidents.anchors, incidents.rules, tiers=tiers
        )
    finally:
        remove_folder(spark, folder)


def _build_tiers(passes: Sequence[Measures]) -> list[Tier]:
    ordered = sorted(passes, key=lambda measures: measures.span.length)
    tiers, span = [], AT_IMPACT
    for index, measures in enumerate(ordered):
        span |= measures.span
        tiers.append(
            Tier(
                span,
                list(
                    dict.fromkeys(
                        name for wider in ordered[index:] for name in wider.signals
                    )
                ),
            )
        )
    return tiers
