"""Incrementally refresh per-incident results for late-arriving telemetry."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetjolt.operators.materialize import materialize
from fleetjolt.plans import late_data
from fleetjolt.plans.incidents import Incidents
from fleetjolt.sources.store import Store
from fleetjolt.sources.versioned import VersionedTable


def refresh_results(
    results: VersionedTable,
    analyse: Callable[[Incidents], DataFrame],
    telemetry: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Recompute only the vehicle-days present in ``new_rows``, and upsert them into ``results``.

    ``telemetry`` must include ``new_rows``. Incidents are independent and additional rows never remove one,
    so the result matches a full recompute.
    """
    results.add(analyse(Incidents.detect(telemetry, only=new_rows)))


def replay_late_rows(store: Store, telemetry: DataFrame) -> DataFrame:
    """Analyse the on-time rows, refresh with the late rows, and return a before-and-after comparison."""
    results = store.table("impact_speeds")
    late_rows = materialize(late_data.find_late_arrivals(telemetry))
    baseline = results.replace(
        late_data.impact_speeds(
            late_data.detect_incidents_without_late_rows(telemetry, late_rows)
        )
    )
    refresh_results(results, late_data.impact_speeds, telemetry, late_rows)
    return late_data.compare_impact_speeds(baseline, results.read(), late_rows)
