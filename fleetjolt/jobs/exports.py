"""Exports for downstream systems, written as Parquet partitioned by date."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import literal
from fleetjolt.layouts import CRASH_KEY
from fleetjolt.operators.keys import Keys
from fleetjolt.plans import vehicle
from fleetjolt.plans.categories import get_shown_signals
from fleetjolt.plans.incidents import Incidents, get_requested_telemetry
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse

_SORT_COLUMNS = ("crash_date", "vin", "ts")


def export_requested_telemetry(
    telemetry: DataFrame, requests: DataFrame, path: str
) -> DataFrame:
    """Write the raw telemetry of all requested vehicle-days to a new directory, and return the written rows.

    Rebalancing produces one file for a small date partition and splits a large one into several.
    """
    requested_rows = get_requested_telemetry(telemetry, requests)
    return _write_by_date(
        requested_rows.hint("rebalance", "crash_date").sortWithinPartitions(
            *_SORT_COLUMNS
        ),
        path,
    )


def export_requests(warehouse: Warehouse, path: str) -> DataFrame:
    """Run ``export_requested_telemetry`` for a warehouse's requests, pruning the scan as far as the source allows."""
    requests = warehouse.read("analysis_requests")
    return export_requested_telemetry(
        warehouse.telemetry_around(Keys.of(requests, CRASH_KEY)), requests, path
    )


def export_timelines(
    incidents: Incidents, config_lines: DataFrame, path: str
) -> DataFrame:
    """Write the chart series of every incident to a new directory, sorted by vehicle and time across files."""
    series = vehicle.build_timeline(incidents, get_shown_signals(config_lines))
    return _write_by_date(series.orderBy(*_SORT_COLUMNS, "signal_name"), path)


def publish_table(store: Store, name: str, path: str, view: str | None = None) -> None:
    """Write a snapshot of a store table to a new directory as plain Parquet.

    If given, the catalog ``view`` is repointed to that directory after the write completes, so readers have a stable name.
    """
    df = store.table(name).read()
    if "crash_date" in df.columns:
        _write_by_date(df.hint("rebalance", "crash_date"), path)
    else:
        df.write.parquet(path)
    if view:
        if df.isEmpty():
            # An empty partitioned write leaves no file to infer the schema from.
            df.write.mode("append").parquet(path)
        view_query = (
            f"SELECT {', '.join(df.columns)} FROM parquet.`{path.replace('`', '``')}`"
        )
        store.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({literal(view)}) AS {view_query}"
        )


def _write_by_date(df: DataFrame, path: str) -> DataFrame:
    df.write.partitionBy("crash_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
