"""Start streaming queries and await their termination."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetjolt.session import is_single_machine
from fleetjolt.sources.store import Store
from fleetjolt.streaming.lateness import log_late_and_future_rows

POLL_SECONDS = 5

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
JOIN_STATE_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_DEFAULTS = {
    PROVIDER_SETTING: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
"""State grows with the telemetry volume within the watermark delay, so it is kept on disk by default."""


def get_checkpoint_location(store: Store, query_name: str) -> str:
    """Return the path where the named query stores its offsets and state."""
    return store.path(f"checkpoints/{query_name}")


def start(
    writer: DataStreamWriter,
    store: Store,
    query_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or, if unset, processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    conf = store.spark.conf
    defaults = _get_missing_defaults(store.spark)
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return (
            writer.option(
                "checkpointLocation", get_checkpoint_location(store, query_name)
            )
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in defaults:
            conf.unset(key)


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(STATE_DEFAULTS)
    if spark.conf.get(PROVIDER_SETTING, ROCKSDB) == ROCKSDB:
        # Version 3 joins use one state store per partition instead of four. Existing checkpoints keep their format.
        defaults[JOIN_STATE_FORMAT_SETTING] = "3"
    if is_single_machine(spark):
        # Each partition opens its own state stores, and Spark's default of 200 is too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    While waiting, log warnings for dropped late rows and rows with future timestamps.
    """
    running = list(queries)
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
            last_logged_ids = {
                query: _log_completed_batches(query, last_id)
                for query, last_id in last_logged_ids.items()
            }
    finally:
        for query in running:
            query.stop()


def _log_completed_batches(query: StreamingQuery, last_id: int) -> int:
    """Log late and future rows for batches completed after ``last_id``, and return the latest completed batch ID."""
    completed = [
        batch
        for batch in query.recentProgress
        if batch.batchId > last_id and "addBatch" in batch.durationMs
    ]
    for batch in completed:
        log_late_and_future_rows(batch)
    return completed[-1].batchId if completed else last_id
