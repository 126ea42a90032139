"""Update the fault mapping from a stream of lookup service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetjolt.jobs.fault_tables import refresh_mapping
from fleetjolt.sources.store import Store
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import start


def start_merging_replies(
    responses: DataFrame, initial: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Merge responses into ``dtc_mapping``, seeded from ``initial``. An older response never overwrites a newer one."""
    retention = Retention(store, "dtc_mapping", "failed_replies")

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_mapping(store, initial, batch_df)
        retention.after_batch()

    return [
        start(
            responses.writeStream.foreachBatch(merge_batch), store, "dtc_mapping", every
        )
    ]
