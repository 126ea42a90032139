"""Write streaming results and quarantine late or future-dated input rows.

Spark drops late rows silently, and which rows are late depends on batch boundaries. The inputs are therefore unioned
with the results in the same query, so they can be checked against the exact watermark that each batch applied.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetjolt.operators.materialize import materialize_with_metrics
from fleetjolt.sources.files import read_text
from fleetjolt.sources.store import Store
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import get_checkpoint_location, start


def start_with_quarantine(
    results: DataFrame,
    inputs: Mapping[str, tuple[DataFrame, str]],
    store: Store,
    table: str,
    output_mode: str,
    every: str | None,
    transform_batch: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Upsert each batch of ``results`` into a keyed table, so duplicates and replayed batches have no effect.

    ``transform_batch`` converts a batch's results into table rows, one per key.

    ``inputs`` maps each quarantine table name to an input stream and the SQL expression used for its event time. Rows
    are quarantined with the ``reason`` 'late', or 'future' if the event time is null.
    """
    streams = [
        results.selectExpr(f"struct(*) AS {table}", "bigint(NULL) AS _event_ms")
    ] + [
        df.selectExpr(
            f"struct(*) AS {name}", f"unix_millis({event_time_expr}) AS _event_ms"
        )
        for name, (df, event_time_expr) in inputs.items()
    ]
    retention = Retention(store, table, *inputs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark_ms = _get_late_event_watermark(store, table, batch_id)
        batch_df = batch_df.filter(f"_event_ms IS NULL OR _event_ms <= {watermark_ms}")
        batch_df, counts = materialize_with_metrics(
            batch_df, **{name: f"count({name})" for name in (table, *inputs)}
        )
        reason_expr = "IF(_event_ms IS NULL, 'future', 'late') AS reason"
        for name in filter(counts.get, inputs):
            store.table(name).add(
                batch_df.filter(f"{name} IS NOT NULL")
                .selectExpr(f"{name}.*", reason_expr)
                .distinct()
            )
        if counts[table] or not store.table(table).exists():
            store.table(table).add(
                transform_batch(
                    batch_df.filter(f"{table} IS NOT NULL").select(f"{table}.*")
                )
            )
        retention.after_batch()

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    return start(
        combined_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        store,
        table,
        every,
    )


def _get_late_event_watermark(store: Store, query_name: str, batch_id: int) -> int:
    """Read the previous batch's watermark from the offset log. The current batch drops rows at or before it."""
    if not batch_id:
        return 0
    offset_log = read_text(
        store.spark,
        f"{get_checkpoint_location(store, query_name)}/offsets/{batch_id - 1}",
    )
    return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
