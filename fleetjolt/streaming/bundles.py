"""Bundle readings by vehicle and time bucket to reduce the number of rows in streaming state.

The state store reads, writes, logs and evicts each row individually, and this overhead far outweighs a small payload.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY

ROWS_PER_BLOCK = 200_000
"""Approximate number of rows that a task bundles at a time, which also caps the bundle size."""


def bundle_readings(
    df: DataFrame, bucket_expr: str, last_of: Sequence[str] | None = None
) -> DataFrame:
    """Group keyed rows into ``readings`` arrays, each with its vehicle, day and last ``ts``, without a shuffle.

    Rows in a bundle share the value of ``bucket_expr``, an integer that increases with ``ts``; a bucket may span
    several bundles. With ``last_of``, each frame keeps only the rows that can supply its last ``seq`` or the last
    non-null value of one of those signals.
    """
    reading_expr = f"struct({', '.join(name for name in df.columns if name not in VEHICLE_DAY_KEY)})"
    schema = df.selectExpr(
        *FRAME_KEY, f"array({reading_expr}) AS readings"
    ).schema.simpleString()
    bucketed_df = df.selectExpr(
        *FRAME_KEY,
        f"{bucket_expr} AS stretch",
        "nvl(seq, 0) AS seq",
        f"{reading_expr} AS reading",
    )
    return bucketed_df.mapInArrow(
        lambda batches: (
            _bundle_batch(batch, last_of) for batch in _coalesce_batches(batches)
        ),
        schema,
    )


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode ``readings`` into one row per reading, keeping the bundle's other columns."""
    return bundles.drop("ts").selectExpr("* EXCEPT (readings)", "inline(readings)")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _bundle_batch(
    batch: pa.RecordBatch, last_of: Sequence[str] | None
) -> pa.RecordBatch:
    key_columns = (
        batch["vin"].dictionary_encode().indices,
        batch["crash_date"],
        batch["stretch"],
        batch["ts"],
    )
    frame_keys = np.stack([column.to_numpy() for column in key_columns])
    sort_indices = np.lexsort((batch["seq"].to_numpy(), *frame_keys[::-1]))
    if last_of is not None:
        keep_mask = np.zeros(len(batch), bool)
        for name in ("seq", *last_of):
            null_mask = (
                batch["reading"]
                .field(name)
                .is_null(nan_is_null=True)
                .to_numpy(zero_copy_only=False)
            )
            non_null_indices = sort_indices[~null_mask[sort_indices]]
            keep_mask[
                non_null_indices[_find_run_ends(frame_keys[:, non_null_indices])]
            ] = True
        sort_indices = sort_indices[keep_mask[sort_indices]]
    bundle_ends = _find_run_ends(frame_keys[:-1, sort_indices])
    readings = pa.ListArray.from_arrays(
        np.append(0, bundle_ends + 1).astype(np.int32),
        batch["reading"].take(sort_indices),
    )
    return (
        batch.select(FRAME_KEY)
        .take(sort_indices[bundle_ends])
        .append_column("readings", readings)
    )


def _find_run_ends(keys: np.ndarray) -> np.ndarray:
    """Return the last index of each run of identical columns in ``keys``."""
    is_end = np.ones(keys.shape[1], bool)
    is_end[:-1] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_end)
