"""Partition wide telemetry rows into evenly sized tasks.

A *slice* is one minute of data for one vehicle and day. Frames never span slices, so they can be aggregated after a
single shuffle with no preceding sort. Rows within a slice are similar, so the shuffle data also compresses well.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.functions.sql import is_in

TASK_COLUMN = "_task"

ROWS_PER_TASK = 250_000
"""Sorting this many rows with all signals takes about 170 MB."""

MAX_ROWS_PER_TASK = 1_250_000

SAMPLE_SHARE = 0.001
"""Fraction of rows sampled to estimate sizes. The estimates affect only partitioning, never results."""

_SLICE = "xxhash64(vin, crash_date, ts div 60000)"


def compute_task_count(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks needed to sort the given number of wide rows.

    Spark writes shuffle output without buffering rows only while the partition count is within the bypass merge
    threshold. At that threshold, tasks grow to ``MAX_ROWS_PER_TASK`` before more are added.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_tasks = max(
        min(rows / ROWS_PER_TASK, bypass_threshold), rows / MAX_ROWS_PER_TASK
    )
    return max(math.ceil(target_tasks), spark.sparkContext.defaultParallelism)


def per_frame(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition keyed rows by slice and apply ``aggregate``, which should group by ``TASK_COLUMN`` and the frame key.

    Skewed slices that are too large for one task skip repartitioning, so Spark can pre-aggregate them before shuffling.
    """
    counts = (
        rows.selectExpr(f"{_SLICE} AS slice")
        .sample(SAMPLE_SHARE, seed=0)
        .groupBy("slice")
        .count()
    )
    is_oversized = f"count > {ROWS_PER_TASK * SAMPLE_SHARE}"
    total, skewed = counts.selectExpr(
        "sum(count)", f"collect_list(slice) FILTER (WHERE {is_oversized})"
    ).first()
    num_tasks = compute_task_count(rows.sparkSession, (total or 0) / SAMPLE_SHARE)
    df = rows.selectExpr("*", f"int(pmod({_SLICE}, {num_tasks})) AS {TASK_COLUMN}")
    is_skewed = is_in(_SLICE, skewed)
    aggregated = aggregate(
        df.filter(f"NOT ({is_skewed})").repartitionById(num_tasks, TASK_COLUMN)
    )
    return aggregated.union(aggregate(df.filter(is_skewed))) if skewed else aggregated
