"""Replay historical data through a streaming job in event-time order.

Historical files are unordered, so a stream reading them directly could never evict state. Sorting them into a single
log means that no row is late, even with the shortest watermark delay, and state stays at about one batch.
"""

import logging
import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetjolt.sources.files import matching_names, stamp_in_order
from fleetjolt.streaming.lateness import Lateness

logger = logging.getLogger(__name__)

MIN_BATCHES = 3
ROWS_PER_FILE = 1_000_000
"""Each batch reads one file per core, so this limits the state size per core."""

IN_ORDER = Lateness("1 second", max_clock_lead_ms=None, in_order=True)
"""Future timestamps sort last in a replay, so they cannot make other rows late."""


class Replay(NamedTuple):
    """One stream per source, and a lateness threshold under which none of their rows is late."""

    streams: list[DataFrame]
    lateness: Lateness | None


def create_replay(folder: str, *sources: tuple[DataFrame, str]) -> Replay:
    """Write (DataFrame, event-time column) sources to a new folder and stream them back together in event-time order.

    Columns with the same name must have the same type. Rows with a null event time come first.
    """
    spark = sources[0][0].sparkSession
    tagged_dfs = [
        df.selectExpr(
            "*",
            f"{source_id} AS _source",
            f"{time_col} AS _time",
            "spark_partition_id() AS _split",
        )
        for source_id, (df, time_col) in enumerate(sources)
    ]
    log_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        math.ceil(log_df.count() / (num_cores * ROWS_PER_FILE)), MIN_BATCHES
    )
    # Partitioning by _split as well avoids one skewed file when many rows share a timestamp.
    log_df.repartitionByRange(num_batches * num_cores, "_time", "_split").write.parquet(
        folder
    )

    files = [f"{folder}/{name}" for name in matching_names(spark, folder, "part-*")]
    files.sort(key=lambda file: int(file.rpartition("/part-")[2].partition("-")[0]))
    reader = spark.readStream.schema(log_df.schema).option(
        "maxFilesPerTrigger", math.ceil(len(files) / num_batches)
    )
    stream = reader.parquet(folder)
    streams = [
        stream.filter(f"_source = {source_id}").select(df.columns)
        for source_id, (df, _) in enumerate(sources)
    ]
    # The file source reads files in order of modification time, oldest first.
    if stamp_in_order(spark, files):
        return Replay(streams, IN_ORDER)
    logger.warning(
        "%s does not keep the times of files, so the replay will release no state",
        folder,
    )
    return Replay(streams, None)
