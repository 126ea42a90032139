"""Materialize intermediate results to storage that survives executor loss."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType

from fleetjolt.session import get_shared_folder

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MAX_HASHED_BYTES_PER_TASK = 32 * 2**20
WORD_BYTES = 8


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """``materialize`` the rows and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory and read them back, for use in iterative self-joins.

    Spark estimates a join's size as the product of its input sizes, and checkpoints preserve that estimate. Its digit
    count would multiply with each iteration until it dominated planning time and memory. Reading from files resets
    the estimate to the actual size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join with a potentially skewed DataFrame.

    The lookup is materialized and its size estimated. If it is within the broadcast threshold, it is broadcast to
    avoid shuffling the large side. Otherwise both join inputs come directly from a shuffle, which lets adaptive query
    execution (AQE) split a hot key across tasks. AQE cannot do this when one input comes from an aggregation.
    """
    return prepare_lookup_with_metrics(rows)[0]


def prepare_lookup_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like ``prepare_lookup``, but also return ``count``, ``size``, a ``broadcast`` flag and any extra aggregates."""
    size_expr = f"coalesce(sum({_row_size_expr(rows)}), 0)"
    checkpointed, metrics = materialize_with_metrics(
        rows, count="count(*)", size=size_expr, **aggregates
    )
    strategy = _choose_join_strategy(rows.sparkSession, metrics["size"])
    return checkpointed.hint(strategy), {
        **metrics,
        "broadcast": strategy == "broadcast",
    }


def _choose_join_strategy(spark: SparkSession, size_bytes: int) -> str:
    if size_bytes <= broadcast_limit(spark):
        return "broadcast"
    # A shuffle hash join avoids sorting the large side, but its hash table cannot spill to disk.
    bytes_per_task = size_bytes / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return "shuffle_hash" if bytes_per_task <= MAX_HASHED_BYTES_PER_TASK else "merge"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(BROADCAST_SETTING).lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _row_size_expr(rows: DataFrame) -> str:
    fixed_bytes = WORD_BYTES * (len(rows.schema) + 1)
    variable_size_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    return " + ".join([f"{fixed_bytes}L", *variable_size_exprs])
