"""Salted join for skewed keys when the smaller side is too large to broadcast."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

SALTS_PER_TASK = 4
"""Salt values are hash-partitioned, so several are needed per task to keep all tasks busy."""


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join on a low-cardinality or empty ``key``, using a salt to spread each key value across tasks.

    ``large_df`` is salted with a hash of ``salt_by``, which is deterministic across task retries. ``small_df`` is
    replicated once per salt value and does not need to fit in memory.
    """
    num_salts = SALTS_PER_TASK * int(
        large_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = large_df.selectExpr(
        "*", f"int(pmod(xxhash64({', '.join(salt_by)}), {num_salts})) AS _salt"
    )
    replicated = small_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")
