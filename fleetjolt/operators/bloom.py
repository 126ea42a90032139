"""Bloom filters for dropping non-matching rows before a shuffle join.

A join side that is too large to broadcast still fits in a Bloom filter of bounded size. All bits of a key lie in one
word (Putze, Sanders and Singler, 2007), so building the filter is a plain aggregation and a membership test is a single
array access in the code that Spark generates for the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, get

from fleetjolt.functions.sql import columns, pushdown_barrier
from fleetjolt.operators.materialize import WORD_BYTES, prepare_lookup_with_metrics

BYTES_PER_KEY = 3
"""Gives a false positive rate of about 0.1%."""

MAX_FILTER_BYTES = 32 * 2**20
"""Maximum filter size. Exceeding its capacity raises the false positive rate but never causes false negatives."""

_KEY_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * probe}) & 63))" for probe in range(6)
)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a single row with an array of ``size`` words, plus the data types of the key."""

    words: DataFrame
    size: int
    types: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], count: int) -> "KeyFilter":
        """Build a filter from the ``key`` expressions of all rows, sized for about ``count`` distinct keys."""
        size = min(
            count * BYTES_PER_KEY // WORD_BYTES + 1, MAX_FILTER_BYTES // WORD_BYTES
        )
        types = [data_type for _, data_type in df.selectExpr(*key).dtypes]
        hashes = df.selectExpr(f"{_hash(key, types)} AS _hash")
        word_bits = (
            hashes.groupBy(*columns(word=_word_index(size)))
            .agg(*columns(bits=f"bit_or({_KEY_BIT_MASK})"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        filter_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
        return cls(df.sparkSession.createDataFrame(filter_table), size, types)

    def sift(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Keep rows whose ``key`` is in the filter, plus a few false positives. Null-safe and needs no shuffle."""
        return self._judged(df, key, passing=True)

    def rejects(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return exactly the rows that ``sift`` drops."""
        return self._judged(df, key, passing=False)

    def _judged(self, df: DataFrame, key: Sequence[str], passing: bool) -> DataFrame:
        word = get(self.words.scalar(), F.expr(_word_index(self.size)))
        missing_bits = F.expr(_KEY_BIT_MASK).bitwiseAND(bitwise_not(word))
        hashed_df = df.selectExpr(
            "*", f"{pushdown_barrier(_hash(key, self.types))} AS _hash"
        )
        return hashed_df.filter(
            missing_bits == 0 if passing else missing_bits != 0
        ).drop("_hash")


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join by broadcast if ``lookup`` is small, otherwise prefilter ``df`` with a Bloom filter to reduce the shuffle.

    In left and anti joins, rows rejected by the filter bypass the shuffle in a second scan. ``df`` should therefore be
    a stored table, or deterministic and cheap to recompute.
    """
    lookup, metrics = prepare_lookup_with_metrics(lookup)
    if metrics["broadcast"]:
        return df.join(lookup, list(key), how)
    bloom_filter = KeyFilter.of(lookup, key, metrics["count"])
    joined = bloom_filter.sift(df, key).join(lookup, list(key), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(bloom_filter.rejects(df, key), allowMissingColumns=True)
    )


def _hash(key: Sequence[str], types: Sequence[str]) -> str:
    # Cast first, because equal numbers of different types hash differently.
    casts = (
        f"try_cast({expr} AS {data_type})"
        for expr, data_type in zip(key, types, strict=True)
    )
    return f"xxhash64({', '.join(casts)})"


def _word_index(size: int) -> str:
    return f"int(shiftrightunsigned(_hash, 36) % {size})"
