"""Range partitioning of a corpus into lexicographic ranges of similar size."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from os.path import commonprefix

import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from fleetjolt.llm.corpus import text_bytes

MAX_PREFIX_BYTES = 128
MAX_SAMPLES = 2**18
"""With ``MAX_PREFIX_BYTES``, bounds the sample collected to the driver. Range boundaries do not affect results."""

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
SHARD_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TextRanges:
    """Range boundary prefixes and the shard count of each range. Identical texts map to the same shard.

    Each separator is the shortest distinguishing prefix, so it is long only where texts share a long prefix. A
    text's key is its prefix followed by its hash, which separates even texts that agree on the first
    ``MAX_PREFIX_BYTES`` bytes. A range too large for one task is partitioned into shards by that hash.
    """

    separators: Sequence[bytes]
    shards: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame) -> "TextRanges":
        """Compute range boundaries and shard counts from a deduplicated sample of the texts."""
        sample_size = min(
            _get_shuffle_partitions(docs) * RANGES_PER_TASK * SAMPLES_PER_RANGE,
            MAX_SAMPLES,
        )
        fraction = sample_size / max(docs.count(), sample_size)
        key = f"concat(substr(text, 1, {MAX_PREFIX_BYTES}), unhex(lpad(hex(xxhash64(text)), 16, '0')))"
        sample = (
            docs.select(text_bytes().alias("text"))
            .sample(fraction, seed=0)
            .selectExpr(key, "octet_length(text)")
        )
        ranges = list(
            batched(
                sorted({(bytes(key), size) for key, size in sample.collect()}),
                SAMPLES_PER_RANGE,
            )
        )
        separators = [
            _shortest_separator(lower[-1][0], upper[0][0])
            for lower, upper in pairwise(ranges)
        ]
        shards = [
            max(math.ceil(sum(size for _, size in members) / fraction / SHARD_BYTES), 1)
            for members in ranges
        ]
        return cls(separators, shards or [1])

    def place(self, text: bytes) -> tuple[int, int]:
        """Return the text's range index and its shard within that range."""
        digest = xxhash.xxh64(text, seed=42)
        range_index = bisect_right(
            self.separators, text[:MAX_PREFIX_BYTES] + digest.digest()
        )
        return range_index, digest.intdigest() % self.shards[range_index]

    def partitioned(self, df: DataFrame) -> GroupedData:
        """Group by ``range`` and ``shard``. Unlike hash partitioning, this assigns contiguous ranges evenly to tasks."""
        num_partitions = _get_shuffle_partitions(df)
        partition_id = expr(
            f"int((bigint(range) * {num_partitions} div {len(self.shards)} + shard) % {num_partitions})"
        )
        return (
            df.withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
            .groupBy("task", "range", "shard")
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shortest_separator(lower: bytes, upper: bytes) -> bytes:
    """Return the shortest prefix of ``upper`` that sorts after ``lower``."""
    return upper[: len(commonprefix([lower, upper])) + 1]
