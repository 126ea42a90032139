"""Compact shuffle format for data with one record per word of a corpus.

As a Spark row, a record of a few integers is several times larger than the word it represents. Instead, each task
packs its records for a hash partition into a single row, a *parcel*, with each field compressed as a column. A hashed
n-gram and its count then take about six bytes.
"""

import math
import pickle
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

PACKED_BATCH_SCHEMA = "partition bigint, fields array<binary>"
RECORDS_PER_PARTITION = 1_000_000
HOP_BITS = 10

_HEADER_FORMAT = "<qqq"
"""Header of a packed integer array: length, first value and minimum delta between consecutive values."""


def pack(values: np.ndarray) -> bytes:
    """Delta-encode and compress 64-bit integers. More uniform deltas give smaller output."""
    deltas = values[1:] - values[:-1]
    min_delta = deltas.min() if len(deltas) else 0
    residuals = (deltas - min_delta).view(np.uint64)
    byte_width = math.ceil(int(residuals.max(initial=0)).bit_length() / 8)
    header = struct.pack(
        _HEADER_FORMAT, len(values), values[0] if len(values) else 0, min_delta
    )
    if not byte_width:
        return header
    byte_planes = residuals.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return header + zstandard.compress(byte_planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode an integer array encoded by ``pack``."""
    length, first_value, min_delta = struct.unpack_from(_HEADER_FORMAT, packed)
    deltas = np.zeros(length, np.int64)
    if compressed := packed[struct.calcsize(_HEADER_FORMAT) :]:
        delta_bytes = deltas[1:].view(np.uint8)
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        for byte_index, plane in enumerate(byte_planes.reshape(-1, length - 1)):
            delta_bytes[byte_index::8] = plane
    deltas += min_delta
    deltas[:1] = first_value
    return deltas.cumsum(out=deltas)


def serialize_fields(fields: Sequence) -> bytes:
    """Pickle and compress a structure's fields into a single value that can be shared between tasks."""
    return zstandard.compress(pickle.dumps(tuple(fields), pickle.HIGHEST_PROTOCOL), 1)


def deserialize_fields(frozen: bytes) -> tuple:
    """Restore the fields serialized by ``serialize_fields``."""
    return pickle.loads(zstandard.decompress(frozen))


def pack_partitions(partitions: np.ndarray, fields: Sequence[np.ndarray]) -> pa.Table:
    """Pack records into one parcel per partition. The records must be sorted by partition."""
    partition_ids, starts = np.unique(partitions, return_index=True)
    packed = [
        [pack(field[start:end]) for field in fields]
        for start, end in pairwise([*starts, len(partitions)])
    ]
    return pa.table(
        {"partition": partition_ids, "fields": pa.array(packed, pa.list_(pa.binary()))}
    )


def unpack_records(parcels: pa.Table, num_fields: int) -> list[np.ndarray]:
    """Unpack all records in the parcels into ``num_fields`` arrays, one per field."""
    packed = parcels["fields"].to_pylist()
    empty = np.empty(0, np.int64)
    return [
        np.concatenate([empty, *(unpack(parcel[field]) for parcel in packed)])
        for field in range(num_fields)
    ]


@dataclass(frozen=True)
class HashPartitions:
    """Splits records into ``2**bits`` partitions by the leading bits of their first field, which is a hash.

    With ``whole_keys``, there are only about ``2**bits`` distinct hashes and each gets its own partition.

    A task writing to a million partitions would produce single-record parcels. Fan-out is therefore limited to
    ``2**hop_bits`` per task, and higher partition counts use additional shuffle stages (hops) that repack the records.
    """

    bits: int
    whole_keys: bool = False
    hop_bits: int = HOP_BITS

    @classmethod
    def for_records(cls, spark: SparkSession, count: int) -> "HashPartitions":
        """Choose enough partitions that each fits in memory and every shuffle task has work."""
        min_partitions = max(
            math.ceil(count / RECORDS_PER_PARTITION),
            2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return cls((min_partitions - 1).bit_length(), hop_bits=HOP_BITS)

    @classmethod
    def for_keys(cls, count: int) -> "HashPartitions":
        """Create one partition for each of ``count`` distinct hashes."""
        return cls(max(count.bit_length(), 1), whole_keys=True, hop_bits=HOP_BITS)

    def send(self, fields: Sequence[np.ndarray], hop: int = 1) -> pa.Table:
        """Partition a task's records and pack them into parcels."""
        sort_indices = np.argsort(fields[0], kind="stable")
        sorted_fields = [field[sort_indices] for field in fields]
        final_bits = 64 if self.whole_keys else self.bits
        bits = hop * self.hop_bits if hop * self.hop_bits < self.bits else final_bits
        return pack_partitions(sorted_fields[0] >> (64 - bits), sorted_fields)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels and group them by their final partition."""
        return self._forwarded(parcels).groupBy("partition")

    def deliver_evenly(self, parcels: DataFrame) -> GroupedData:
        """Like ``deliver``, but assign partitions to tasks round-robin.

        With few partitions, hash assignment would give some task twice its share.
        """
        num_tasks = int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        assigned = self._forwarded(parcels).withColumn(
            "task", expr(f"int(pmod(partition, {num_tasks}))")
        )
        return assigned.repartitionById(num_tasks, "task").groupBy("task", "partition")

    def _forwarded(self, parcels: DataFrame) -> DataFrame:
        for hop in range(1, math.ceil(self.bits / self.hop_bits)):
            salt = pmod(xxhash64("fields"), lit(2 ** (self.bits - hop * self.hop_bits)))
            parcels = parcels.groupBy("partition", salt).applyInArrow(
                self._repacking(hop + 1), PACKED_BATCH_SCHEMA
            )
        return parcels

    def _repacking(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def repack(parcels: pa.Table) -> pa.Table:
            return self.send(unpack_records(parcels, len(parcels["fields"][0])), hop)

        return repack
