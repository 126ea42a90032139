"""Tests that packed records round-trip unchanged and are shuffled to the correct partition."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetjolt.llm.corpus import SHUFFLE_CLEANUP_SETTING, checkpoint_with_metrics
from fleetjolt.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    HashPartitions,
    pack,
    unpack_records,
    unpack,
)
from tests.measuring import count_rows_per_partition


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_sorted_hashes_and_constant_columns_compress_well():
    hashes = np.sort(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 1_000_000)
    )[:10_000]
    assert len(pack(hashes)) < 6.3 * len(hashes)
    assert len(pack(np.full(10_000, 2**60))) < 40


@pytest.mark.parametrize("hop_bits", [1, 2, 10])
def test_records_reach_correct_partition_for_any_number_of_shuffle_stages(
    spark, hop_bits
):
    partitioner = HashPartitions(bits=3, hop_bits=hop_bits)
    df = spark.range(0, 500, 1, 3).selectExpr("xxhash64(id % 100) AS key", "id")

    def pack_batches(batches):
        for batch in batches:
            yield from partitioner.send(
                [column.to_numpy() for column in batch.columns]
            ).to_batches()

    def unpack_partition(packed: pa.Table) -> pa.Table:
        keys, ids = unpack_records(packed, 2)
        return pa.table(
            {
                "partition": np.full(len(keys), packed["partition"][0].as_py()),
                "key": keys,
                "id": ids,
            }
        )

    grouped = partitioner.deliver(df.mapInArrow(pack_batches, PACKED_BATCH_SCHEMA))
    unpacked_df = grouped.applyInArrow(
        unpack_partition, "partition bigint, key bigint, id bigint"
    )
    assert sorted(unpacked_df.collect()) == sorted(
        (key >> 61, key, row_id) for key, row_id in df.collect()
    )


def test_balanced_shuffle_assigns_whole_partitions_evenly_to_tasks(spark):
    packed_df = spark.range(0, 160, 1, 3).selectExpr(
        "id % 16 - 8 AS partition", "array(X'00') AS fields"
    )

    def count_batches(packed: pa.Table) -> pa.Table:
        return pa.table({"parcels": [len(packed)]})

    counts_df = (
        HashPartitions(bits=4)
        .deliver_evenly(packed_df)
        .applyInArrow(count_batches, "parcels bigint")
    )
    assert counts_df.collect() == [(10,)] * 16
    assert count_rows_per_partition(counts_df) == [2] * 8


def test_checkpoint_returns_metrics_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    df, metrics = checkpoint_with_metrics(
        spark.range(10).repartition(3), total="sum(id)"
    )
    assert (df.count(), metrics) == (10, {"count": 10, "total": 45})
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
